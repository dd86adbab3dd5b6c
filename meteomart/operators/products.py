"""Product dimension: draw probabilities and typical units per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.functions.parsing import half_even_whole
from meteomart.tables import read_table


class InvalidWeights(ValueError):
    """Raised when product weights sum to zero or are all null."""


def normalize_product_weights(products: DataFrame) -> DataFrame:
    """Each weight divided by the total of non-null weights, so probabilities sum to one.

    The total is one distributed sum (a single number reaches the driver);
    the division then runs per row without any single-partition step.
    """
    total = products.agg(F.sum("prob_weight")).first()[0]
    if total is None or total == 0:
        raise InvalidWeights("product weights sum to zero or are all null")
    return products.select("product_id", "prob_weight",
                           (F.col("prob_weight") / F.lit(float(total))).alias("probability"))


NORMALIZE_PRODUCT_WEIGHTS_SQL = """
SELECT product_id, prob_weight, prob_weight / sum(prob_weight) OVER () AS probability
FROM product_master
"""


def product_typical_units(products: DataFrame) -> DataFrame:
    """Typical whole units per line: base rate rounded half to even, at least one."""
    return products.select("product_id", "base_units",
                           half_even_whole(F.col("base_units")).alias("typical_units"))


PRODUCT_TYPICAL_UNITS_SQL = """
SELECT product_id, base_units,
       CASE WHEN base_units IS NOT NULL THEN CAST(greatest(1, round_even(base_units, 0)) AS INTEGER) END AS typical_units
FROM product_master
"""


def run_normalize_product_weights(spark: SparkSession, root: str) -> DataFrame:
    return normalize_product_weights(read_table(spark, root, "product_master"))


def run_product_typical_units(spark: SparkSession, root: str) -> DataFrame:
    return product_typical_units(read_table(spark, root, "product_master"))
