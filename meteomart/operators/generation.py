"""Invented sales lines for a day, drawn from the store and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteomart.functions import parsing as P
from meteomart.functions.text import transaction_id
from meteomart.operators.gold import EXPECTED_SALES_COLUMNS
from meteomart.operators.joins import broadcast_if_small
from meteomart.operators.products import normalize_product_weights
from meteomart.session import checkpointed, scratch_path, use_utc
from meteomart.sources.csv import write_sales_csv
from meteomart.tables import read_table

OPENING_HOUR, OPEN_HOURS = 8, 14


def _shares(products: DataFrame, buckets: int) -> DataFrame:
    """Each product's part of the range from 0 to 1, as wide as its probability, once for each bucket that it touches.

    The running sum goes over two numbers per product in one task; the price list
    doesn't grow with sales.
    """
    before = Window.orderBy("product_id").rowsBetween(Window.unboundedPreceding, -1)
    parts = normalize_product_weights(products).select(
        "product_id", F.coalesce(F.sum("probability").over(before), F.lit(0.0)).alias("low"))
    # The last part is open above, so that rounding leaves no gap below 1.
    parts = parts.withColumn("high", F.lead("low", 1, 2.0).over(Window.orderBy("product_id")))
    last = F.least(F.floor(F.col("high") * buckets), F.lit(buckets - 1))
    first = F.least(F.floor(F.col("low") * buckets), F.lit(buckets - 1))
    return parts.withColumn("bucket", F.explode(F.sequence(first, last)))


def generate_sales_day(stores: DataFrame, products: DataFrame, day: str, lines: int = 50_000, seed: int = 0) -> DataFrame:
    """``lines`` sales lines of ``day`` in the seven columns of a landed file; one ``seed`` gives the same lines again.

    Products are drawn by weight, units around the product's base rate, stores and
    opening hours evenly. Products without a price, a weight or a base rate above
    0 are never sold. Raises ``ValueError`` when no store or no product is left.
    """
    def positive(name: str):
        return (F.col(name) > 0) & (F.col(name) < float("inf"))

    sold = products.where(F.col("price").isNotNull() & positive("prob_weight") & positive("base_units"))
    n_products, n_stores = sold.count(), stores.count()
    if not n_products or not n_stores:
        raise ValueError("sales need a store, and a product with a price, a weight and a base rate")
    numbered = stores.select("store_id", (F.row_number().over(Window.orderBy("store_id")) - 1).alias("store"))
    drawn = stores.sparkSession.range(1, lines + 1).select(
        "id", F.rand(seed).alias("draw"), F.randn(seed + 1).alias("spread"),
        F.floor(F.rand(seed + 2) * n_stores).cast("int").alias("store"),
        F.floor(F.rand(seed + 3) * OPEN_HOURS * 3600).alias("second"))
    # With as many buckets as products, a line meets two of them on average, whatever the weights.
    shares = broadcast_if_small(_shares(sold, n_products))
    drawn = drawn.withColumn("bucket", F.floor(F.col("draw") * n_products)).join(shares, "bucket").where(
        (F.col("draw") >= F.col("low")) & (F.col("draw") < F.col("high")))
    units = P.half_even_whole(F.col("base_units") * (1 + F.col("spread") * 0.2))
    return (drawn.join(broadcast_if_small(sold), "product_id").join(broadcast_if_small(numbered), "store")
            .withColumn("units_sold", units)
            .select(transaction_id(F.col("id")).alias("transaction_id"), "store_id",
                    P.format_sale_time(F.lit(day).cast("date"), F.col("second") + OPENING_HOUR * 3600).alias("sale_date"),
                    "product_id", F.col("name").alias("product_name"), "units_sold",
                    P.line_amount("units_sold", "price").cast("decimal(18,2)").alias("sales_amount"))
            .select(*EXPECTED_SALES_COLUMNS))


def land_generated_day(stores: DataFrame, products: DataFrame, day: str, landing_root: str, **options) -> DataFrame:
    """Write a generated day as CSV into its landing folder, in place of an earlier one; gives its lines."""
    sales = checkpointed(generate_sales_day(stores, products, day, **options))
    write_sales_csv(sales.withColumn("date_key", F.lit(day).cast("date")), landing_root)
    return sales


def run_generate_sales_day(spark: SparkSession, root: str) -> DataFrame:
    """Land 50,000 lines for the first day after the first quarter in a fresh folder."""
    use_utc(spark)
    return land_generated_day(read_table(spark, root, "store_master"), read_table(spark, root, "product_master"),
                              "2024-04-01", scratch_path(spark, "generated_sales"))
