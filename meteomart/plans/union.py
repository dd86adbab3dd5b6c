"""Concatenate many Parquet parts by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.operators.gold import GOLD_COLUMNS

GOLD_TYPES = {
    "store_id": "string", "date_key": "date", "product_name": "string", "units_sold": "int",
    "sales_amount": "decimal(18,2)", "temperature_celsius": "double", "humidity_percent": "int",
    "weather_condition": "string", "weather_description": "string", "sale_date": "date",
}


class NoParquetParts(FileNotFoundError):
    """Raised when a folder holds no Parquet file to union."""


def union_parquet_parts(spark: SparkSession, root: str, columns: Sequence[str] = GOLD_COLUMNS,
                        types: dict[str, str] = GOLD_TYPES) -> DataFrame:
    """Every row of every ``*.parquet`` file below ``root``, matched by column name.

    Schemas are merged on read, so a column a part lacks reads as null; other
    files are ignored. Rows are never deduplicated.
    """
    try:
        df = (spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").parquet(root))
    except AnalysisException as exc:
        raise NoParquetParts(f"no Parquet parts under {root}") from exc
    present = set(df.columns)
    return df.select(*[
        (F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c) for c in columns
    ])
