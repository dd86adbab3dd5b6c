"""Access to the landed tables of a lake root (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "store_master",
    "product_master",
    "sales_raw",
    "weather_payload",
    "fetch_log",
    "ready_signals",
    "file_inventory",
    "target_columns",
    "served_facts",
    "store_periods",
    "product_prices",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(root, name))
