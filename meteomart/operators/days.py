"""Restricting work to listed days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def only_days(df: DataFrame, days: Sequence[str] | None, column: str = "date_key") -> DataFrame:
    """Rows of the listed days (all rows when ``days`` is None).

    On a day-partitioned layer the filter becomes a partition filter, so only
    those day folders are listed and read.
    """
    if days is None:
        return df
    return df.where(F.col(column).isin([F.lit(d).cast("date") for d in days]))
