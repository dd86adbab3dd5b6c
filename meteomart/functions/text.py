"""Text helpers: secret redaction, lake paths and formatted identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def redact_param(message: Column, name: str = "appid", mask: str = "***") -> Column:
    """Replace every value of query parameter ``name`` (up to '&', blank or end) by ``mask``."""
    return F.regexp_replace(message, f"({name}=)[^&\\s]*", f"$1{mask}")


def raw_weather_key(date_key: Column, store_id: Column) -> Column:
    """Object key of a landed weather document for one store and day."""
    return F.concat(
        F.lit("raw/weather/date_key="),
        F.date_format(date_key, "yyyy-MM-dd"),
        F.lit("/store_id="),
        store_id,
        F.lit("/weather_data.json"),
    )


def transaction_id(position: Column) -> Column:
    """'TRX' and a zero-padded running number of at least seven digits, never truncated."""
    return F.format_string("TRX%07d", position)
