"""Access to weather documents held as JSON text, via Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Epoch values strictly above this are milliseconds, the rest seconds.
MILLISECOND_EPOCH_THRESHOLD = 10**12
# The last second that a timestamp of 64-bit microseconds can hold.
LAST_SECOND = (2**63 - 1) // 10**6
# Stands behind a document while it is parsed; no document ends in it.
_CLOSING = "end of the document"
# Conditions that count as a wet day.
WET_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")


def _closed(c: Column | str) -> Column:
    """The text as the first of two elements of an array, as VARIANT; null when that is no valid JSON."""
    text = F.col(c) if isinstance(c, str) else c
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_CLOSING}"]')))


def _document(pair: Column) -> Column:
    whole = (get(pair, "$[1]", "string") == _CLOSING) & get(pair, "$[2]", "variant").isNull()
    return F.when(whole, get(pair, "$[0]", "variant"))


def parse_document(c: Column | str) -> Column:
    """Parse JSON text to VARIANT; null when the text as a whole is not one valid JSON value.

    The parser stops after the first value, so the text is read as the first of
    two elements: the second is there only if nothing else follows.
    """
    return _document(_closed(c))


def with_document(df: DataFrame, text: str, name: str = "_doc") -> DataFrame:
    """``df`` with the parsed document of a text column, for use in several columns and filters.

    A column that comes out of ``explode`` is not put back into the expressions
    that use it, so each text is parsed once.
    """
    parsed = df.select("*", F.explode(F.array(_closed(text))).alias("_pair"))
    return parsed.select(*df.columns, _document(F.col("_pair")).alias(name))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def get(v: Column, path: str, type_name: str) -> Column:
    """Leaf at a JSON path cast to ``type_name``; null when missing or not castable."""
    return F.try_variant_get(v, path, type_name)


def kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def epoch_to_timestamp(dt: Column) -> Column:
    """Seconds or milliseconds since the epoch to a whole-second timestamp; null beyond what it can hold."""
    whole_seconds = ((dt - F.pmod(dt, F.lit(1000))) / 1000).cast("bigint")
    seconds = F.when(dt > F.lit(MILLISECOND_EPOCH_THRESHOLD), whole_seconds).otherwise(dt)
    return F.timestamp_seconds(F.when(F.abs(seconds) <= F.lit(LAST_SECOND), seconds))


def observation_day(ts: Column, zone: str = "UTC") -> Column:
    """Calendar day of an instant in ``zone`` (the session runs in UTC)."""
    if zone.upper() == "UTC":
        return F.to_date(ts)
    return F.to_date(F.from_utc_timestamp(ts, zone))


def is_wet(condition: Column) -> Column:
    """True for rain-like conditions (exact text); null conditions are dry."""
    return F.coalesce(condition.isin(*WET_CONDITIONS), F.lit(False))
