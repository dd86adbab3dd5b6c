"""Strict text parsers for landed CSV values; all stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a sale time as the tills write it.
SALE_TIME_FORMAT = "yyyyMMdd HH:mm:ss"
SALE_TIME_PATTERN = r"\d{8} \d{2}:\d{2}:\d{2}"
# A whole number of units: optional sign, digits, optionally '.0' or '.00'.
WHOLE_UNITS_PATTERN = r"[+-]?\d+(\.0|\.00)?"
# A plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL_PATTERN = r"[+-]?\d+(\.\d+)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (no trailing newline slack)."""
    return _col(c).rlike(f"^(?:{pattern})\\z")


def sale_day(c: Column | str) -> Column:
    """Calendar day of a ``yyyyMMdd HH:mm:ss`` sale time; null unless exact and real."""
    text = _col(c)
    parsed = F.to_date(F.try_to_timestamp(text, F.lit(SALE_TIME_FORMAT)))
    return F.when(full_match(text, SALE_TIME_PATTERN), parsed)


def sale_hour(c: Column | str) -> Column:
    """Hour of day (0-23) of a valid sale time."""
    text = _col(c)
    return F.when(sale_day(text).isNotNull(), F.substring(text, 10, 2).cast("int"))


def whole_units(c: Column | str) -> Column:
    """Units sold as an int: trimmed whole numbers only ('3', '3.0', '-1'); else null."""
    text = F.trim(_col(c))
    digits = F.regexp_extract(text, r"^([+-]?\d+)", 1)
    return F.when(full_match(text, WHOLE_UNITS_PATTERN), digits.try_cast("int"))


def plain_decimal(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number (no grouping, no exponent)."""
    return full_match(F.trim(_col(c)), PLAIN_DECIMAL_PATTERN)


def money(c: Column | str) -> Column:
    """Amount as decimal(18,2), rounded half away from zero; null unless a plain decimal."""
    text = F.trim(_col(c))
    # The third decimal decides; what follows it must not be rounded into it first.
    wide = F.regexp_extract(text, r"^[+-]?\d+(?:\.\d{1,3})?", 0).try_cast("decimal(38,3)")
    return F.when(plain_decimal(text), F.round(wide, 2).try_cast("decimal(18,2)"))


def plain_double(c: Column | str) -> Column:
    """A coordinate-like text as double; null unless the trimmed text is a plain decimal."""
    text = F.trim(_col(c))
    return F.when(plain_decimal(text), text.try_cast("double"))


def half_even_whole(c: Column | str, floor: int = 1) -> Column:
    """Round half to even to a whole number, then raise to at least ``floor``."""
    x = _col(c)
    return F.when(x.isNotNull(), F.greatest(F.lit(floor), F.bround(x, 0)).cast("int"))


def format_sale_time(day: Column | str, seconds: Column | str) -> Column:
    """The till's ``yyyyMMdd HH:mm:ss`` text for ``seconds`` after midnight of ``day`` (UTC session)."""
    instant = F.timestamp_seconds(F.unix_date(_col(day)).cast("bigint") * 86400 + _col(seconds))
    return F.date_format(instant, SALE_TIME_FORMAT)


def line_amount(units: Column | str, price: Column | str) -> Column:
    """Units times unit price as an exact decimal with two places, wide enough for any units and price."""
    return (_col(units).cast("decimal(10,0)") * _col(price)).cast("decimal(22,2)")
