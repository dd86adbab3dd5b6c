"""Landed-text parsers against a plain Python statement of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from meteomart.functions import parsing as P

# Digits are the ASCII digits 0-9 (Python's \d would also accept other scripts' digits).
UNITS = re.compile(r"[+-]?[0-9]+(\.0|\.00)?")
AMOUNT = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
SALE = re.compile(r"[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def units_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not UNITS.fullmatch(t):
        return None
    n = int(t.split(".")[0])
    return n if -(2**31) <= n < 2**31 else None


def amount_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not AMOUNT.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def day_rule(text):
    if text is None or not SALE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d %H:%M:%S").date()
    except ValueError:
        return None


number_text = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{1,6}(\.[0-9]{0,4})? ?\Z"),
    st.from_regex(r"\A\d{1,3}\Z"),
    st.sampled_from(["three", "1e2", "", " ", "1,250.00", "N/A", "-0", "+5.0", "3.000", ".5", "5."]),
)
time_text = st.one_of(
    st.none(),
    st.builds(lambda d, h, m, s: f"{d:%Y%m%d} {h:02d}:{m:02d}:{s:02d}",
              st.dates(dt.date(2023, 1, 1), dt.date(2025, 12, 31)),
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
    st.from_regex(r"\A[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z"),
    st.sampled_from(["20240230 09:10:11", "2024-01-05 10:00:00", "20240104", "", "0"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(number_text, number_text, time_text), min_size=1, max_size=40))
def test_parsers_follow_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "u string, a string, t string")
    got = df.select(P.whole_units("u").alias("u"), P.money("a").alias("a"),
                    P.sale_day("t").alias("t")).collect()
    for (u, a, t), g in zip(rows, got):
        assert g.u == units_rule(u), (u, g.u)
        assert g.a == amount_rule(a), (a, g.a)
        assert g.t == day_rule(t), (t, g.t)
