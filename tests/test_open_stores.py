"""Partial feeds and like-for-like weeks on small made-up tables."""

from __future__ import annotations

import datetime as dt

import numpy as np

from meteomart.operators.open_stores import flag_partial_feeds, like_for_like_sales
from meteomart.session import use_utc

SALES = ("transaction_id string, store_id string, sale_date string, product_id string, product_name string, "
         "units_sold string, sales_amount string, date_key date, file_name string")
PERIODS = "store_id string, opened_on date, closed_on date"
WEATHER = "date_key date, store_id string, fetched_at timestamp, payload string"


def _day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def _sale(store, day, amount="2.00"):
    return ("T", store, f"{day:%Y%m%d} 10:00:00", "P", "name", "1", amount, _day(40), "f")


def test_expected_lines_add_up_by_store_and_by_day(spark):
    use_utc(spark)
    rng = np.random.default_rng(4)
    periods = [(f"S{i}", _day(0), None) for i in range(6)] + [
        ("S6", _day(2), _day(5)), ("S6", _day(4), _day(8)), ("S7", _day(3), None), ("quiet", _day(0), None), ("S8", _day(5), _day(1))]
    lines = {(f"S{i}", d): int(rng.poisson(30 + 20 * i)) for i in range(9) for d in range(10)}
    lines["S1", 4], lines["S2", 6] = 0, 160  # a feed that never landed, and one that landed twice
    sales = [_sale(s, _day(d)) for (s, d), n in lines.items() for _ in range(n)] + [_sale(None, _day(1)), _sale("S1", _day(30))]
    got = flag_partial_feeds(spark.createDataFrame(periods, PERIODS), spark.createDataFrame(sales, SALES),
                             "2024-01-01", "2024-01-10").collect()
    is_open = {(s, d) for s, a, z in periods for d in range(10) if a <= _day(d) <= (z or _day(9))}
    assert {(r.store_id, (r.date_key - _day(0)).days) for r in got} == is_open and len(got) == len(is_open)
    for key in ("store_id", "date_key"):
        for value in {r[key] for r in got}:
            own = [r for r in got if r[key] == value]
            assert abs(sum(r.lines for r in own) - sum(r.expected for r in own)) < 1e-5
    # A product of two levels: cross ratios of any two stores and days are equal.
    cell = {(r.store_id, r.date_key): r.expected for r in got}
    assert abs(cell["S1", _day(4)] * cell["S3", _day(6)] / (cell["S1", _day(6)] * cell["S3", _day(4)]) - 1) < 1e-8
    status = {(r.store_id, r.date_key): r.status for r in got}
    assert status["S1", _day(4)] == "low" and status["S2", _day(6)] == "high"
    assert all(r.expected == 0 and r.status == "usual" for r in got if r.store_id == "quiet")


def test_feeds_without_any_period_or_line(spark):
    nothing, sales = spark.createDataFrame([], PERIODS), spark.createDataFrame([_sale("S1", _day(1))], SALES)
    assert flag_partial_feeds(nothing, sales).collect() == []
    quiet = flag_partial_feeds(spark.createDataFrame([("S1", _day(0), None)], PERIODS), sales.limit(0)).collect()
    assert len(quiet) == 91 and all(r.expected == 0 and r.status == "usual" for r in quiet)


def test_only_stores_open_throughout_both_weeks_are_compared(spark):
    use_utc(spark)
    periods = [("S1", dt.date(2023, 1, 1), None), ("S2", _day(1), None), ("S3", _day(0), _day(9)), ("S3", _day(11), None)]
    sales = [_sale(s, _day(d), "3.00" if d > 6 else "2.00") for s in ("S1", "S2", "S3") for d in range(0, 14)]
    got = like_for_like_sales(spark.createDataFrame(periods, PERIODS), spark.createDataFrame(sales, SALES),
                              spark.createDataFrame([], WEATHER), weeks=4).orderBy("week_start").collect()
    assert [(r.week_start, r.stores, float(r.revenue), float(r.previous_revenue), r.growth) for r in got] == [
        (_day(7), 1, 21.0, 14.0, 1.5), (_day(14), 2, 0.0, 42.0, 0.0), (_day(21), 3, 0.0, 0.0, None)]
    assert all(r.wet_share is None for r in got)
