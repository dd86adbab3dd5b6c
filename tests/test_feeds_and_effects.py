"""Late sales, feeds, prices, weather effects and the weather table on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteomart.operators.effects import adjusted_weather_effect
from meteomart.operators.freshness import missing_feed_runs, stale_gold_days
from meteomart.operators.prices import till_price_audit
from meteomart.operators.weather import silver_weather
from meteomart.session import use_utc
from meteomart.sources.weather_table import evolve_weather_table
from tests.compare import spark_rows

SALES = ("transaction_id string, store_id string, sale_date string, product_id string, product_name string, "
         "units_sold string, sales_amount string, date_key date, file_name string")


def _day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def _sale(store, day, landed, product="P1", units="1", amount="2.00"):
    return ("T", store, f"{day:%Y%m%d} 10:00:00", product, "name", units, amount, landed, "f")


def test_stale_days_known_from_one_source_only(spark):
    at = dt.datetime(2024, 1, 5, 12)
    signals = spark.createDataFrame(
        [("a", at, '{"date_key": "2024-01-01"}'), ("a", at, '{"date_key": "2024-01-01"}'), ("b", at, "{")],
        "signal_id string, sent_at timestamp, body string")
    weather = spark.createDataFrame([(_day(1), "S1", at, "x"), (_day(1), "S1", at, "y"), (_day(1), "S2", at, "")],
                                    "date_key date, store_id string, fetched_at timestamp, payload string")
    sales = spark.createDataFrame([_sale("S1", _day(2), _day(2)), _sale("S1", _day(0), _day(3)), _sale("S1", _day(0), _day(4)),
                                   _sale("S1", _day(0), _day(4)), _sale("S1", _day(9), _day(3))], SALES)
    got = {r.date_key: tuple(r)[1:] for r in stale_gold_days(signals, weather, sales).collect()}
    assert got == {_day(0): (at, 0, 2, True), _day(1): (None, 2, 0, True), _day(2): (None, 0, 0, True),
                   _day(9): (None, 0, 0, True)}


def test_missing_runs_equal_a_walk_over_all_days(spark):
    rng = np.random.default_rng(8)
    periods = [("S1", _day(0), _day(4)), ("S1", _day(5), _day(9)), ("S1", _day(8), None), ("S2", _day(3), _day(5)),
               ("S2", _day(7), _day(12)), ("S3", _day(9), _day(2)), ("S4", dt.date(2020, 1, 1), None), ("S4", _day(2), _day(3))]
    sold = [(s, _day(int(d))) for s in ("S1", "S2", "S4", "S9") for d in rng.choice(20, 8)]
    seen = [(s, _day(int(d))) for s in ("S1", "S2", "S4", "S9") for d in rng.choice(20, 8)]
    expected = []
    for feed, present in (("sales", sold), ("weather", seen)):
        for store in ("S1", "S2", "S3", "S4"):
            run = []
            for n in range(21):
                day = _day(n)
                is_open = n < 20 and any(s == store and a <= day and (z is None or day <= z) for s, a, z in periods)
                if is_open and (store, day) not in present:
                    run.append(day)
                elif run:
                    expected.append((feed, store, run[0], run[-1], len(run)))
                    run = []
    got = missing_feed_runs(
        spark.createDataFrame(periods, "store_id string, opened_on date, closed_on date"),
        spark.createDataFrame([_sale(s, d, _day(30)) for s, d in sold], SALES),
        spark.createDataFrame([(s, d) for s, d in seen], "store_id string, date_key date"), "2024-01-01", "2024-01-20")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_prices_with_overlapping_and_open_periods(spark):
    prices = [("P1", _day(0), None, "2.00"), ("P1", _day(3), _day(5), "1.50"), ("P1", _day(40), None, "9.99"),
              ("P2", _day(0), None, None), ("P3", _day(0), _day(1), "3.00"), ("P3", _day(0), _day(1), "3.00")]
    listed = spark.createDataFrame(prices, "product_id string, valid_from date, valid_to date, p string").select(
        "product_id", "valid_from", "valid_to", F.col("p").cast("decimal(10,2)").alias("price"))
    lines = [("P1", 0, "3", "6.00"), ("P1", 4, "2", "4.00"), ("P1", 4, "2", "3.00"), ("P1", 6, "2", "3.00"), ("P1", 6, "-1", "-9.99"),
             ("P1", 6, "0", "1.00"), ("P1", 6, "0", "0"), ("P1", 6, "3", "10.00"), ("P2", 0, "1", "1.00"), ("P3", 5, "1", "1.00"),
             ("P3", 1, "1", "2.00"), ("P4", 1, "1", "2.00"), ("P1", 1, "x", "2.00"), ("P1", 1, "1", None)]
    sales = spark.createDataFrame([_sale("S1", _day(d), _day(d), p, u, a) for p, d, u, a in lines], SALES)
    got = {tuple(r)[1:3]: (r.lines, r.first_day, r.last_day, str(r.overcharge)) for r in till_price_audit(sales, listed).collect()}
    assert got == {("P1", "other_price"): (3, _day(4), _day(6), "-7.99"), ("P1", "wrong"): (2, _day(6), _day(6), "5.00"),
                   ("P3", "wrong"): (1, _day(1), _day(1), "-1.00")}


def _dense_effects(rows):
    """Least squares over one matrix with a column per store, weekday and condition; None where effects are open."""
    stores, conditions = sorted({r[0] for r in rows}), sorted({r[3] for r in rows})
    x = np.array([[s == r[0] for s in stores] + [d == r[1].weekday() for d in range(7)] + [c == r[3] for c in conditions]
                  + [r[4]] for r in rows], float)
    beta = np.linalg.lstsq(x, np.array([float(r[2]) for r in rows]), rcond=None)[0]
    out = {}
    for i, c in enumerate(conditions):
        contrast = np.zeros(x.shape[1])
        contrast[len(stores) + 7 + i] += 1
        if "Clear" in conditions:
            contrast[len(stores) + 7 + conditions.index("Clear")] -= 1
        fixed = np.linalg.matrix_rank(np.vstack([x, contrast])) == np.linalg.matrix_rank(x)
        out[c] = contrast @ beta if fixed and "Clear" in conditions else None
    return out


@pytest.mark.parametrize("case", ["full", "apart", "no_clear", "one_row"])
def test_weather_effects_equal_a_dense_solver(spark, case):
    rng = np.random.default_rng(6)
    kinds = ["Clear", "Rain", "Mist", "Snow"]
    rows = [(f"S{s}", _day(d), round(float(100 * s + 7 * (d % 7) + rng.normal() * 5), 2), kinds[int(rng.integers(3))],
             float(rng.normal(28, 3))) for s in range(6) for d in range(30)]
    if case == "apart":  # a condition seen only at a store that has no other
        rows += [("S9", _day(d), 50.0 + d, "Snow", 20.0 + d % 3) for d in range(9)]
    elif case == "no_clear":
        rows = [r for r in rows if r[3] != "Clear"]
    elif case == "one_row":
        rows = [("S1", _day(0), 5.0, "Clear", 20.0), ("S1", _day(0), 7.0, "Rain", 20.0)]
    df = spark.createDataFrame(rows, "store_id string, date_key date, revenue double, weather_condition string, "
                                     "temperature_celsius double")
    got = {r.weather_condition: r.effect for r in adjusted_weather_effect(df).collect()}
    want = _dense_effects(rows)
    assert {k: v is None for k, v in got.items()} == {k: v is None for k, v in want.items()}
    assert all(v is None or abs(v - want[k]) < 1e-6 for k, v in got.items())
    if case == "apart":
        assert got["Snow"] is None and got["Rain"] is not None


def test_weather_table_follows_its_documents(spark, tmp_path):
    use_utc(spark)  # a key may repeat in an object
    # Made-up documents: nested, retyped, vanished and returning fields.
    days = [
        ['{"a": 1, "b": {"c": true}, "w": [{"m": "x"}], "gone": 5, "back": 1, "none": null, "e": {}, "A.b": 1}'],
        ['{"a": 2.5, "b": {"c": false, "d": [1, 2]}, "w": [{"m": "y", "n": 1}], "e": []}', "{", "[1]"],
        ['{"a": 3, "b": {"c": 1}, "w": [{"m": "z"}],\n "back": 2, "big": 9223372036854775808, "a": 4, "x": {"y": {"z": 1}}}'],
        ['{"a": 5, "b": {"c": true}, "w": "none", "back": 3, "x": {"y": "plain"}}'],
    ]
    rows = [(_day(n), text) for n, texts in enumerate(days) for text in texts]
    documents = spark.createDataFrame(rows, "date_key date, payload string")
    name, root = "made_up_weather", str(tmp_path / "table")
    for n in range(4):
        definition = evolve_weather_table(documents.where(F.col("date_key") == F.lit(_day(n))), name, root)
        assert spark.table(name).select("date_key").distinct().count() == n + 1
    expected = {
        "a": ("double", 0, 3), "b.c": ("string", 0, 3), "b.d[]": ("bigint", 1, 1), "w": ("string", 0, 3), "gone": ("bigint", 0, 0),
        "back": ("bigint", 0, 3), "A.b": ("bigint", 0, 0), "big": ("double", 2, 2), "x.y": ("string", 2, 3)}
    got = {r.path: (r.data_type, r.added_on, r.last_seen, r.status) for r in definition.collect()}
    assert got == {p: (t, _day(a), _day(z), "active" if z == 3 else "deprecated") for p, (t, a, z) in expected.items()}
    table = {r.date_key: r for r in spark.table(name).collect()}
    assert table[_day(2)].a == 4.0 and table[_day(0)].b.c == "true" and table[_day(0)].gone == 5
    assert "deprecated" in {f.name: f for f in spark.table(name).schema.fields}["gone"].metadata["comment"]
    at_once = evolve_weather_table(documents, name, str(tmp_path / "other"))
    assert spark_rows(at_once) == spark_rows(definition)
    spark.sql(f"DROP TABLE {name}")
