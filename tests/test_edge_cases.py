"""Typing and parsing rules on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from meteomart.functions.parsing import money
from meteomart.operators import fetch, sales, weather
from meteomart.operators.products import InvalidWeights, normalize_product_weights, product_typical_units

RAW_SCHEMA = ("transaction_id string, store_id string, sale_date string, product_id string, "
              "product_name string, units_sold string, sales_amount string, date_key date, file_name string")


def _sales(spark, rows):
    day = dt.date(2024, 1, 5)
    full = [(f"TRX{i:07d}", "S0000001", d, "P00001", "Soda", u, a, day, "f.csv")
            for i, (d, u, a) in enumerate(rows, 1)]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_clean_sales_parses_only_exact_values(spark):
    rows = [
        ("20240105 10:00:00", "3", "45.0"),
        ("20240230 09:10:11", "3.0", "45.00"),
        ("2024-01-05 10:00:00", "three", "N/A"),
        ("20240105", "1e2", "1,250.00"),
        ("", "-1", "-45.00"),
        (None, " 2 ", "12.345"),
        ("20240105 24:00:00", "0", "-12.345"),
        ("20240105 23:59:59", "3.000", ""),
    ]
    got = sales.clean_sales(_sales(spark, rows)).orderBy("transaction_id").collect()
    day = dt.date(2024, 1, 5)
    assert [r.sale_day for r in got] == [day, None, None, None, None, None, None, day]
    assert [r.units_sold for r in got] == [3, 3, None, None, -1, 2, 0, None]
    assert [r.sales_amount for r in got] == [
        Decimal("45.00"), Decimal("45.00"), None, None, Decimal("-45.00"), Decimal("12.35"),
        Decimal("-12.35"), None]


def test_reject_reasons_can_stack(spark):
    rows = [("bad", "x", "y"), ("20240104 10:00:00", "1", "2.00"), ("20240105 10:00:00", "1", "2")]
    df = _sales(spark, rows).withColumn("store_id", __import__("pyspark.sql.functions").sql.functions.lit(" "))
    counts = {r.reason: r.lines for r in sales.sales_reject_counts(df).collect()}
    assert counts == {"bad_sale_date": 1, "bad_units": 1, "bad_amount": 1, "late_line": 1,
                      "missing_store": 3}


def _docs(spark, payloads):
    day = dt.date(2024, 1, 1)
    ts = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [(day, f"S{i:07d}", ts, p) for i, p in enumerate(payloads, 1)]
    return spark.createDataFrame(rows, "date_key date, store_id string, fetched_at timestamp, payload string")


def test_flatten_weather_resolves_mixed_types(spark):
    payloads = [
        '{"main": {"temp": 30, "humidity": "71"}, "weather": [], "dt": 1704067200}',
        '{"main": {"temp": "30.5", "humidity": 70.5}, "weather": [{"main": "Rain", "description": "light rain"}, '
        '{"main": "Mist", "description": "mist"}], "dt": 1704067200999}',
        '{"main": null, "dt": 1000000000000}',
        '{"main": {"temp": 1.5}, "weather": null, "dt": 1000000000001}',
        '{"main": {"temp": 2}, "wind": {"speed": 3.5}}',
        '{"main": {"temp": 2}, "trunc',
    ]
    from pyspark.sql import functions as F

    silver = weather.silver_weather(_docs(spark, payloads))
    rows = {r.store_id: r for r in silver.withColumn("epoch", F.unix_seconds("timestamp"))
            .drop("timestamp").collect()}
    assert len(rows) == 5
    a, b, c, d, e = (rows[f"S{i:07d}"] for i in range(1, 6))
    assert (a.temp_celsius, a.humidity_percent, a.weather_main) == (30.0, 71, None)
    assert (b.temp_celsius, b.humidity_percent, b.weather_main, b.weather_desc) == (30.5, 70, "Rain", "light rain")
    assert a.epoch == b.epoch == 1704067200
    assert c.temp_celsius is None and c.epoch == 10**12
    assert d.epoch == 10**9
    assert e.epoch is None and e.wind_speed == 3.5
    bad = weather.invalid_documents(_docs(spark, payloads)).collect()
    assert [r.store_id for r in bad] == ["S0000006"]


def test_observation_day_in_a_zone(spark):
    silver = spark.createDataFrame(
        [("S1", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 18, 0, 0))],
        "store_id string, date_key date, timestamp timestamp")
    assert weather.usable_weather(silver, "UTC").count() == 1
    assert weather.usable_weather(silver, "Asia/Bangkok").count() == 0


def test_latest_document_wins_and_ties_break_on_payload(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 2)
    rows = [(dt.date(2024, 1, 1), "S1", t1, "{}"), (dt.date(2024, 1, 1), "S1", t2, "a"),
            (dt.date(2024, 1, 1), "S1", t2, "b"), (dt.date(2024, 1, 1), "S1", t2, "b")]
    df = spark.createDataFrame(rows, "date_key date, store_id string, fetched_at timestamp, payload string")
    (row,) = weather.latest_documents(df).collect()
    assert row.payload == "b"
    assert row.object_key == "raw/weather/date_key=2024-01-01/store_id=S1/weather_data.json"


def test_typical_units_round_half_even_with_floor(spark):
    df = spark.createDataFrame([("a", 0.2), ("b", 2.5), ("c", 3.5), ("d", None)],
                               "product_id string, base_units double")
    got = {r.product_id: r.typical_units for r in product_typical_units(df).collect()}
    assert got == {"a": 1, "b": 2, "c": 4, "d": None}


def test_weights_need_a_positive_total(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", None)], "product_id string, prob_weight double")
    with pytest.raises(InvalidWeights):
        normalize_product_weights(df)


def test_store_requests_strict_and_lenient(spark, tmp_path):
    rows = [("S1", "13.75", "100.5"), ("S2", "N/A", "100.1"), ("S3", "13,7250", None), ("S4", " -1.5 ", "2")]
    stores = spark.createDataFrame(rows, "store_id string, latitude string, longitude string")
    with pytest.raises(fetch.InvalidCoordinates):
        fetch.store_requests(stores, "2024-01-01", strict=True)
    rejects = str(tmp_path / "rejects")
    got = fetch.store_requests(stores, "2024-01-01", rejects_path=rejects).orderBy("store_id").collect()
    assert [(r.store_id, r.latitude, r.longitude) for r in got] == [("S1", 13.75, 100.5), ("S4", -1.5, 2.0)]
    reasons = {r.store_id: r.reason for r in spark.read.parquet(rejects).collect()}
    assert reasons == {"S2": "invalid_latitude", "S3": "invalid_latitude_and_longitude"}


def test_store_csv_with_byte_order_mark(spark, tmp_path):
    path = tmp_path / "stores.csv"
    path.write_bytes("﻿store_id,city,province,latitude,longitude,Region\nS1,A,B,1.5,2.5,West\n".encode())
    (row,) = fetch.read_store_csv(spark, str(path)).collect()
    assert row.store_id == "S1" and row.region == "West"


def test_store_csv_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "stores.csv"
    path.write_text("latitude,region,store_id,opened,city,longitude,province\n13.7,West,S1,2020,A,100.5,B\n")
    (row,) = fetch.read_store_csv(spark, str(path)).collect()
    assert row.asDict() == {"store_id": "S1", "city": "A", "province": "B", "latitude": "13.7",
                            "longitude": "100.5", "region": "West"}


def test_redaction_masks_every_key(spark):
    # Made-up keys for the test.
    msgs = ["429 for url: http://x/w?lat=1&appid=SECRET1&units=metric", "appid=SECRET2", None,
            "Read timed out", "a appid=SECRET3 b appid=SECRET4&x"]
    rows = [(i, "S1", dt.date(2024, 1, 1), 1, dt.datetime(2024, 1, 1), "error", None, m)
            for i, m in enumerate(msgs)]
    log = spark.createDataFrame(rows, "request_id long, store_id string, date_key date, attempt int, "
                                      "requested_at timestamp, status string, object_key string, message string")
    out = [r.message for r in fetch.redact_fetch_errors(log).orderBy("request_id").collect()]
    assert out[0] == "429 for url: http://x/w?lat=1&appid=***&units=metric"
    assert out[2] is None and out[3] == "Read timed out"
    assert not any("SECRET" in (m or "") for m in out)
    kinds = [r.kind for r in log.select(fetch.error_kind(log.message).alias("kind")).collect()]
    assert kinds == ["http_429", "other", "other", "timeout", "other"]


def test_sale_time_formatting_and_line_amounts(spark):
    from meteomart.functions.parsing import format_sale_time, line_amount

    df = spark.createDataFrame([(dt.date(2024, 1, 5), 8 * 3600 + 61, 3, Decimal("18.50"))],
                               "day date, secs long, units int, price decimal(10,2)")
    (row,) = df.select(format_sale_time("day", "secs").alias("t"), line_amount("units", "price").alias("a")).collect()
    assert row.t == "20240105 08:01:01" and row.a == Decimal("55.50")
    assert sales.clean_sales(_sales(spark, [(row.t, "3", "55.5")])).first().sale_day == dt.date(2024, 1, 5)


def test_amounts_are_rounded_once(spark):
    texts = {"0.0049999999999999999999": "0.00", "0.005": "0.01", "-0.005": "-0.01", "12": "12.00", "1.2": "1.20"}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", money("t").alias("m")).collect()
    assert {r.t: str(r.m) for r in got} == texts
