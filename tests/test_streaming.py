"""Streaming jobs: results equal the batch versions, and restarts neither lose nor repeat input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from meteomart.operators import gold, weather
from meteomart.streaming import fetch as fetch_stream
from meteomart.streaming import sales as sales_stream
from meteomart.streaming.runner import file_stream
from meteomart.tables import read_table
from tests.compare import assert_same, spark_rows
from tests.conftest import duck_over


def _land_in_parts(df, folder, column="date_key", parts=3):
    """Write the table as several files, one group of days at a time, to feed a file stream."""
    days = sorted(r[0] for r in df.select(column).distinct().collect())
    chunk = max(1, len(days) // parts)
    groups = [days[i:i + chunk] for i in range(0, len(days), chunk)]
    for i, group in enumerate(groups):
        df.where(F.col(column).isin(group)).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(len(groups))]


def _drop(df, landing, tag, staging):
    """Land ``df`` as new files directly in the flat folder a file stream watches."""
    out = os.path.join(staging, tag)
    df.coalesce(1).write.parquet(out)
    os.makedirs(landing, exist_ok=True)
    for f in os.listdir(out):
        if f.endswith(".parquet"):
            os.link(os.path.join(out, f), os.path.join(landing, f"{tag}-{f}"))


def test_streaming_gold_with_restart_equals_batch(spark, root, tmp_path):
    sales = read_table(spark, root, "sales_raw")
    staged = str(tmp_path / "staged")
    parts = _land_in_parts(sales, staged)
    landing = tmp_path / "landing"
    landing.mkdir()
    silver = weather.silver_weather(read_table(spark, root, "weather_payload"))
    out, ck = str(tmp_path / "gold"), str(tmp_path / "ck")
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), landing / f"p{i}-{f}")
        stream = file_stream(spark, str(landing), like=sales, max_files_per_trigger=1)
        result = sales_stream.streaming_gold(spark, stream, silver, out, ck)
    assert_same(result, duck_over(root), gold.GOLD_SQL)


def test_streaming_daily_revenue_matches_sql(spark, root, tmp_path):
    stream = file_stream(spark, root, glob="sales_raw.parquet")
    result = sales_stream.streaming_daily_revenue(spark, stream, str(tmp_path / "t"), str(tmp_path / "ck"))
    assert_same(result, duck_over(root), sales_stream.STREAMING_DAILY_REVENUE_SQL)


def test_streaming_fetch_health_matches_sql(spark, root, tmp_path):
    stream = file_stream(spark, root, glob="fetch_log.parquet")
    result = fetch_stream.streaming_fetch_health(spark, stream, str(tmp_path / "h"), str(tmp_path / "ck"))
    assert_same(result, duck_over(root), fetch_stream.STREAMING_FETCH_HEALTH_SQL)


def test_lines_dealt_over_copies_of_large_weather_match_the_same(spark, root):
    sales = read_table(spark, root, "sales_raw")
    observed = gold.prepared_weather(weather.silver_weather(read_table(spark, root, "weather_payload")), "UTC")
    dealt = sales_stream.gold_stream(sales, observed, broadcast_max_bytes=0)
    assert spark_rows(dealt)[1] == spark_rows(sales_stream.gold_stream(sales, observed))[1]


def test_daily_revenue_state_survives_restart(spark, root, tmp_path):
    sales = read_table(spark, root, "sales_raw")
    landing, staging = str(tmp_path / "landing"), str(tmp_path / "staging")
    sink, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    early = F.col("date_key") < F.lit("2024-02-15").cast("date")
    _drop(sales.where(early), landing, "a", staging)
    sales_stream.streaming_daily_revenue(spark, file_stream(spark, landing, like=sales), sink, ck)
    _drop(sales.where(~early), landing, "b", staging)
    result = sales_stream.streaming_daily_revenue(spark, file_stream(spark, landing, like=sales), sink, ck)
    assert_same(result, duck_over(root), sales_stream.STREAMING_DAILY_REVENUE_SQL)
