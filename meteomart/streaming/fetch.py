"""Fetch health per UTC day from the fetch log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.session import scratch_path, use_utc
from meteomart.streaming.runner import drain, file_stream
from meteomart.streaming.sales import overwrite_sink


def _day_window(stream: DataFrame) -> DataFrame:
    return stream.withColumn("window_start", F.window("requested_at", "1 day").start)


def fetch_attempt_counts(fetch_stream: DataFrame) -> DataFrame:
    """Attempts and errors per UTC calendar day; no watermark, so every late row counts."""
    status = F.lower(F.trim("status"))
    return _day_window(fetch_stream).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(status == "error", True)).alias("errors"),
    )


def fetch_store_counts(fetch_stream: DataFrame) -> DataFrame:
    """Distinct stores per UTC day: (day, store) pairs are deduplicated in keyed state first.

    The dedupe state is spread over state-store partitions by (day, store),
    so no single group ever holds a day's whole store list.
    """
    pairs = _day_window(fetch_stream).select("window_start", "store_id").dropDuplicates(
        ["window_start", "store_id"])
    return pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("stores"))


def streaming_fetch_health(spark: SparkSession, fetch_stream: DataFrame, sink: str,
                           checkpoint: str) -> DataFrame:
    """Run both per-day streams to completion and combine their (per-day, small) results."""
    for name, frame in (("attempts", fetch_attempt_counts(fetch_stream)),
                        ("stores", fetch_store_counts(fetch_stream))):
        writer = frame.writeStream.outputMode("complete").foreachBatch(overwrite_sink(f"{sink}/{name}"))
        drain(writer, f"{checkpoint}/{name}")
    counts = spark.read.parquet(f"{sink}/attempts")
    stores = spark.read.parquet(f"{sink}/stores")
    return counts.join(stores, "window_start", "left").select(
        "window_start", "attempts", "errors",
        F.coalesce("stores", F.lit(0)).cast("bigint").alias("stores"),
        (F.col("errors") / F.col("attempts")).alias("failure_rate"),
    )


STREAMING_FETCH_HEALTH_SQL = """
SELECT CAST(date_trunc('day', requested_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       count(*) AS attempts, count(*) FILTER (WHERE lower(trim(status)) = 'error') AS errors,
       count(DISTINCT store_id) AS stores,
       count(*) FILTER (WHERE lower(trim(status)) = 'error') / count(*) AS failure_rate
FROM fetch_log GROUP BY 1
"""


def run_streaming_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    work = scratch_path(spark, "streaming_fetch_health")
    stream = file_stream(spark, root, glob="fetch_log.parquet")
    return streaming_fetch_health(spark, stream, work + "/health", work + "/checkpoint")
