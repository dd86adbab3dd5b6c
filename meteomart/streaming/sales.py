"""Incremental gold and running daily totals over a stream of landed sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.operators.gold import GOLD_COLUMNS, eligible_sales, prepared_weather
from meteomart.operators.joins import BROADCAST_MAX_BYTES, data_bytes
from meteomart.operators.sales import clean_sales
from meteomart.operators.weather import silver_weather
from meteomart.plans.layers import read_layer
from meteomart.session import scratch_path, use_utc
from meteomart.streaming.runner import drain, file_stream
from meteomart.tables import read_table


def gold_stream(sales_stream: DataFrame, weather: DataFrame, broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
                salts: int = 16) -> DataFrame:
    """Gold rows of a sales stream joined to static, prepared weather (a stream-static join).

    Lines are matched exactly as the batch build matches them: late lines
    (sale day not equal to landing day) are left out in both. The weather
    table is broadcast if it is small enough. Otherwise the lines of a store-day
    are dealt over ``salts`` keys, each with its own copy of the weather row, so
    that a hot store does not land in one task.
    """
    lines = eligible_sales(sales_stream).select(
        "store_id", "date_key", "product_name", "units_sold", "sales_amount")
    keys = ["store_id", "date_key"]
    if data_bytes(weather) <= broadcast_max_bytes:
        joined = lines.join(F.broadcast(weather), keys, "inner")
    else:
        dealt = lines.withColumn("_salt", F.pmod(F.xxhash64("product_name", "units_sold", "sales_amount"), F.lit(salts)))
        copies = weather.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
        joined = dealt.join(copies, [*keys, "_salt"], "inner")
    return joined.select(*GOLD_COLUMNS[:-1], F.col("date_key").alias("sale_date"))


def streaming_gold(spark: SparkSession, sales_stream: DataFrame, silver: DataFrame,
                   gold_root: str, checkpoint: str, zone: str = "UTC") -> DataFrame:
    """Append gold rows by day as sales files arrive; the checkpoint makes restarts exact."""
    weather = prepared_weather(silver, zone)
    writer = (gold_stream(sales_stream, weather).writeStream.format("parquet")
              .option("path", gold_root).partitionBy("date_key").outputMode("append"))
    drain(writer, checkpoint)
    return read_layer(spark, gold_root, GOLD_COLUMNS)


def daily_revenue_totals(sales_stream: DataFrame) -> DataFrame:
    """Running per-sale-day totals; no watermark, so no late line is ever dropped."""
    clean = clean_sales(sales_stream).where(F.col("sale_day").isNotNull())
    return clean.groupBy("sale_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.count(F.when(F.col("date_key") > F.col("sale_day"), True)).alias("late_lines"),
    )


def overwrite_sink(path: str):
    """A foreachBatch sink that replaces ``path`` with each complete result (days are few)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def streaming_daily_revenue(spark: SparkSession, sales_stream: DataFrame, sink: str,
                            checkpoint: str) -> DataFrame:
    """Keep running totals in the checkpointed state store and publish the complete table."""
    writer = (daily_revenue_totals(sales_stream).writeStream.outputMode("complete")
              .foreachBatch(overwrite_sink(sink)))
    drain(writer, checkpoint)
    return spark.read.parquet(sink)


STREAMING_DAILY_REVENUE_SQL = r"""
WITH c AS (SELECT CASE WHEN regexp_full_match(sale_date, '\d{8} \d{2}:\d{2}:\d{2}')
                       THEN CAST(try_strptime(sale_date, '%Y%m%d %H:%M:%S') AS DATE) END AS sale_day,
                  CASE WHEN regexp_full_match(trim(units_sold), '[+-]?\d+(\.0|\.00)?')
                       THEN try_cast(regexp_extract(trim(units_sold), '^([+-]?\d+)', 1) AS INTEGER) END AS units,
                  CASE WHEN regexp_full_match(trim(sales_amount), '[+-]?\d+(\.\d+)?')
                       THEN try_cast(round(try_cast(regexp_extract(trim(sales_amount), '^[+-]?\d+(\.\d{1,3})?')
                                             AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END
                       AS amount,
                  date_key
           FROM sales_raw)
SELECT sale_day, count(*) AS lines, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue,
       count(*) FILTER (WHERE date_key > sale_day) AS late_lines
FROM c WHERE sale_day IS NOT NULL GROUP BY sale_day
"""


# ---------------------------------------------------------------- entry points

def run_streaming_gold(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    work = scratch_path(spark, "streaming_gold")
    stream = file_stream(spark, root, glob="sales_raw.parquet")
    silver = silver_weather(read_table(spark, root, "weather_payload"))
    return streaming_gold(spark, stream, silver, work + "/gold", work + "/checkpoint")


def run_streaming_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    work = scratch_path(spark, "streaming_daily_revenue")
    stream = file_stream(spark, root, glob="sales_raw.parquet")
    return streaming_daily_revenue(spark, stream, work + "/totals", work + "/checkpoint")
