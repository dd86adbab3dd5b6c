"""What is missing or outdated: gold days to rebuild, and feeds that open stores did not send."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteomart.functions.parsing import sale_day
from meteomart.operators.sales import CLEAN_SALES_SQL
from meteomart.session import use_utc
from meteomart.streaming.signals import SIGNAL_REJECTS_SQL, validate_signals
from meteomart.tables import read_table


def stale_gold_days(signals: DataFrame, weather_payload: DataFrame, sales_raw: DataFrame) -> DataFrame:
    """One row per day that any source knows: when gold was last built, what came after, and whether to rebuild.

    A valid ready signal tells when its day was built. Later weather documents
    count by store, late sales lines one by one; both are first counted by day
    and time of arrival, so that only small tables meet.
    """
    built = (validate_signals(signals).where("valid").groupBy("date_key").agg(F.max("sent_at").alias("built_at"))
             .select(F.lit("built").alias("kind"), "date_key", "built_at", F.lit(None).cast("timestamp").alias("arrived"),
                     F.lit(0).cast("long").alias("n")))
    nothing = F.lit(None).cast("timestamp").alias("built_at")
    documents = weather_payload.groupBy("date_key", "store_id").agg(F.max("fetched_at").alias("arrived"))
    documents = documents.groupBy("date_key", "arrived").agg(F.count("*").alias("n")).select(
        F.lit("weather").alias("kind"), "date_key", nothing, "arrived", "n")
    day = sale_day("sale_date")
    lines = (sales_raw.groupBy(day.alias("day"), "date_key").agg(F.count("*").alias("n")).where("day is not null")
             .select(F.lit("sales").alias("kind"), F.col("day").alias("date_key"), nothing,
                     F.col("date_key").cast("timestamp").alias("arrived"), "n"))
    # Days are few; each one gets its build time next to its arrivals.
    arrivals = built.unionByName(documents).unionByName(lines).withColumn(
        "built_at", F.max("built_at").over(Window.partitionBy("date_key")))
    never = F.col("built_at").isNull()
    newer_weather = (F.col("kind") == "weather") & (never | (F.col("arrived") > F.col("built_at")))
    late = (F.col("kind") == "sales") & (F.to_date("arrived") > F.col("date_key"))
    newer_lines = late & (never | (F.to_date("arrived") >= F.to_date("built_at")))
    counted = arrivals.groupBy("date_key").agg(
        F.max("built_at").alias("built_at"),
        F.sum(F.when(newer_weather, F.col("n")).otherwise(0)).alias("new_weather_stores"),
        F.sum(F.when(newer_lines, F.col("n")).otherwise(0)).alias("new_late_lines"))
    return counted.withColumn("needs_rebuild", F.col("built_at").isNull() | (F.col("new_weather_stores") > 0)
                              | (F.col("new_late_lines") > 0))


STALE_GOLD_DAYS_SQL = f"""
WITH b AS (SELECT v.date_key, max(r.sent_at) AS built_at
           FROM ({SIGNAL_REJECTS_SQL}) v JOIN ready_signals r USING (signal_id) WHERE v.valid GROUP BY v.date_key),
s AS (SELECT sale_day, date_key FROM ({CLEAN_SALES_SQL}) c WHERE sale_day IS NOT NULL),
d AS (SELECT date_key FROM b UNION SELECT date_key FROM weather_payload UNION SELECT sale_day FROM s),
c AS (SELECT d.date_key, b.built_at,
        (SELECT count(DISTINCT w.store_id) FROM weather_payload w
         WHERE w.date_key = d.date_key AND (b.built_at IS NULL OR w.fetched_at > b.built_at)) AS new_weather_stores,
        (SELECT count(*) FROM s WHERE s.sale_day = d.date_key AND s.date_key > s.sale_day
           AND (b.built_at IS NULL OR s.date_key >= CAST(b.built_at AS DATE))) AS new_late_lines
      FROM d LEFT JOIN b ON b.date_key = d.date_key)
SELECT *, built_at IS NULL OR new_weather_stores > 0 OR new_late_lines > 0 AS needs_rebuild FROM c
"""


def open_store_days(store_periods: DataFrame, first_day: str | Column, last_day: str | Column) -> DataFrame:
    """Each day (``day``) from the first to the last on which one of a store's periods has it open, once."""
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    opened, closed = F.greatest("opened_on", first), F.least(F.coalesce("closed_on", last), last)
    return store_periods.where(opened <= closed).select(
        "store_id", F.explode(F.sequence(opened, closed)).alias("day")).distinct()


def missing_feed_runs(store_periods: DataFrame, sales_raw: DataFrame, weather_payload: DataFrame,
                      first_day: str = "2024-01-01", last_day: str = "2024-03-31") -> DataFrame:
    """The longest runs of days on which an open store sent no sales, or got no weather document.

    A store is open on every day that one of its periods covers; overlapping and
    touching periods make one opening, and a closed day ends a run. A line counts
    for the day of its sale, however late it landed.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    open_days = open_store_days(store_periods, first_day, last_day)
    seen = (sales_raw.select(F.lit("sales").alias("feed"), "store_id", sale_day("sale_date").alias("day"))
            .unionByName(weather_payload.select(F.lit("weather").alias("feed"), "store_id", F.col("date_key").alias("day")))
            .where(F.col("day").between(first, last)).distinct())
    expected = open_days.select(F.explode(F.array(F.lit("sales"), F.lit("weather"))).alias("feed"), "store_id", "day")
    absent = expected.join(seen, ["feed", "store_id", "day"], "left_anti")
    # In a run, the day moves on as fast as the row number.
    place = F.row_number().over(Window.partitionBy("feed", "store_id").orderBy("day"))
    return (absent.withColumn("start", F.date_sub("day", place)).groupBy("feed", "store_id", "start")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"))
            .drop("start"))


MISSING_FEED_RUNS_SQL = f"""
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
o AS (SELECT DISTINCT p.store_id, d.day FROM store_periods p JOIN d
      ON d.day >= p.opened_on AND (p.closed_on IS NULL OR d.day <= p.closed_on)),
m AS (SELECT 'sales' AS feed, o.* FROM o WHERE NOT EXISTS (
        SELECT 1 FROM ({CLEAN_SALES_SQL}) c WHERE c.store_id = o.store_id AND c.sale_day = o.day)
      UNION ALL
      SELECT 'weather', o.* FROM o WHERE NOT EXISTS (
        SELECT 1 FROM weather_payload w WHERE w.store_id = o.store_id AND w.date_key = o.day)),
s AS (SELECT *, lag(day) OVER (PARTITION BY feed, store_id ORDER BY day) IS DISTINCT FROM day - 1 AS starts FROM m),
r AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY feed, store_id ORDER BY day) AS run FROM s)
SELECT feed, store_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days
FROM r GROUP BY feed, store_id, run
"""


def run_stale_gold_days(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return stale_gold_days(read_table(spark, root, "ready_signals"), read_table(spark, root, "weather_payload"),
                           read_table(spark, root, "sales_raw"))


def run_missing_feed_runs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return missing_feed_runs(read_table(spark, root, "store_periods"), read_table(spark, root, "sales_raw"),
                             read_table(spark, root, "weather_payload"))
