"""The gold layer: each valid sales line joined to its store's weather that day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.functions.weather import parse_document
from meteomart.operators.days import only_days
from meteomart.operators.joins import BROADCAST_MAX_BYTES, data_bytes
from meteomart.operators.sales import CLEAN_SALES_SQL, clean_sales
from meteomart.operators.weather import (
    SILVER_WEATHER_SQL, USABLE_WEATHER_SQL, flatten_weather, latest_documents, silver_weather,
    usable_weather,
)
from meteomart.session import checkpointed, use_utc
from meteomart.tables import read_table

GOLD_COLUMNS = [
    "store_id", "date_key", "product_name", "units_sold", "sales_amount",
    "temperature_celsius", "humidity_percent", "weather_condition", "weather_description",
    "sale_date",
]
EXPECTED_SALES_COLUMNS = [
    "transaction_id", "store_id", "sale_date", "product_id", "product_name", "units_sold",
    "sales_amount",
]
# Columns the landing adds beside the file's own header: the day folder and the file.
LANDING_COLUMNS = ("date_key", "file_name")
WEATHER_COLUMNS = ["temperature_celsius", "humidity_percent", "weather_condition", "weather_description"]


class SchemaMismatch(ValueError):
    """Raised when landed sales columns differ from the expected header."""


class DuplicateWeather(ValueError):
    """Raised when two weather rows share a store and day, which would multiply sales."""


def check_sales_columns(sales_raw: DataFrame) -> None:
    """Fail unless the file columns are exactly the expected seven, in order."""
    file_cols = [c for c in sales_raw.columns if c not in LANDING_COLUMNS]
    if file_cols != EXPECTED_SALES_COLUMNS:
        missing = [c for c in EXPECTED_SALES_COLUMNS if c not in file_cols]
        extra = [c for c in file_cols if c not in EXPECTED_SALES_COLUMNS]
        raise SchemaMismatch(
            f"sales columns {file_cols} differ from {EXPECTED_SALES_COLUMNS}: "
            f"missing={missing} extra={extra} reordered={not missing and not extra}"
        )


def eligible_sales(sales_raw: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """Typed lines whose sale day is real and equals their landing day."""
    clean = clean_sales(only_days(sales_raw, days))
    return clean.where(F.col("sale_day") == F.col("date_key"))


def weather_for_join(weather_payload: DataFrame, zone: str = "UTC",
                     days: Sequence[str] | None = None, check_unique: bool = True) -> DataFrame:
    """Usable weather of the raw documents, ready to join (see ``prepared_weather``)."""
    return prepared_weather(silver_weather(only_days(weather_payload, days)), zone, check_unique)


def prepared_weather(silver: DataFrame, zone: str = "UTC", check_unique: bool = True) -> DataFrame:
    """Usable silver weather renamed to gold names, materialised once in the shared folder.

    The result is at most one row per store and day, so its size is bounded by
    stores x days; it is checked for uniqueness and counted before the join
    decides whether to broadcast it.
    """
    usable = usable_weather(silver, zone).select(
        "store_id", "date_key",
        F.col("temp_celsius").alias("temperature_celsius"),
        "humidity_percent",
        F.col("weather_main").alias("weather_condition"),
        F.col("weather_desc").alias("weather_description"),
    )
    weather = checkpointed(usable)
    if check_unique:
        dup = weather.groupBy("store_id", "date_key").count().where(F.col("count") > 1)
        if dup.limit(1).count() > 0:
            raise DuplicateWeather("two weather rows share a store and day")
    return weather


def join_weather(facts: DataFrame, weather: DataFrame, how: str = "inner",
                 broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
                 hot_key_rows: int = 5_000_000) -> DataFrame:
    """Equi-join facts to weather on (store_id, date_key).

    Weather holds at most one row per store-day. When its measured size
    is small enough it is broadcast, so the fact side (which may hold one hot
    store with a large share of lines) is never shuffled. Otherwise the join
    shuffles, with hot keys split out first: store-days with more than
    ``hot_key_rows`` facts (a bounded list, at most total / hot_key_rows keys)
    join against just their own weather rows by broadcast, and only the
    remaining keys go through the shuffle join.
    """
    keys = ["store_id", "date_key"]
    if data_bytes(weather) <= broadcast_max_bytes:
        return facts.join(F.broadcast(weather), keys, how)
    hot = checkpointed(facts.groupBy(*keys).count().where(F.col("count") > hot_key_rows).select(*keys))
    if hot.limit(1).count() == 0:
        return facts.join(weather, keys, how)
    hot_weather = weather.join(F.broadcast(hot), keys, "left_semi")
    hot_part = facts.join(F.broadcast(hot), keys, "left_semi").join(F.broadcast(hot_weather), keys, how)
    cold_part = facts.join(F.broadcast(hot), keys, "left_anti").join(weather, keys, how)
    return hot_part.unionByName(cold_part)


def gold_rows(sales_raw: DataFrame, weather_payload: DataFrame, zone: str = "UTC",
              days: Sequence[str] | None = None) -> DataFrame:
    """Each eligible sales line with its store-day weather; repeats are kept."""
    return gold_from_silver(sales_raw, silver_weather(only_days(weather_payload, days)), zone, days)


def gold_from_silver(sales_raw: DataFrame, silver: DataFrame, zone: str = "UTC",
                     days: Sequence[str] | None = None) -> DataFrame:
    """Gold rows from landed sales and the silver weather layer."""
    check_sales_columns(sales_raw)
    sales = eligible_sales(sales_raw, days).select(
        "store_id", "date_key", "product_name", "units_sold", "sales_amount"
    )
    weather = prepared_weather(only_days(silver, days), zone)
    joined = join_weather(sales, weather)
    return joined.select(*GOLD_COLUMNS[:-1], F.col("date_key").alias("sale_date"))


GOLD_SQL = f"""
WITH s AS (SELECT * FROM ({CLEAN_SALES_SQL}) c WHERE sale_day = date_key),
u AS ({USABLE_WEATHER_SQL})
SELECT s.store_id, s.date_key, s.product_name, s.units_sold, s.sales_amount,
       u.temp_celsius AS temperature_celsius, u.humidity_percent, u.weather_main AS weather_condition,
       u.weather_desc AS weather_description, s.date_key AS sale_date
FROM s JOIN u ON s.store_id = u.store_id AND s.date_key = u.date_key
"""


# ---------------------------------------------------------------- daily aggregates

def store_day_sales(sales: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Lines, units and revenue per store-day (and extra keys), aggregated before any join."""
    return sales.groupBy("store_id", "date_key", *extra_keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


def daily_store_sales_weather(sales_raw: DataFrame, weather_payload: DataFrame,
                              zone: str = "UTC") -> DataFrame:
    """Matched sales totals per store-day next to that day's weather.

    Equal to aggregating gold, but sales are pre-aggregated per store-day
    (map-side partial aggregation) before the join, so only one row per
    store-day meets the weather table.
    """
    return daily_from_silver(sales_raw, silver_weather(weather_payload), zone)


def daily_from_silver(sales_raw: DataFrame, silver: DataFrame, zone: str = "UTC") -> DataFrame:
    """``daily_store_sales_weather`` from an existing silver layer."""
    weather = prepared_weather(silver, zone)
    totals = store_day_sales(eligible_sales(sales_raw))
    return join_weather(totals, weather).select(
        "store_id", "date_key", "lines", "units", "revenue", *WEATHER_COLUMNS
    )


DAILY_STORE_SALES_WEATHER_SQL = f"""
SELECT store_id, date_key, count(*) AS lines, CAST(sum(units_sold) AS BIGINT) AS units,
       CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(28,2)) AS revenue,
       any_value(temperature_celsius) AS temperature_celsius, any_value(humidity_percent) AS humidity_percent,
       any_value(weather_condition) AS weather_condition, any_value(weather_description) AS weather_description
FROM ({GOLD_SQL}) g GROUP BY store_id, date_key
"""


def gold_stage_counts(sales_raw: DataFrame, weather_payload: DataFrame) -> DataFrame:
    """Per day: silver weather rows seen, sales lines landed and gold rows produced."""
    silver = checkpointed(silver_weather(weather_payload))
    weather_rows = silver.groupBy("date_key").agg(F.count(F.lit(1)).alias("weather_rows"))
    sales_rows = sales_raw.groupBy("date_key").agg(F.count(F.lit(1)).alias("sales_rows"))
    gold = daily_from_silver(sales_raw, silver).groupBy("date_key").agg(
        F.sum("lines").alias("gold_rows"))
    out = weather_rows.join(sales_rows, "date_key", "full").join(gold, "date_key", "left")
    return out.select(
        "date_key",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("weather_rows", "sales_rows", "gold_rows")],
    )


GOLD_STAGE_COUNTS_SQL = f"""
WITH w AS (SELECT date_key, count(*) AS n FROM ({SILVER_WEATHER_SQL}) s GROUP BY date_key),
s AS (SELECT date_key, count(*) AS n FROM sales_raw GROUP BY date_key),
g AS (SELECT date_key, count(*) AS n FROM ({GOLD_SQL}) g GROUP BY date_key),
d AS (SELECT date_key FROM w UNION SELECT date_key FROM s)
SELECT d.date_key, coalesce(w.n, 0) AS weather_rows, coalesce(s.n, 0) AS sales_rows,
       coalesce(g.n, 0) AS gold_rows
FROM d LEFT JOIN w USING (date_key) LEFT JOIN s USING (date_key) LEFT JOIN g USING (date_key)
"""


def unmatched_sales(sales_raw: DataFrame, weather_payload: DataFrame) -> DataFrame:
    """Lines gold drops, per landing day, store (as landed) and first applicable reason."""
    clean = clean_sales(sales_raw)
    reason = (
        F.when(F.col("sale_day").isNull(), "bad_sale_date")
        .when(F.col("sale_day") != F.col("date_key"), "late_line")
    )
    counted = clean.groupBy("date_key", "store_id", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"))
    weather_keys = weather_for_join(weather_payload).select(
        "store_id", "date_key", F.lit(True).alias("_has_weather"))
    labelled = join_weather(counted, weather_keys, how="left")
    final_reason = F.coalesce(
        F.col("reason"), F.when(F.col("_has_weather").isNull(), F.lit("no_weather")))
    return (
        labelled.select("date_key", "store_id", final_reason.alias("reason"), "lines")
        .where(F.col("reason").isNotNull())
    )


UNMATCHED_SALES_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL}), u AS ({USABLE_WEATHER_SQL}),
r AS (SELECT c.date_key, c.store_id,
             CASE WHEN c.sale_day IS NULL THEN 'bad_sale_date'
                  WHEN c.sale_day <> c.date_key THEN 'late_line'
                  WHEN u.store_id IS NULL THEN 'no_weather' END AS reason
      FROM c LEFT JOIN u ON c.store_id = u.store_id AND c.date_key = u.date_key)
SELECT date_key, store_id, reason, count(*) AS lines FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""


def weather_without_sales(sales_raw: DataFrame, weather_payload: DataFrame) -> DataFrame:
    """Usable store-day weather with no gold line for that store and day."""
    weather = weather_for_join(weather_payload)
    keys = eligible_sales(sales_raw).select("store_id", "date_key").distinct()
    return weather.join(keys, ["store_id", "date_key"], "left_anti").select(
        "store_id", "date_key", F.col("weather_condition").alias("weather_main"))


WEATHER_WITHOUT_SALES_SQL = f"""
WITH s AS (SELECT * FROM ({CLEAN_SALES_SQL}) c WHERE sale_day = date_key)
SELECT u.store_id, u.date_key, u.weather_main FROM ({USABLE_WEATHER_SQL}) u
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.store_id = u.store_id AND s.date_key = u.date_key)
"""


def store_weather_coverage(store_master: DataFrame, sales_raw: DataFrame,
                           weather_payload: DataFrame) -> DataFrame:
    """Per known store: days with valid sales, usable weather and matched gold rows."""
    weather = weather_for_join(weather_payload)
    sales_keys = eligible_sales(sales_raw).select("store_id", "date_key").distinct()
    gold_keys = join_weather(sales_keys, weather.select("store_id", "date_key"))
    stores = store_master.select("store_id").distinct()

    def days(keys: DataFrame, name: str) -> DataFrame:
        return keys.groupBy("store_id").agg(F.countDistinct("date_key").alias(name))

    out = (
        stores.join(days(sales_keys, "sales_days"), "store_id", "left")
        .join(days(weather, "weather_days"), "store_id", "left")
        .join(days(gold_keys, "gold_days"), "store_id", "left")
    )
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("sales_days", "weather_days", "gold_days")]
    out = out.select("store_id", *filled)
    return out.withColumn(
        "coverage",
        F.when(F.col("sales_days") > 0, F.col("gold_days") / F.col("sales_days")),
    )


STORE_WEATHER_COVERAGE_SQL = f"""
WITH s AS (SELECT DISTINCT store_id, date_key FROM ({CLEAN_SALES_SQL}) c WHERE sale_day = date_key),
u AS (SELECT DISTINCT store_id, date_key FROM ({USABLE_WEATHER_SQL}) w),
g AS (SELECT s.store_id, s.date_key FROM s JOIN u USING (store_id, date_key)),
m AS (SELECT DISTINCT store_id FROM store_master)
SELECT m.store_id,
       (SELECT count(*) FROM s WHERE s.store_id = m.store_id) AS sales_days,
       (SELECT count(*) FROM u WHERE u.store_id = m.store_id) AS weather_days,
       (SELECT count(*) FROM g WHERE g.store_id = m.store_id) AS gold_days,
       CASE WHEN (SELECT count(*) FROM s WHERE s.store_id = m.store_id) > 0
            THEN (SELECT count(*) FROM g WHERE g.store_id = m.store_id)::DOUBLE
                 / (SELECT count(*) FROM s WHERE s.store_id = m.store_id) END AS coverage
FROM m
"""


def store_day_gaps(sales_raw: DataFrame, weather_payload: DataFrame) -> DataFrame:
    """Why store-days with valid sales have no usable weather, per store and reason.

    Reasons, first that applies: 'no_document' (nothing landed for the
    store-day), 'invalid_json' (the kept document does not parse),
    'no_timestamp' (no observation time) and 'other_day' (observed on
    another UTC day than its folder).
    """
    docs = checkpointed(latest_documents(weather_payload))
    parsed = docs.select("store_id", "date_key", parse_document("payload").alias("_d"))
    silver = flatten_weather(docs).select("store_id", "date_key", "timestamp")
    state = parsed.join(silver, ["store_id", "date_key"], "left").select(
        "store_id", "date_key",
        F.when(F.col("_d").isNull(), "invalid_json")
        .when(F.col("timestamp").isNull(), "no_timestamp")
        .when(F.to_date("timestamp") != F.col("date_key"), "other_day").alias("reason"))
    per_day = store_day_sales(eligible_sales(sales_raw)).select("store_id", "date_key", "lines")
    labelled = per_day.join(state.withColumn("_doc", F.lit(True)), ["store_id", "date_key"], "left").select(
        "store_id", "lines",
        F.when(F.col("_doc").isNull(), "no_document").otherwise(F.col("reason")).alias("reason"))
    return labelled.where(F.col("reason").isNotNull()).groupBy("store_id", "reason").agg(
        F.count(F.lit(1)).alias("store_days"), F.sum("lines").cast("bigint").alias("lines"))


STORE_DAY_GAPS_SQL = f"""
WITH s AS (SELECT store_id, date_key, count(*) AS lines FROM ({CLEAN_SALES_SQL}) c
           WHERE sale_day = date_key GROUP BY ALL),
d AS (SELECT date_key, store_id, payload FROM (SELECT *, row_number() OVER (PARTITION BY date_key, store_id
        ORDER BY fetched_at DESC, payload DESC) AS rn FROM weather_payload) x WHERE rn = 1),
w AS ({SILVER_WEATHER_SQL}),
r AS (SELECT s.store_id, s.lines,
             CASE WHEN d.store_id IS NULL THEN 'no_document' WHEN NOT json_valid(d.payload) THEN 'invalid_json'
                  WHEN w."timestamp" IS NULL THEN 'no_timestamp'
                  WHEN CAST(w."timestamp" AS DATE) <> s.date_key THEN 'other_day' END AS reason
      FROM s LEFT JOIN d ON s.store_id = d.store_id AND s.date_key = d.date_key
             LEFT JOIN w ON s.store_id = w.store_id AND s.date_key = w.date_key)
SELECT store_id, reason, count(*) AS store_days, CAST(sum(lines) AS BIGINT) AS lines
FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------- entry points

def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, root, "sales_raw"), read_table(spark, root, "weather_payload")


def run_gold(spark: SparkSession, root: str) -> DataFrame:
    return gold_rows(*_inputs(spark, root))


def run_daily_store_sales_weather(spark: SparkSession, root: str) -> DataFrame:
    return daily_store_sales_weather(*_inputs(spark, root))


def run_gold_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return gold_stage_counts(*_inputs(spark, root))


def run_unmatched_sales(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_sales(*_inputs(spark, root))


def run_weather_without_sales(spark: SparkSession, root: str) -> DataFrame:
    return weather_without_sales(*_inputs(spark, root))


def run_store_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    return store_day_gaps(*_inputs(spark, root))


def run_store_weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    sales, weather = _inputs(spark, root)
    return store_weather_coverage(read_table(spark, root, "store_master"), sales, weather)
