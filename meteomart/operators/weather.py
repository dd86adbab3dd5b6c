"""Raw weather documents: landing, flattening to silver, profiling and time series."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteomart.functions import weather as W
from meteomart.functions.text import raw_weather_key
from meteomart.session import ensure_on_executors, use_utc
from meteomart.tables import read_table

SILVER_COLUMNS = ["store_id", "date_key", "temp_celsius", "humidity_percent", "wind_speed",
                  "weather_main", "weather_desc", "timestamp"]

# ---------------------------------------------------------------- raw layer

LAND_RAW_WEATHER_SQL = """
SELECT date_key, store_id, fetched_at, payload,
       'raw/weather/date_key=' || strftime(date_key, '%Y-%m-%d') || '/store_id=' || store_id
         || '/weather_data.json' AS object_key
FROM (SELECT *, row_number() OVER (PARTITION BY date_key, store_id
                                   ORDER BY fetched_at DESC, payload DESC) AS rn
      FROM weather_payload) d
WHERE rn = 1
"""


def latest_documents(weather_payload: DataFrame) -> DataFrame:
    """The document the last fetch stored for each (day, store) folder.

    Greatest ``fetched_at`` wins; ties go to the greatest payload in binary
    order, so identical repeats collapse. One aggregation with map-side
    partial results: only one candidate per key leaves each map task.
    """
    best = weather_payload.groupBy("date_key", "store_id").agg(
        F.max(F.struct("fetched_at", "payload")).alias("_doc")
    )
    return best.select(
        "date_key",
        "store_id",
        F.col("_doc.fetched_at").alias("fetched_at"),
        F.col("_doc.payload").alias("payload"),
        raw_weather_key(F.col("date_key"), F.col("store_id")).alias("object_key"),
    )


# ---------------------------------------------------------------- silver

def _number(doc: Column, path: str) -> Column:
    """A leaf as double when it is a JSON number or numeric text; booleans and objects give null."""
    leaf = W.get(doc, path, "variant")
    return F.when(W.kind(leaf).isin("number", "string"), W.get(doc, path, "double"))


def document_fields(doc: Column) -> list[Column]:
    """Typed silver measures of a parsed document (VARIANT)."""
    dt = W.get(doc, "$.dt", "bigint")
    return [
        _number(doc, "$.main.temp").alias("temp_celsius"),
        _number(doc, "$.main.humidity").try_cast("int").alias("humidity_percent"),
        _number(doc, "$.wind.speed").alias("wind_speed"),
        W.get(doc, "$.weather[0].main", "string").alias("weather_main"),
        W.get(doc, "$.weather[0].description", "string").alias("weather_desc"),
        W.epoch_to_timestamp(dt).alias("timestamp"),
    ]


def flatten_weather(documents: DataFrame) -> DataFrame:
    """One typed silver row per document that is valid JSON.

    Numbers may arrive as JSON numbers or quoted text; humidity is truncated
    toward zero; only the first condition counts; epochs above 10^12 are
    milliseconds.
    """
    parsed = W.with_document(documents.select("store_id", "date_key", "payload"), "payload").where(
        F.col("_doc").isNotNull())
    return parsed.select("store_id", "date_key", *document_fields(F.col("_doc")))


def invalid_documents(documents: DataFrame) -> DataFrame:
    """Documents quarantined from silver because the payload is not valid JSON."""
    return documents.where(W.parse_document("payload").isNull())


def silver_weather(weather_payload: DataFrame) -> DataFrame:
    return flatten_weather(latest_documents(weather_payload))


def usable_weather(silver: DataFrame, zone: str = "UTC") -> DataFrame:
    """Silver rows whose observation day (in ``zone``) equals their folder day."""
    return silver.where(W.observation_day(F.col("timestamp"), zone) == F.col("date_key"))


SILVER_WEATHER_SQL = f"""
WITH land AS ({LAND_RAW_WEATHER_SQL}),
j AS (SELECT store_id, date_key, payload,
             try_cast(json_extract_string(payload, '$.dt') AS BIGINT) AS dt
      FROM land WHERE json_valid(payload))
SELECT store_id, date_key,
       try_cast(json_extract_string(payload, '$.main.temp') AS DOUBLE) AS temp_celsius,
       try_cast(trunc(try_cast(json_extract_string(payload, '$.main.humidity') AS DOUBLE)) AS INTEGER)
         AS humidity_percent,
       try_cast(json_extract_string(payload, '$.wind.speed') AS DOUBLE) AS wind_speed,
       CASE WHEN json_type(payload, '$.weather') = 'ARRAY'
            THEN json_extract_string(payload, '$.weather[0].main') END AS weather_main,
       CASE WHEN json_type(payload, '$.weather') = 'ARRAY'
            THEN json_extract_string(payload, '$.weather[0].description') END AS weather_desc,
       make_timestamp(CASE WHEN dt > 1000000000000 THEN dt // 1000 ELSE dt END * 1000000) AS "timestamp"
FROM j
"""

USABLE_WEATHER_SQL = f"""
SELECT * FROM ({SILVER_WEATHER_SQL}) s WHERE CAST("timestamp" AS DATE) = date_key
"""


# ---------------------------------------------------------------- profiles

def weather_quality_report(weather_payload: DataFrame) -> DataFrame:
    """Per folder day: invalid JSON, millisecond epochs, text numbers and missing conditions."""
    docs = latest_documents(weather_payload).select(
        "date_key", W.parse_document("payload").alias("d")
    )
    d = F.col("d")
    valid = d.isNotNull()
    temp = W.get(d, "$.main.temp", "variant")
    hum = W.get(d, "$.main.humidity", "variant")
    hum_num = W.get(d, "$.main.humidity", "double")
    conditions = W.get(d, "$.weather", "array<variant>")

    def n(cond: Column) -> Column:
        return F.count(F.when(valid & cond, True))

    return docs.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(~valid, True)).alias("invalid_json"),
        n(W.get(d, "$.dt", "bigint") > F.lit(W.MILLISECOND_EPOCH_THRESHOLD)).alias("ms_epoch"),
        n(W.kind(temp) == "string").alias("text_temp"),
        n(W.kind(hum) == "string").alias("text_humidity"),
        n((W.kind(hum) == "number") & (hum_num != F.floor(hum_num))).alias("fractional_humidity"),
        n(conditions.isNull() | (F.size(conditions) == 0)).alias("no_condition"),
        n(F.size(conditions) > 1).alias("extra_conditions"),
        n(temp.isNull() | F.is_variant_null(temp)).alias("no_temp"),
    )


WEATHER_QUALITY_REPORT_SQL = f"""
WITH land AS ({LAND_RAW_WEATHER_SQL}),
d AS (SELECT date_key, CASE WHEN json_valid(payload) THEN payload END AS p FROM land)
SELECT date_key, count(*) AS documents,
  count(*) FILTER (WHERE p IS NULL) AS invalid_json,
  count(*) FILTER (WHERE try_cast(json_extract_string(p, '$.dt') AS BIGINT) > 1000000000000) AS ms_epoch,
  count(*) FILTER (WHERE json_type(p, '$.main.temp') = 'VARCHAR') AS text_temp,
  count(*) FILTER (WHERE json_type(p, '$.main.humidity') = 'VARCHAR') AS text_humidity,
  count(*) FILTER (WHERE json_type(p, '$.main.humidity') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                   AND CAST(json_extract(p, '$.main.humidity') AS DOUBLE) % 1 <> 0) AS fractional_humidity,
  count(*) FILTER (WHERE p IS NOT NULL AND (coalesce(json_type(p, '$.weather'), 'NULL') <> 'ARRAY'
                   OR json_array_length(p, '$.weather') = 0)) AS no_condition,
  count(*) FILTER (WHERE json_type(p, '$.weather') = 'ARRAY'
                   AND json_array_length(p, '$.weather') > 1) AS extra_conditions,
  count(*) FILTER (WHERE p IS NOT NULL AND coalesce(json_type(p, '$.main.temp'), 'NULL') = 'NULL') AS no_temp
FROM d GROUP BY date_key
"""


def _json_kind(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


def _field_kinds(doc, prefix: str, out: set) -> None:
    """Collect (path, kind) for every object key below ``doc``; arrays add '[]'."""
    if isinstance(doc, dict):
        for key, value in doc.items():
            path = f"{prefix}.{key}" if prefix else key
            out.add((path, _json_kind(value)))
            _field_kinds(value, path, out)
    elif isinstance(doc, list):
        for value in doc:
            _field_kinds(value, prefix + "[]", out)


def _paths_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        seen: set = set()
        for period, text in zip(pdf["period"], pdf["payload"]):
            pairs: set = set()
            _field_kinds(json.loads(text), "", pairs)
            seen.update((period, p, k) for p, k in pairs)
        yield pd.DataFrame(list(seen), columns=["period", "path", "kind"])


def payload_schema_drift(weather_payload: DataFrame, cut_day: str = "2024-02-01") -> DataFrame:
    """Fields added, retyped or removed between documents before and from ``cut_day``.

    Spark validates the JSON and keeps objects only; a small per-document
    walker lists (path, kind) pairs, deduplicated per Arrow batch, and the
    kind sets per period are combined with a Spark aggregation.
    """
    ensure_on_executors(weather_payload.sparkSession)
    objects = weather_payload.select(
        F.when(F.col("date_key") < F.lit(cut_day).cast("date"), "base").otherwise("new").alias("period"),
        "payload",
    ).where(W.is_object(W.parse_document("payload")))
    kinds = (
        objects.mapInPandas(_paths_of_batches, "period string, path string, kind string")
        .groupBy("path")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("period") == "base", F.col("kind")))).alias("base_kinds"),
            F.array_sort(F.collect_set(F.when(F.col("period") == "new", F.col("kind")))).alias("new_kinds"),
        )
    )
    change = (
        F.when(F.size("base_kinds") == 0, "added")
        .when(F.size("new_kinds") == 0, "removed")
        .when(F.col("base_kinds") != F.col("new_kinds"), "retyped")
        .otherwise("same")
    )
    return kinds.select("path", "base_kinds", "new_kinds", change.alias("change"))


PAYLOAD_SCHEMA_DRIFT_SQL = r"""
WITH docs AS (SELECT CASE WHEN date_key < DATE '2024-02-01' THEN 'base' ELSE 'new' END AS period, payload
              FROM weather_payload WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
t AS (SELECT d.period, regexp_replace(substr(j.fullkey, 3), '\[[0-9]+\]', '[]', 'g') AS path,
             CASE j.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                         WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
      FROM docs d, json_tree(d.payload) j
      WHERE j.fullkey <> '$' AND NOT ends_with(j.fullkey, ']')),
k AS (SELECT path,
             coalesce(list_sort(list(DISTINCT kind) FILTER (WHERE period = 'base')), []) AS base_kinds,
             coalesce(list_sort(list(DISTINCT kind) FILTER (WHERE period = 'new')), []) AS new_kinds
      FROM t GROUP BY path)
SELECT path, base_kinds, new_kinds,
       CASE WHEN len(base_kinds) = 0 THEN 'added' WHEN len(new_kinds) = 0 THEN 'removed'
            WHEN base_kinds <> new_kinds THEN 'retyped' ELSE 'same' END AS change
FROM k
"""


def weather_refetch_changes(weather_payload: DataFrame) -> DataFrame:
    """For store-days fetched more than once: what the last document changed versus the first."""
    g = weather_payload.distinct().groupBy("date_key", "store_id").agg(
        F.countDistinct("fetched_at").alias("fetches"),
        F.min(F.struct("fetched_at", "payload")).alias("_first"),
        F.max(F.struct("fetched_at", "payload")).alias("_last"),
    ).where(F.col("fetches") >= 2)
    first = W.parse_document(F.col("_first.payload"))
    last = W.parse_document(F.col("_last.payload"))
    ft = _number(first, "$.main.temp")
    lt = _number(last, "$.main.temp")
    fc = W.get(first, "$.weather[0].main", "string")
    lc = W.get(last, "$.weather[0].main", "string")
    return g.select(
        "date_key", "store_id", "fetches",
        ft.alias("first_temp"), lt.alias("last_temp"), (lt - ft).alias("temp_change"),
        fc.alias("first_condition"), lc.alias("last_condition"),
        (~fc.eqNullSafe(lc)).alias("condition_changed"),
    )


WEATHER_REFETCH_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM weather_payload),
g AS (SELECT date_key, store_id, count(DISTINCT fetched_at) AS fetches,
             arg_min(payload, (fetched_at, payload)) AS fp, arg_max(payload, (fetched_at, payload)) AS lp
      FROM d GROUP BY date_key, store_id HAVING count(DISTINCT fetched_at) >= 2),
v AS (SELECT date_key, store_id, fetches, CASE WHEN json_valid(fp) THEN fp END AS f,
             CASE WHEN json_valid(lp) THEN lp END AS l FROM g),
t AS (SELECT date_key, store_id, fetches,
             try_cast(json_extract_string(f, '$.main.temp') AS DOUBLE) AS first_temp,
             try_cast(json_extract_string(l, '$.main.temp') AS DOUBLE) AS last_temp,
             CASE WHEN json_type(f, '$.weather') = 'ARRAY' THEN json_extract_string(f, '$.weather[0].main') END
               AS first_condition,
             CASE WHEN json_type(l, '$.weather') = 'ARRAY' THEN json_extract_string(l, '$.weather[0].main') END
               AS last_condition
      FROM v)
SELECT date_key, store_id, fetches, first_temp, last_temp, last_temp - first_temp AS temp_change,
       first_condition, last_condition, first_condition IS DISTINCT FROM last_condition AS condition_changed
FROM t
"""


def weather_key_conflicts(silver: DataFrame, zone: str = "UTC") -> DataFrame:
    """Stores with two or more silver observations on one calendar day across folders."""
    obs = silver.where(F.col("timestamp").isNotNull()).select(
        "store_id", W.observation_day(F.col("timestamp"), zone).alias("obs_day"), "date_key"
    )
    return (
        obs.groupBy("store_id", "obs_day")
        .agg(F.count(F.lit(1)).alias("observations"),
             F.array_sort(F.collect_set("date_key")).alias("date_keys"))
        .where(F.col("observations") >= 2)
    )


WEATHER_KEY_CONFLICTS_SQL = f"""
SELECT store_id, CAST("timestamp" AS DATE) AS obs_day, count(*) AS observations,
       list_sort(list(DISTINCT date_key)) AS date_keys
FROM ({SILVER_WEATHER_SQL}) s WHERE "timestamp" IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""


# Stores sit in a fixed UTC+07:00 zone.
STORE_LOCAL_OFFSET = "+07:00"


def observation_day_shift(silver: DataFrame) -> DataFrame:
    """Per folder day: observations landing on another calendar day, in UTC and store-local time."""
    ts = F.col("timestamp")
    utc_day = F.to_date(ts)
    local_day = F.to_date(F.from_utc_timestamp(ts, STORE_LOCAL_OFFSET))
    return silver.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(ts.isNull(), True)).alias("no_time"),
        F.count(F.when(utc_day != F.col("date_key"), True)).alias("utc_shifted"),
        F.count(F.when(local_day != F.col("date_key"), True)).alias("local_shifted"),
    )


OBSERVATION_DAY_SHIFT_SQL = f"""
SELECT date_key, count(*) AS observations,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS no_time,
       count(*) FILTER (WHERE CAST("timestamp" AS DATE) <> date_key) AS utc_shifted,
       count(*) FILTER (WHERE CAST("timestamp" + INTERVAL 7 HOUR AS DATE) <> date_key) AS local_shifted
FROM ({SILVER_WEATHER_SQL}) s GROUP BY date_key
"""


def daily_weather_summary(usable: DataFrame) -> DataFrame:
    """Per day and condition: stores, mean temperature and humidity, strongest wind."""
    return usable.groupBy("date_key", "weather_main").agg(
        F.count(F.lit(1)).alias("stores"),
        F.avg("temp_celsius").alias("avg_temp"),
        F.avg(F.col("humidity_percent").cast("double")).alias("avg_humidity"),
        F.max("wind_speed").alias("max_wind"),
    )


DAILY_WEATHER_SUMMARY_SQL = f"""
SELECT date_key, weather_main, count(*) AS stores, avg(temp_celsius) AS avg_temp,
       avg(CAST(humidity_percent AS DOUBLE)) AS avg_humidity, max(wind_speed) AS max_wind
FROM ({USABLE_WEATHER_SQL}) u GROUP BY ALL
"""


def rolling_temperature_7d(usable: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day mean temperature per store and change from the previous row."""
    day = F.unix_date("date_key")
    by_store = Window.partitionBy("store_id").orderBy(day)
    trailing = by_store.rangeBetween(-6, 0)
    t = F.col("temp_celsius")
    return usable.select(
        "store_id", "date_key", "temp_celsius",
        F.avg(t).over(trailing).alias("avg_temp_7d"),
        F.count(t).over(trailing).alias("obs_7d"),
        (t - F.lag(t).over(by_store)).alias("temp_change"),
    )


ROLLING_TEMPERATURE_7D_SQL = f"""
SELECT store_id, date_key, temp_celsius,
       avg(temp_celsius) OVER w AS avg_temp_7d, count(temp_celsius) OVER w AS obs_7d,
       temp_celsius - lag(temp_celsius) OVER (PARTITION BY store_id ORDER BY date_key) AS temp_change
FROM ({USABLE_WEATHER_SQL}) u
WINDOW w AS (PARTITION BY store_id ORDER BY date_key RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def wet_day_streaks(usable: DataFrame) -> DataFrame:
    """Maximal runs of consecutive wet days per store (gaps-and-islands)."""
    wet = usable.where(W.is_wet(F.col("weather_main"))).select("store_id", "date_key")
    island = F.unix_date("date_key") - F.row_number().over(
        Window.partitionBy("store_id").orderBy("date_key")
    )
    return (
        wet.withColumn("_island", island)
        .groupBy("store_id", "_island")
        .agg(F.min("date_key").alias("start_day"), F.max("date_key").alias("end_day"))
        .select("store_id", "start_day", "end_day",
                (F.datediff("end_day", "start_day") + 1).alias("days"))
    )


WET_DAY_STREAKS_SQL = f"""
WITH w AS (SELECT store_id, date_key,
                  date_diff('day', DATE '1970-01-01', date_key)
                    - row_number() OVER (PARTITION BY store_id ORDER BY date_key) AS island
           FROM ({USABLE_WEATHER_SQL}) u WHERE weather_main IN ('Rain', 'Drizzle', 'Thunderstorm'))
SELECT store_id, min(date_key) AS start_day, max(date_key) AS end_day,
       CAST(date_diff('day', min(date_key), max(date_key)) + 1 AS INTEGER) AS days
FROM w GROUP BY store_id, island
"""


def weather_fetch_lag(weather_payload: DataFrame) -> DataFrame:
    """Kept documents by how many days after their folder day they were fetched, and how many are usable."""
    docs = latest_documents(weather_payload)
    silver = flatten_weather(docs).select("store_id", "date_key", "timestamp")
    lag = F.datediff(F.to_date("fetched_at"), F.col("date_key"))
    usable = W.observation_day(F.col("timestamp")) == F.col("date_key")
    g = docs.join(silver, ["store_id", "date_key"], "left").groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(usable, True)).alias("usable"),
    )
    return g.withColumn("usable_share", F.col("usable") / F.col("documents"))


WEATHER_FETCH_LAG_SQL = f"""
WITH l AS ({LAND_RAW_WEATHER_SQL}), s AS ({SILVER_WEATHER_SQL})
SELECT CAST(date_diff('day', l.date_key, CAST(l.fetched_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS documents, count(*) FILTER (WHERE CAST(s."timestamp" AS DATE) = l.date_key) AS usable,
       count(*) FILTER (WHERE CAST(s."timestamp" AS DATE) = l.date_key) / count(*) AS usable_share
FROM l LEFT JOIN s ON l.store_id = s.store_id AND l.date_key = s.date_key
GROUP BY 1
"""


# ---------------------------------------------------------------- entry points

def _payload(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "weather_payload")


def run_land_raw_weather(spark: SparkSession, root: str) -> DataFrame:
    return latest_documents(_payload(spark, root))


def run_silver_weather(spark: SparkSession, root: str) -> DataFrame:
    return silver_weather(_payload(spark, root))


def run_weather_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return weather_quality_report(_payload(spark, root))


def run_payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return payload_schema_drift(_payload(spark, root))


def run_weather_refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    return weather_refetch_changes(_payload(spark, root))


def run_weather_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return weather_key_conflicts(silver_weather(_payload(spark, root)))


def run_observation_day_shift(spark: SparkSession, root: str) -> DataFrame:
    return observation_day_shift(silver_weather(_payload(spark, root)))


def run_daily_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_weather_summary(usable_weather(silver_weather(_payload(spark, root))))


def run_rolling_temperature_7d(spark: SparkSession, root: str) -> DataFrame:
    return rolling_temperature_7d(usable_weather(silver_weather(_payload(spark, root))))


def run_weather_fetch_lag(spark: SparkSession, root: str) -> DataFrame:
    return weather_fetch_lag(_payload(spark, root))


def run_wet_day_streaks(spark: SparkSession, root: str) -> DataFrame:
    return wet_day_streaks(usable_weather(silver_weather(_payload(spark, root))))
