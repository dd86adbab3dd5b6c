"""What a repeated fetch of a store-day's weather changes, in the weather itself and in gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.operators.gold import WEATHER_COLUMNS, eligible_sales, join_weather
from meteomart.operators.sales import CLEAN_SALES_SQL
from meteomart.operators.weather import USABLE_WEATHER_SQL, flatten_weather, usable_weather
from meteomart.session import checkpointed, use_utc
from meteomart.tables import read_table

_SHORT = ("temperature", "humidity", "condition", "description")
_SILVER = ("temp_celsius", "humidity_percent", "weather_main", "weather_desc")


def weather_by_fetch(weather_payload: DataFrame, zone: str = "UTC") -> DataFrame:
    """One row per store-day: ``fetches``, and the weather of its first and its last document.

    ``first`` and ``last`` are structs of the four gold weather values, null where
    that document is not usable. Of documents fetched at once, the smallest
    payload counts as the first and the greatest as the last.
    """
    doc = F.struct("fetched_at", "payload")
    ends = checkpointed(weather_payload.groupBy("date_key", "store_id").agg(
        F.countDistinct("fetched_at").alias("fetches"), F.min(doc).alias("first"), F.max(doc).alias("last")))

    def usable(end: str) -> DataFrame:
        documents = ends.select("store_id", "date_key", F.col(f"{end}.payload").alias("payload"))
        return usable_weather(flatten_weather(documents), zone).select("store_id", "date_key", F.struct(
            *[F.col(c).alias(n) for c, n in zip(_SILVER, WEATHER_COLUMNS, strict=True)]).alias(end))

    keys = ["store_id", "date_key"]
    return ends.select(*keys, "fetches").join(usable("first"), keys, "left").join(usable("last"), keys, "left")


def late_weather_refetch_policy(weather_payload: DataFrame) -> DataFrame:
    """Per store-day: is its first document usable, is its last, and what would keeping the first do?"""
    first, last = F.col("first").isNotNull(), F.col("last").isNotNull()
    effect = F.when(first & ~last, "gained").when(last & ~first, "lost").otherwise("same")
    return weather_by_fetch(weather_payload).select(
        "date_key", "store_id", "fetches", first.alias("first_usable"), last.alias("last_usable"), effect.alias("effect"))


_FIRST_DOCUMENTS_SQL = """
first_docs AS (SELECT date_key, store_id, min_by(fetched_at, (fetched_at, payload)) AS fetched_at,
                      min_by(payload, (fetched_at, payload)) AS payload
               FROM weather_payload GROUP BY date_key, store_id)"""
_FIRST_USABLE_SQL = USABLE_WEATHER_SQL.replace("FROM weather_payload", "FROM first_docs")

LATE_WEATHER_REFETCH_POLICY_SQL = f"""
WITH {_FIRST_DOCUMENTS_SQL},
n AS (SELECT date_key, store_id, count(DISTINCT fetched_at) AS fetches FROM weather_payload GROUP BY ALL),
f AS (SELECT n.*, EXISTS (SELECT 1 FROM ({_FIRST_USABLE_SQL}) u WHERE u.store_id = n.store_id AND u.date_key = n.date_key)
               AS first_usable,
             EXISTS (SELECT 1 FROM ({USABLE_WEATHER_SQL}) u WHERE u.store_id = n.store_id AND u.date_key = n.date_key)
               AS last_usable FROM n)
SELECT *, CASE WHEN first_usable = last_usable THEN 'same' WHEN first_usable THEN 'gained' ELSE 'lost' END AS effect FROM f
"""


def gold_weather_sensitivity(sales_raw: DataFrame, weather_payload: DataFrame) -> DataFrame:
    """Gold rows whose weather differs between building from first and from last documents.

    The two builds have the same lines, so only store-days can differ. Those are
    found first, from the weather alone, and only their lines are read then.
    Repeated lines stay repeated. ``change`` tells whether the last document
    ``gained`` the line, ``lost`` it or ``changed`` its weather.
    """
    differs = ~F.col("first").eqNullSafe(F.col("last"))
    days = checkpointed(weather_by_fetch(weather_payload).where(differs))
    change = F.when(F.col("first").isNull(), "gained").when(F.col("last").isNull(), "lost").otherwise("changed")
    lines = eligible_sales(sales_raw).select("store_id", "date_key", "product_name", "units_sold", "sales_amount")
    return join_weather(lines, days).select(
        *lines.columns, change.alias("change"),
        *[F.col(f"{end}.{c}").alias(f"{end}_{short}") for end in ("first", "last")
          for c, short in zip(WEATHER_COLUMNS, _SHORT, strict=True)])


GOLD_WEATHER_SENSITIVITY_SQL = f"""
WITH {_FIRST_DOCUMENTS_SQL},
f AS ({_FIRST_USABLE_SQL}), l AS ({USABLE_WEATHER_SQL}),
s AS (SELECT * FROM ({CLEAN_SALES_SQL}) c WHERE sale_day = date_key)
SELECT s.store_id, s.date_key, s.product_name, s.units_sold, s.sales_amount,
       CASE WHEN f.store_id IS NULL THEN 'gained' WHEN l.store_id IS NULL THEN 'lost' ELSE 'changed' END AS change,
       f.temp_celsius AS first_temperature, f.humidity_percent AS first_humidity, f.weather_main AS first_condition,
       f.weather_desc AS first_description, l.temp_celsius AS last_temperature, l.humidity_percent AS last_humidity,
       l.weather_main AS last_condition, l.weather_desc AS last_description
FROM s LEFT JOIN f ON f.store_id = s.store_id AND f.date_key = s.date_key
       LEFT JOIN l ON l.store_id = s.store_id AND l.date_key = s.date_key
WHERE (f.store_id IS NULL) <> (l.store_id IS NULL)
   OR (f.store_id IS NOT NULL AND (f.temp_celsius IS DISTINCT FROM l.temp_celsius
       OR f.humidity_percent IS DISTINCT FROM l.humidity_percent OR f.weather_main IS DISTINCT FROM l.weather_main
       OR f.weather_desc IS DISTINCT FROM l.weather_desc))
"""


def run_late_weather_refetch_policy(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return late_weather_refetch_policy(read_table(spark, root, "weather_payload"))


def run_gold_weather_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return gold_weather_sensitivity(read_table(spark, root, "sales_raw"), read_table(spark, root, "weather_payload"))
