"""Sales lines with a badly written store id or sale date, recovered into gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.functions.parsing import full_match, sale_day
from meteomart.operators.gold import join_weather, prepared_weather
from meteomart.operators.joins import broadcast_if_small
from meteomart.operators.sales import clean_sales
from meteomart.operators.weather import USABLE_WEATHER_SQL, silver_weather
from meteomart.plans.gold import build_gold
from meteomart.plans.late_sales import merge_late_sales
from meteomart.plans.layers import days_of, replace_days
from meteomart.session import checkpointed, scratch_path, use_utc
from meteomart.tables import read_table

_AS_LANDED = ("transaction_id", "store_id", "sale_date", "date_key", "file_name")


def trimmed(text: str) -> Column:
    """``text`` without white space around it."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def written_day(text: str) -> Column:
    """The day before the first blank, as ``yyyyMMdd`` or ``yyyy-MM-dd``; null unless it is a real date."""
    day = F.split(trimmed(text), " ")[0]
    digits = F.when(full_match(day, r"\d{8}|\d{4}-\d{2}-\d{2}"), F.replace(day, F.lit("-"), F.lit("")))
    return sale_day(F.concat(digits, F.lit(" 00:00:00")))


def repairable_lines(sales_raw: DataFrame, store_master: DataFrame, weather: DataFrame) -> DataFrame:
    """Landed lines that miss gold for their store id or date, with ``fixed_store``, ``fixed_day`` and ``outcome``.

    A store id is fixed if just one known store has it but for case and white
    space around it. Lines without a fixed store are ``no_store``, those without
    a day up to their landing ``no_day``, and those whose store has no usable
    ``weather`` that day ``no_weather``; all others are ``recovered``. Repeated
    lines stay repeated.
    """
    known = store_master.select("store_id", F.lit(True).alias("known")).where("store_id is not null").distinct()
    day = sale_day("sale_date")
    lines = sales_raw.join(broadcast_if_small(known), "store_id", "left").where(day.isNull() | F.col("known").isNull())
    # A store that the master doesn't list can have weather, and then its lines are in gold already.
    keys = weather.select("store_id", "date_key", F.lit(True).alias("has_weather"))
    matched = join_weather(lines.select(*[c for c in sales_raw.columns if c != "date_key"], F.col("date_key").alias("landed"),
                                        day.alias("date_key")), keys, "left")
    lines = matched.where("has_weather is null or date_key > landed").drop("date_key", "has_weather")
    names = known.groupBy(F.lower(trimmed("store_id")).alias("name")).agg(
        F.min("store_id").alias("fixed_store"), F.count("*").alias("n")).where("n = 1").drop("n")
    fixed = (lines.withColumn("name", F.lower(trimmed("store_id"))).join(broadcast_if_small(names), "name", "left")
             .withColumn("fixed_day", written_day("sale_date")).drop("name").withColumnRenamed("store_id", "landed_store"))
    found = join_weather(fixed.withColumnsRenamed({"fixed_store": "store_id", "fixed_day": "date_key"}), keys, "left")
    found = found.withColumnsRenamed({"store_id": "fixed_store", "date_key": "fixed_day"}).withColumnsRenamed(
        {"landed_store": "store_id", "landed": "date_key"})
    outcome = (F.when(F.col("fixed_store").isNull(), "no_store")
               .when(F.col("fixed_day").isNull() | (F.col("fixed_day") > F.col("date_key")), "no_day")
               .when(F.col("has_weather").isNull(), "no_weather").otherwise("recovered"))
    return found.select(*sales_raw.columns, "fixed_store", "fixed_day", outcome.alias("outcome"))


def repair_sales_lines(sales_raw: DataFrame, store_master: DataFrame, silver: DataFrame, gold_root: str,
                       signal_root: str, quarantine_root: str, zone: str = "UTC") -> DataFrame:
    """Add recovered lines to the gold of their day, and keep the others in quarantine with their outcome.

    Late lines are merged in the same step, as a day's gold is compared with all
    that it should hold; so a second run writes no gold. Quarantine holds the
    lines by landing day and is replaced. Gives all lines with their outcome.
    """
    lines = checkpointed(repairable_lines(sales_raw, store_master, prepared_weather(silver, zone)))
    recovered = lines.where("outcome = 'recovered'").withColumn("store_id", F.col("fixed_store")).withColumn(
        "sale_date", F.date_format("fixed_day", "yyyyMMdd 00:00:00"))
    repaired = clean_sales(recovered).withColumn("date_key", F.col("sale_day"))
    merge_late_sales(sales_raw, silver, gold_root, signal_root, zone, repaired)
    replace_days(lines.where("outcome != 'recovered'"), quarantine_root, days_of(sales_raw, None))
    return lines


REPAIR_SALES_LINES_SQL = rf"""
WITH u AS ({USABLE_WEATHER_SQL}),
m AS (SELECT DISTINCT store_id FROM store_master WHERE store_id IS NOT NULL),
n AS (SELECT lower(regexp_replace(store_id, '^\s+|\s+$', '', 'g')) AS name, min(store_id) AS fixed_store
      FROM m GROUP BY 1 HAVING count(*) = 1),
l AS (SELECT *, lower(regexp_replace(store_id, '^\s+|\s+$', '', 'g')) AS name,
             split_part(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), ' ', 1) AS written,
             CASE WHEN regexp_full_match(sale_date, '\d{{8}} \d{{2}}:\d{{2}}:\d{{2}}')
                  THEN CAST(try_strptime(sale_date, '%Y%m%d %H:%M:%S') AS DATE) END AS sale_day FROM sales_raw),
x AS (SELECT l.*, n.fixed_store, CASE WHEN regexp_full_match(written, '\d{{8}}|\d{{4}}-\d{{2}}-\d{{2}}')
                                      THEN CAST(try_strptime(replace(written, '-', ''), '%Y%m%d') AS DATE) END AS fixed_day
      FROM l LEFT JOIN n USING (name)
      WHERE (sale_day IS NULL OR NOT EXISTS (SELECT 1 FROM m WHERE m.store_id = l.store_id))
        AND NOT EXISTS (SELECT 1 FROM u WHERE u.store_id = l.store_id AND u.date_key = l.sale_day
                                          AND l.sale_day <= l.date_key))
SELECT transaction_id, store_id, sale_date, date_key, file_name, fixed_store, fixed_day,
       CASE WHEN fixed_store IS NULL THEN 'no_store' WHEN fixed_day IS NULL OR fixed_day > date_key THEN 'no_day'
            WHEN NOT EXISTS (SELECT 1 FROM u WHERE u.store_id = x.fixed_store AND u.date_key = x.fixed_day)
            THEN 'no_weather' ELSE 'recovered' END AS outcome
FROM x
"""


def run_repair_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Build gold, repair it, and give the lines that were looked at."""
    use_utc(spark)
    work = scratch_path(spark, "repairs")
    sales = read_table(spark, root, "sales_raw")
    silver = silver_weather(read_table(spark, root, "weather_payload"))
    build_gold(sales, silver, work + "/gold")
    return repair_sales_lines(sales, read_table(spark, root, "store_master"), silver, work + "/gold", work + "/signals",
                              work + "/quarantine").select(*_AS_LANDED, "fixed_store", "fixed_day", "outcome")
