"""Sales of stores measured against the days they were open: partial feeds and like-for-like weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.functions.parsing import sale_day
from meteomart.functions.weather import is_wet
from meteomart.operators.freshness import open_store_days
from meteomart.operators.sales import CLEAN_SALES_SQL, clean_sales
from meteomart.operators.weather import USABLE_WEATHER_SQL, silver_weather, usable_weather
from meteomart.session import checkpointed, use_utc
from meteomart.tables import read_table


def day_levels(patterns: DataFrame, rounds: int = 500, tolerance: float = 1e-10) -> dict[int, float]:
    """Levels of days, such that store level times day level gives each store and each day its own lines.

    ``patterns`` has the open days of stores (``days``, numbers, with their lines in ``sold``)
    and ``lines``, the lines of all stores with these days. Stores open on the
    same days need no telling apart: their levels are in proportion to their
    lines. The levels of stores follow from those of days and the other way
    round, in turns, until the days' sums are right. Only one number per day
    leaves the cluster.
    """
    actual = {r.day: r.n for r in patterns.select(F.explode(F.arrays_zip("days", "sold")).alias("d")).groupBy(
        F.col("d.days").alias("day")).agg(F.sum("d.sold").alias("n")).collect()}
    level = {day: float(n) for day, n in actual.items()}
    for _ in range(rounds if level else 0):
        known = F.create_map(*[F.lit(x) for entry in level.items() for x in entry])
        total = F.aggregate("days", F.lit(0.0), lambda total, day: total + known[day])
        sums = {r.day: r.n for r in patterns.where("lines > 0").select(
            F.explode("days").alias("day"), (F.col("lines") / total).alias("store")).groupBy("day").agg(
            F.sum("store").alias("n")).collect()}
        off = max((abs(level[d] * sums.get(d, 0.0) - n) / n for d, n in actual.items() if n), default=0.0)
        if off <= tolerance:
            break
        level = {d: n / sums[d] if n else 0.0 for d, n in actual.items()}
    return level


def flag_partial_feeds(store_periods: DataFrame, sales_raw: DataFrame, first_day: str = "2024-01-01",
                       last_day: str = "2024-03-31", spread: float = 4.0) -> DataFrame:
    """Lines of every open store-day next to those expected, with ``low`` or ``high`` where they are far off.

    Expected lines are a level of the store times a level of the day. Over a
    store's open days, and over a day's open stores, they add up to the actual
    lines, so a closed day lowers no level. Far off means more than ``spread``
    times the square root of the expected lines. Lines of store-days that are
    not open play no part. If no levels fit all sums, the closest found are used.
    """
    sold = sales_raw.groupBy("store_id", sale_day("sale_date").alias("day")).agg(F.count("*").alias("lines"))
    counted = checkpointed(open_store_days(store_periods, first_day, last_day).join(sold, ["store_id", "day"], "left")
                           .select("store_id", F.col("day").alias("date_key"), F.unix_date("day").alias("day"),
                                   F.coalesce("lines", F.lit(0)).cast("long").alias("lines")))
    stores = counted.groupBy("store_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "lines"))).alias("d"), F.sum("lines").alias("lines"))
    per_day = stores.select(F.col("d.day").alias("days"), F.posexplode("d.lines").alias("place", "sold"), "lines")
    # One row per set of open days, with the lines that its stores have on each of them.
    patterns = checkpointed(per_day.groupBy("days", "place").agg(F.sum("sold").alias("sold")).groupBy("days").agg(
        F.sort_array(F.collect_list(F.struct("place", "sold"))).alias("p"), F.sum("sold").alias("lines"))
        .select("days", F.col("p.sold").alias("sold"), "lines"))
    levels = sales_raw.sparkSession.createDataFrame(list(day_levels(patterns).items()), "day int, level double")
    with_level = counted.join(F.broadcast(levels), "day")
    store = with_level.groupBy("store_id").agg(F.sum("lines").alias("n"), F.sum("level").alias("of"))
    expected = F.when(F.col("n") > 0, F.col("n") * F.col("level") / F.col("of")).otherwise(0.0)
    margin = spread * F.sqrt("expected")
    return with_level.join(store, "store_id").withColumn("expected", expected).select(
        "store_id", "date_key", "lines", "expected",
        F.when(F.col("lines") < F.col("expected") - margin, "low")
        .when(F.col("lines") > F.col("expected") + margin, "high").otherwise("usual").alias("status"))


def like_for_like_sales(store_periods: DataFrame, sales_raw: DataFrame, weather_payload: DataFrame,
                        first_monday: str = "2024-01-01", weeks: int = 13) -> DataFrame:
    """Revenue of each week and of the week before, from the stores open on all days of both.

    ``wet_share`` tells how many of their weather observations were wet. Sales
    and weather are summed by store and week first; each sum then counts for its
    own week and as the one before for the next.
    """
    first = F.lit(first_monday).cast("date")
    week = F.floor(F.datediff("day", first) / 7).cast("int")
    start = F.date_add(first, 7 * F.col("week"))
    last_day = F.date_add(first, 7 * weeks - 1)
    full = (open_store_days(store_periods, first, last_day).groupBy("store_id", week.alias("week"))
            .agg(F.count("*").alias("days")).where("days = 7").select("store_id", "week"))
    inside = F.col("day").between(first, last_day)
    revenue = clean_sales(sales_raw).withColumn("day", F.col("sale_day")).where(inside).groupBy(
        "store_id", week.alias("week")).agg(F.sum("sales_amount").cast("decimal(28,2)").alias("revenue"))
    observed = usable_weather(silver_weather(weather_payload)).withColumn("day", F.col("date_key")).where(inside).groupBy(
        "store_id", week.alias("week")).agg(
        F.count(F.when(is_wet(F.col("weather_main")), 1)).alias("wet"), F.count("*").alias("observed"))
    keys = ["store_id", "week"]
    sums = checkpointed(full.join(revenue, keys, "left").join(observed, keys, "left"))
    before = sums.select("store_id", (F.col("week") + 1).alias("week"),
                         *[F.col(c).alias(f"previous_{c}") for c in ("revenue", "wet", "observed")])
    totals = sums.join(before, keys).groupBy("week").agg(
        F.count("*").alias("stores"), *[F.sum(p + c).alias(p + c) for p in ("", "previous_")
                                        for c in ("revenue", "wet", "observed")])
    all_weeks = sales_raw.sparkSession.range(1, weeks).select(F.col("id").cast("int").alias("week"))

    def money(name: str):
        return F.coalesce(name, F.lit(0)).cast("decimal(28,2)").alias(name)

    def share(prefix: str):
        seen = F.col(f"{prefix}observed")
        return F.when(seen > 0, F.col(f"{prefix}wet") / seen).alias(f"{prefix}wet_share")

    return all_weeks.join(totals, "week", "left").select(
        start.alias("week_start"), F.coalesce("stores", F.lit(0)).cast("long").alias("stores"), money("revenue"),
        money("previous_revenue"), F.when(F.col("previous_revenue") != 0, F.coalesce("revenue", F.lit(0)).cast("double")
                                          / F.col("previous_revenue").cast("double")).alias("growth"),
        share(""), share("previous_"))


LIKE_FOR_LIKE_SALES_SQL = f"""
WITH w AS (SELECT CAST(unnest(generate_series(DATE '2024-01-08', DATE '2024-03-25', INTERVAL 7 DAY)) AS DATE) AS week_start),
d AS (SELECT w.week_start, CAST(w.week_start + CAST(k.k AS INTEGER) AS DATE) AS day, k.k < 0 AS earlier FROM w, range(-7, 7) k(k)),
o AS (SELECT d.week_start, p.store_id FROM d JOIN store_periods p
        ON d.day >= p.opened_on AND (p.closed_on IS NULL OR d.day <= p.closed_on)
      GROUP BY ALL HAVING count(DISTINCT d.day) = 14),
s AS (SELECT store_id, sale_day, sum(sales_amount) AS amount FROM ({CLEAN_SALES_SQL}) c GROUP BY ALL),
r AS (SELECT o.week_start, sum(s.amount) FILTER (NOT d.earlier) AS revenue, sum(s.amount) FILTER (d.earlier) AS previous
      FROM o JOIN d USING (week_start) JOIN s ON s.store_id = o.store_id AND s.sale_day = d.day GROUP BY ALL),
x AS (SELECT o.week_start, d.earlier, avg(CASE WHEN u.weather_main IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 1.0 ELSE 0 END) AS wet
      FROM o JOIN d USING (week_start) JOIN ({USABLE_WEATHER_SQL}) u ON u.store_id = o.store_id AND u.date_key = d.day
      GROUP BY ALL)
SELECT w.week_start, (SELECT count(*) FROM o WHERE o.week_start = w.week_start) AS stores,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(r.previous, 0) AS DECIMAL(28,2)) AS previous_revenue,
       CASE WHEN r.previous <> 0 THEN CAST(coalesce(r.revenue, 0) AS DOUBLE) / CAST(r.previous AS DOUBLE) END AS growth,
       (SELECT wet FROM x WHERE x.week_start = w.week_start AND NOT earlier) AS wet_share,
       (SELECT wet FROM x WHERE x.week_start = w.week_start AND earlier) AS previous_wet_share
FROM w LEFT JOIN r USING (week_start)
"""


def run_flag_partial_feeds(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return flag_partial_feeds(read_table(spark, root, "store_periods"), read_table(spark, root, "sales_raw"))


def run_like_for_like_sales(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return like_for_like_sales(read_table(spark, root, "store_periods"), read_table(spark, root, "sales_raw"),
                               read_table(spark, root, "weather_payload"))
