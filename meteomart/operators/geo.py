"""Nearest-store weather fill: an exact nearest-neighbour search on a multi-level grid.

Stores become unit vectors; a store's cell at level L is its vector divided
by the cell size c * 2^L. A target looks only at the 3x3x3 block of cells
around its own cell. Every point outside that block is at least one cell
size away, so a candidate closer than the cell size is the true nearest
donor; otherwise the target moves to the next, twice coarser level. No
target is ever paired with all donors of its day, and the search is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.operators.fetch import store_requests
from meteomart.operators.gold import eligible_sales, weather_for_join
from meteomart.operators.sales import CLEAN_SALES_SQL
from meteomart.operators.weather import USABLE_WEATHER_SQL
from meteomart.session import checkpointed, use_utc
from meteomart.tables import read_table

EARTH_RADIUS_KM = 6371.0
_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def _with_vector(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({
        "_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)})


def _cells(size: float, prefix: str = "_c") -> dict[str, Column]:
    return {f"{prefix}x": F.floor(F.col("_x") / size), f"{prefix}y": F.floor(F.col("_y") / size),
            f"{prefix}z": F.floor(F.col("_z") / size)}


def crowded_cell_km(stores: DataFrame, most: int = 8, finest_km: float = 1.0) -> float:
    """The widest grid cell of which none holds more than ``most`` stores, at least ``finest_km``.

    It follows the places where stores lie closest, so a few far-off ones don't
    widen it. Only stores less than ``finest_km`` apart can crowd a cell further.
    """
    widths = [finest_km * 2**level for level in range(14)]
    cells = [F.struct(F.lit(w).alias("width"), *[c.alias(n) for n, c in _cells(w / EARTH_RADIUS_KM).items()])
             for w in widths]
    crowds = (_with_vector(stores).select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell").count()
              .groupBy("cell.width").agg(F.max("count").alias("stores")))
    return max((r.width for r in crowds.collect() if r.stores <= most), default=finest_km)


def nearest_donors(targets: DataFrame, donors: DataFrame, cell_km: float = 25.0) -> DataFrame:
    """For each target (store_id, date_key, latitude, longitude) the nearest donor that day.

    ``donors`` has store_id, date_key, latitude, longitude and the values to
    copy. Ties in distance go to the smaller donor store id. ``cell_km`` is
    the finest grid cell; the result does not depend on it, only the work does.
    """
    base = cell_km / EARTH_RADIUS_KM
    levels = max(1, math.ceil(math.log2(2.0 / base)) + 2)
    values = [c for c in donors.columns if c not in ("store_id", "date_key", "latitude", "longitude")]
    donors_v = _with_vector(donors).select(
        F.col("store_id").alias("donor_store_id"), "date_key", F.col("latitude").alias("d_lat"),
        F.col("longitude").alias("d_lon"), "_x", "_y", "_z", *values)
    pending = checkpointed(_with_vector(targets.select("store_id", "date_key", "latitude", "longitude")))
    found = []
    for level in range(levels):
        size = base * (2 ** level)
        block = F.explode(F.array(*[F.struct(F.lit(a).alias("ox"), F.lit(b).alias("oy"),
                                             F.lit(c).alias("oz")) for a, b, c in _OFFSETS]))
        probes = pending.withColumns(_cells(size)).select(
            "store_id", "date_key", "latitude", "longitude", "_x", "_y", "_z",
            "_cx", "_cy", "_cz", block.alias("_o"))
        probes = probes.select(
            "store_id", "date_key", "latitude", "longitude",
            F.col("_x").alias("t_x"), F.col("_y").alias("t_y"), F.col("_z").alias("t_z"),
            (F.col("_cx") + F.col("_o.ox")).alias("_cx"), (F.col("_cy") + F.col("_o.oy")).alias("_cy"),
            (F.col("_cz") + F.col("_o.oz")).alias("_cz"))
        cand = probes.join(donors_v.withColumns(_cells(size)), ["date_key", "_cx", "_cy", "_cz"])
        cand = cand.where(F.col("donor_store_id") != F.col("store_id")).select(
            "store_id", "date_key",
            F.struct(
                haversine_km(F.col("latitude"), F.col("longitude"), F.col("d_lat"), F.col("d_lon"))
                .alias("distance_km"),
                F.col("donor_store_id"),
                F.sqrt(F.pow(F.col("t_x") - F.col("_x"), 2) + F.pow(F.col("t_y") - F.col("_y"), 2)
                       + F.pow(F.col("t_z") - F.col("_z"), 2)).alias("chord"),
                *[F.col(v) for v in values],
            ).alias("_best"))
        best = cand.groupBy("store_id", "date_key").agg(F.min("_best").alias("_best"))
        done = checkpointed(best.where(F.col("_best.chord") < F.lit(size)))
        found.append(done)
        pending = checkpointed(pending.join(done.select("store_id", "date_key"),
                                            ["store_id", "date_key"], "left_anti"))
        if pending.limit(1).count() == 0:
            break
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select("store_id", "date_key", F.col("_best.donor_store_id").alias("donor_store_id"),
                      F.col("_best.distance_km").alias("distance_km"),
                      *[F.col(f"_best.{v}").alias(v) for v in values])


def nearest_store_weather_fill(store_master: DataFrame, sales_raw: DataFrame,
                               weather_payload: DataFrame, cell_km: float | None = None) -> DataFrame:
    """Store-days with sales but no usable weather, filled from the nearest store with weather."""
    stores = store_requests(store_master, process_date="1970-01-01").select(
        "store_id", "latitude", "longitude")
    weather = weather_for_join(weather_payload).select(
        "store_id", "date_key", F.col("temperature_celsius").alias("temp_celsius"),
        "humidity_percent", F.col("weather_condition").alias("weather_main"))
    sales_keys = eligible_sales(sales_raw).select("store_id", "date_key").distinct()
    targets = (sales_keys.join(weather.select("store_id", "date_key"), ["store_id", "date_key"], "left_anti")
               .join(stores, "store_id", "inner"))
    donors = weather.join(stores, "store_id", "inner")
    return nearest_donors(targets, donors, cell_km or crowded_cell_km(stores))


NEAREST_STORE_WEATHER_FILL_SQL = rf"""
WITH st AS (SELECT store_id, CAST(trim(latitude) AS DOUBLE) AS lat, CAST(trim(longitude) AS DOUBLE) AS lon
            FROM store_master
            WHERE regexp_full_match(trim(latitude), '[+-]?\d+(\.\d+)?')
              AND regexp_full_match(trim(longitude), '[+-]?\d+(\.\d+)?')),
u AS ({USABLE_WEATHER_SQL}),
s AS (SELECT DISTINCT store_id, date_key FROM ({CLEAN_SALES_SQL}) c WHERE sale_day = date_key),
t AS (SELECT s.store_id, s.date_key, st.lat, st.lon FROM s JOIN st ON s.store_id = st.store_id
      WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.store_id = s.store_id AND u.date_key = s.date_key)),
d AS (SELECT u.*, st.lat, st.lon FROM u JOIN st ON u.store_id = st.store_id),
p AS (SELECT t.store_id, t.date_key, d.store_id AS donor_store_id,
             2 * 6371.0 * asin(sqrt(pow(sin((radians(d.lat) - radians(t.lat)) / 2), 2)
               + cos(radians(t.lat)) * cos(radians(d.lat)) * pow(sin((radians(d.lon) - radians(t.lon)) / 2), 2)))
               AS distance_km,
             d.temp_celsius, d.humidity_percent, d.weather_main
      FROM t JOIN d ON d.date_key = t.date_key AND d.store_id <> t.store_id),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, date_key ORDER BY distance_km, donor_store_id) AS rn
      FROM p)
SELECT store_id, date_key, donor_store_id, distance_km, temp_celsius, humidity_percent, weather_main
FROM r WHERE rn = 1
"""


def run_nearest_store_weather_fill(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return nearest_store_weather_fill(read_table(spark, root, "store_master"),
                                      read_table(spark, root, "sales_raw"),
                                      read_table(spark, root, "weather_payload"))
