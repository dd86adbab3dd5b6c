"""The effect of weather conditions on revenue, with stores, weekdays and temperature held equal."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.operators.gold import daily_store_sales_weather
from meteomart.session import checkpointed, use_utc
from meteomart.tables import read_table

RESULT = "weather_condition string, store_days long, effect double"


def _products_within_stores(conditions: list[str]):
    """Sums of products of all measures of some stores' days, each measure as its distance from the store's mean.

    Measures: seven weekdays, the conditions, temperature and revenue, in this order.
    """
    place = {c: 7 + i for i, c in enumerate(conditions)}
    width = 7 + len(conditions) + 2

    def run(days: pd.DataFrame) -> pd.DataFrame:
        rows = np.arange(len(days))
        measures = np.zeros((len(days), width))
        measures[rows, days["weekday"].to_numpy()] = 1
        measures[rows, days["weather_condition"].map(place).to_numpy()] = 1
        measures[:, -2], measures[:, -1] = days["temperature_celsius"], days["revenue"]
        store, counts = np.unique(days["store_id"].to_numpy(), return_inverse=True, return_counts=True)[1:]
        sums = np.zeros((len(counts), width))
        np.add.at(sums, store, measures)
        measures -= (sums / counts[:, None])[store]
        i, k = np.triu_indices(width)
        return pd.DataFrame({"i": i, "k": k, "total": (measures.T @ measures)[i, k]})
    return run


def determined_contrasts(products: np.ndarray, answers: np.ndarray, contrasts: np.ndarray,
                         tolerance: float = 1e-9) -> list[float | None]:
    """Values of ``contrasts`` of the least-squares coefficients; None where several values fit equally well.

    ``products`` and ``answers`` are the normal equations. A contrast has one value
    only if it lies in the space that the measures span.
    """
    scale = np.sqrt(np.diag(products))
    scale[scale <= 1e-9 * max(scale.max(initial=0), 1)] = np.inf  # a measure that never varies within a store
    values, directions = np.linalg.eigh(products / np.outer(scale, scale))
    spanned = values > tolerance * max(len(products), values.max(initial=0))
    directions, values = directions[:, spanned], values[spanned]
    found: list[float | None] = []
    for contrast in contrasts:
        fixed = np.isfinite(scale) | (contrast == 0)
        scaled = contrast / scale
        inside = directions.T @ scaled
        apart = np.linalg.norm(scaled - directions @ inside)
        one_value = fixed.all() and apart <= 1e-6 * np.linalg.norm(scaled)
        found.append(float(inside / values @ (directions.T @ (answers / scale))) if one_value else None)
    return found


def adjusted_weather_effect(daily: DataFrame, baseline: str = "Clear") -> DataFrame:
    """Effect of each condition on a store-day's revenue, against ``baseline``, by ordinary least squares.

    ``daily`` has one row per store and day: ``store_id``, ``date_key``, ``revenue``,
    ``weather_condition`` and ``temperature_celsius``; rows without the last two are
    left out. Stores have a level each. Distances from each store's mean remove
    these levels exactly, so what reaches the driver has the size of the list of
    conditions squared, however many stores there are. An effect that the rows
    don't determine is null; without a baseline row all are.
    """
    spark = daily.sparkSession
    rows = checkpointed(daily.where("weather_condition is not null and temperature_celsius is not null").select(
        "store_id", (F.weekday("date_key")).alias("weekday"), "weather_condition",
        "temperature_celsius", F.col("revenue").cast("double").alias("revenue")))
    counted = rows.groupBy("weather_condition").agg(F.count("*").alias("store_days")).orderBy("weather_condition").collect()
    conditions = [r.weather_condition for r in counted]
    if baseline not in conditions:
        return spark.createDataFrame([(r.weather_condition, r.store_days, None) for r in counted], RESULT)
    # Whole stores are dealt out, many to a task.
    share = F.pmod(F.xxhash64("store_id"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    sums = (rows.groupBy(share.alias("share")).applyInPandas(_products_within_stores(conditions), "i int, k int, total double")
            .groupBy("i", "k").agg(F.sum("total").alias("total")).collect())
    width = 7 + len(conditions) + 2
    products = np.zeros((width, width))
    for r in sums:
        products[r.i, r.k] = products[r.k, r.i] = r.total
    contrasts = np.zeros((len(conditions), width - 1))
    contrasts[np.arange(len(conditions)), 7 + np.arange(len(conditions))] = 1
    contrasts[:, 7 + conditions.index(baseline)] -= 1
    effects = determined_contrasts(products[:-1, :-1], products[:-1, -1], contrasts)
    effects[conditions.index(baseline)] = 0.0
    return spark.createDataFrame(
        [(r.weather_condition, r.store_days, e) for r, e in zip(counted, effects, strict=True)], RESULT)


def run_adjusted_weather_effect(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return adjusted_weather_effect(daily_store_sales_weather(
        read_table(spark, root, "sales_raw"), read_table(spark, root, "weather_payload")))
