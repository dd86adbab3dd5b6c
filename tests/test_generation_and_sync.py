"""Generated sales days, the row-wise sync of the serving table, and crowded grids, on made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meteomart.operators.generation import generate_sales_day
from meteomart.operators.geo import crowded_cell_km
from meteomart.operators.gold import GOLD_COLUMNS

PRODUCTS = "product_id string, name string, price decimal(10,2), category string, base_units double, prob_weight double"


def _products(spark):
    rows = [("P1", "Often, sold", Decimal("2.50"), "a", 10.0, 0.7), ("P2", "Rare", Decimal("0.10"), "a", 0.4, 0.2),
            ("P3", None, Decimal("9.99"), "b", 3.0, 0.1), ("P4", "No price", None, "b", 3.0, 5.0),
            ("P5", "No weight", Decimal("1.00"), "b", 3.0, 0.0), ("P6", "Odd rate", Decimal("1.00"), "b", float("nan"), 1.0)]
    return spark.createDataFrame(rows, PRODUCTS)


def test_nothing_to_sell_is_an_error(spark):
    stores = spark.createDataFrame([("S1",)], "store_id string")
    with pytest.raises(ValueError):
        generate_sales_day(stores, _products(spark).where("price is null"), "2024-04-01")
    with pytest.raises(ValueError):
        generate_sales_day(stores.limit(0), _products(spark), "2024-04-01")


GOLD = ("store_id string, date_key date, product_name string, units_sold int, sales_amount decimal(18,2), "
        "temperature_celsius double, humidity_percent int, weather_condition string, weather_description string, "
        "sale_date date")


def _gold(spark, lines):
    rows = [(store, dt.date(2024, 1, day), None, units, None, temp, None, "Rain", None, dt.date(2024, 1, day))
            for store, day, units, temp in lines]
    return spark.createDataFrame(rows, GOLD).select(*GOLD_COLUMNS)


def test_far_off_stores_do_not_widen_the_grid(spark):
    stores = spark.range(400).select(F.concat(F.lit("S"), "id").alias("store_id"),
                                     (F.col("id") % 20 * 0.05).alias("latitude"),
                                     (F.floor(F.col("id") / 20) * 0.05).alias("longitude"))
    alone = crowded_cell_km(stores)
    far = spark.createDataFrame([("X", 70.0, 170.0)], "store_id string, latitude double, longitude double")
    assert crowded_cell_km(stores.unionByName(far)) == alone
    assert 4 <= alone <= 16  # stores lie about 5.6 km apart
