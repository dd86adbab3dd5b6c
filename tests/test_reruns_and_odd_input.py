"""Reruns over days that lose their rows, tables stored in parts, and values no parser should fall over."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from meteomart.functions import weather as W
from meteomart.operators import  sales
from meteomart.operators.weather import silver_weather
from meteomart.streaming import fetch, sales as sales_stream
from meteomart.tables import read_table


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), ('{"a":1} xyz', False), ("[1]", True), ("1,2", False), ('1,"e":2', False), ("1]", False),
    ('"x"', True), ('{"a":1,"a":2}', True), ("", False), (None, False)])
def test_json_counts_only_as_a_whole(spark, text, valid):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    row = spark.createDataFrame([(text,)], "t string").select(W.parse_document("t").isNotNull().alias("ok")).first()
    assert row.ok == valid


def test_far_epochs_are_null(spark):
    row = spark.createDataFrame([(1704420000000000000, 1704420000)], "far long, near long").select(
        W.epoch_to_timestamp(F.col("far")).alias("far"), W.epoch_to_timestamp(F.col("near")).alias("near")).first()
    assert row.far is None and row.near is not None


def test_clean_landing_has_no_reject_counts(spark, root, tmp_path):
    good = sales.clean_sales(read_table(spark, root, "sales_raw")).where(
        "sale_day = date_key and trim(store_id) <> '' and units_sold is not null and sales_amount is not null")
    raw = read_table(spark, root, "sales_raw").join(
        good.select("date_key", "file_name", "transaction_id").distinct(), ["date_key", "file_name", "transaction_id"],
        "left_semi")
    os.makedirs(tmp_path / "lake")
    clean = raw.where("transaction_id is not null").exceptAll(
        sales.sales_rejects(raw).select(*raw.columns))
    clean.write.parquet(str(tmp_path / "lake" / "sales_raw.parquet"))
    assert sales.run_sales_reject_counts(spark, str(tmp_path / "lake")).count() == 0


def test_streams_read_tables_in_parts(spark, root, tmp_path):
    for name in ("fetch_log", "sales_raw"):
        read_table(spark, root, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for run in (fetch.run_streaming_fetch_health, sales_stream.run_streaming_daily_revenue):
        want, got = run(spark, root), run(spark, str(tmp_path))
        assert want.exceptAll(got).count() == got.exceptAll(want).count() == 0 < got.count()
