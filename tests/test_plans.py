"""Physical plans: filters reach the scan, no Python in the layer builds, no single-task window over facts."""

from __future__ import annotations

import datetime as dt
import io
import re
from contextlib import redirect_stdout

from meteomart.operators import gold, weather
from meteomart.operators.sales import RAW_SALES_COLUMNS, duplicate_sales_lines
from meteomart.tables import read_table

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_gold_plan_broadcasts_weather_and_runs_no_python(spark, root):
    plan = plan_of(gold.run_gold(spark, root))
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    sales_scan = re.search(r"\(\d+\) Scan parquet.*?\n\n", plan, re.S).group(0)
    assert "PushedFilters: [IsNotNull(date_key), IsNotNull(store_id)]" in sales_scan
    assert "transaction_id" not in sales_scan and "file_name" not in sales_scan


def test_silver_plan_runs_no_python(spark, root):
    plan = plan_of(weather.silver_weather(read_table(spark, root, "weather_payload")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_daily_totals_aggregate_before_the_join(spark, root):
    plan = plan_of(gold.run_daily_store_sales_weather(spark, root))
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:]
    assert "partial_count" in plan


def test_only_lines_that_may_be_repeated_are_sent_whole(spark):
    columns = ", ".join(f"{c} {'date' if c == 'date_key' else 'string'}" for c in RAW_SALES_COLUMNS)
    rows = [(f"TRX{i}", None, "20240101 10:00:00", "P1", "Soda", "1", "2.50", dt.date(2024, 1, 1), "a.csv") for i in (1, 2, 2, 3, 3, 3)]
    repeated = duplicate_sales_lines(spark.createDataFrame(rows, columns))
    assert {r.transaction_id: r.copies for r in repeated.collect()} == {"TRX2": 2, "TRX3": 3}
    assert "LeftSemi" in plan_of(repeated)
