"""Landed days through silver, gold and the serving table, each taken up where the last run stopped."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.operators.serving import export_rows
from meteomart.operators.weather import SILVER_COLUMNS
from meteomart.plans.gold import build_gold, read_gold
from meteomart.plans.layers import days_of, days_with_folder, read_layer
from meteomart.plans.silver import build_silver

log = logging.getLogger(__name__)

STAGES = ("silver", "gold", "serving")


def failing_days(days: Sequence[str], work: Callable[[Sequence[str]], None]) -> dict[str, str]:
    """Do ``work`` for all days at once and, where that fails, for halves of them; the errors of days that fail alone."""
    if not days:
        return {}
    try:
        work(days)
        return {}
    except Exception as error:
        if len(days) == 1:
            log.exception("day %s failed", days[0])
            return {days[0]: str(error)}
        half = len(days) // 2
        return failing_days(days[:half], work) | failing_days(days[half:], work)


def run_days(sales_raw: DataFrame, weather_payload: DataFrame, target_columns: DataFrame, root: str, sink,
             days: Sequence[str] | None = None, until: str = "serving") -> DataFrame:
    """Finish every landed day, or those of ``days``, up to the stage ``until``; one row per day.

    Finished stages are noted per day below ``root``, after their write. A stage
    that was cut off is therefore done again, and replaces what it left. Each
    stage handles all its days in one job. If that fails, halves are tried, until
    only the days at fault are left out; they go no further, and ``error`` says
    why. ``resumed_at`` is the stage a day was taken up at ('none': it was
    finished), and the counts are those of the layers afterwards.
    """
    spark = sales_raw.sparkSession
    silver, gold, notes = f"{root}/silver", f"{root}/gold", f"{root}/finished"
    landed = sorted({*days_of(sales_raw, days), *days_of(weather_payload, days)})
    known = days_with_folder(spark, notes, "stage")
    finished = {s: set(days_of(spark.read.parquet(f"{notes}/stage={s}"), None)) if s in known else set() for s in STAGES}

    def to_silver(part: Sequence[str]) -> None:
        build_silver(weather_payload, silver, part, quarantine_root=f"{root}/quarantine")

    def to_gold(part: Sequence[str]) -> None:
        build_gold(sales_raw, read_layer(spark, silver, SILVER_COLUMNS, part), gold, part)

    def to_serving(part: Sequence[str]) -> None:
        rows = export_rows(read_gold(spark, gold, part), target_columns, sink.read(spark))
        sink.replace_days(rows, part, dealt=True)

    errors: dict[str, str] = {}
    for stage, step in zip(STAGES[:STAGES.index(until) + 1], (to_silver, to_gold, to_serving)):
        def finish(part: Sequence[str], stage=stage, step=step) -> None:
            step(part)
            noted = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in part], "date_key date")
            noted.coalesce(1).write.mode("append").parquet(f"{notes}/stage={stage}")

        errors |= failing_days([d for d in landed if d not in finished[stage] and d not in errors], finish)

    report = spark.createDataFrame(
        [(dt.date.fromisoformat(d), next((s for s in STAGES if d not in finished[s]), "none"), errors.get(d)) for d in landed],
        "date_key date, resumed_at string, error string")
    layers = {"silver_rows": (days_with_folder(spark, silver), lambda: read_layer(spark, silver, ["date_key"])),
              "gold_rows": (days_with_folder(spark, gold), lambda: read_gold(spark, gold)),
              "served_rows": (True, lambda: sink.read(spark).withColumnRenamed("sale_date", "date_key"))}
    for name, (there, rows) in layers.items():
        if there:
            report = report.join(rows().groupBy("date_key").agg(F.count("*").alias(name)), "date_key", "left")
        else:
            report = report.withColumn(name, F.lit(0).cast("bigint"))
    return report.select("date_key", "resumed_at", *[F.coalesce(n, F.lit(0)).alias(n) for n in layers], "error")
