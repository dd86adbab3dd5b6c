"""From raw documents to packed training sequences: each stage works on what the one before it kept.

A stage takes (spark, docs, root), where ``root`` holds the side tables (labels,
benchmark), and returns a DataFrame. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteomart.llm.decontamination import drop_contaminated
from meteomart.llm.lines import clean_lines
from meteomart.llm.near_duplicates import drop_near_duplicates
from meteomart.llm.packing import pack_documents
from meteomart.llm.toxicity import drop_toxic
from meteomart.session import scratch_path
from meteomart.tables import read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is stored before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
