"""Line deduplication by site-relative frequency: lines that many pages of one host share are its template."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.session import scratch_path
from meteomart.tables import read_table


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """What identifies a line: its text without the white space around it; null for a blank one."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.02,
                      min_pages: int = 3) -> DataFrame:
    """Per host, the keys of lines that more than ``ratio`` of its pages contain, and at least ``min_pages``.

    Three pages are the fewest that tell a template from two versions of one
    page. Pages with the same text count once, so a page copied many times does
    not turn its own content into a template. A host can have at most
    ``lines per page / ratio`` such lines, however many pages it has. Pages
    without a host are compared with nothing.
    """
    page = pages.where(F.col(f"`{host}`").isNotNull()).select(
        F.col(f"`{host}`").alias("host"), F.xxhash64(f"`{text}`").alias("page"),
        F.array_distinct(F.transform(_lines(F.col(f"`{text}`")), _key)).alias("lines"))
    totals = page.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    found = (page.select("host", "page", F.explode("lines").alias("line")).where("line is not null")
             .distinct().groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    return (found.join(totals, "host").where(F.col("n") > F.lit(ratio) * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("template")))


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.02,
                     min_pages: int = 3) -> DataFrame:
    """The pages without the template lines of their host, as columns ``row`` and ``found``.

    ``row`` is the input row. ``found`` holds the remaining ``text`` (null stays
    null) and ``n_removed``, the number of lines taken out. A page of which
    nothing would be left is a copy, not a page within a template: it stays whole.
    """
    spark = pages.sparkSession
    path = scratch_path(spark, "templates")
    boilerplate_lines(pages, host, text, ratio, min_pages).write.parquet(path)
    # Read back, the table has a known size: Spark broadcasts it if small, else it shuffles and splits hot hosts.
    templates = spark.read.parquet(path)
    body = F.col(f"row.`{text}`")
    joined = pages.select(F.struct("*").alias("row")).join(
        templates, F.col(f"row.`{host}`") == F.col("host"), "left")
    kept = F.filter(_lines(body), lambda line: ~F.coalesce(F.array_contains("template", _key(line)), F.lit(False)))
    return (joined.withColumn("kept", F.when(F.col("template").isNotNull(), kept))
            .withColumn("changed", F.coalesce((F.size("kept") < F.size(_lines(body)))
                                              & F.exists("kept", lambda line: _key(line).isNotNull()), F.lit(False)))
            .select("row", F.struct(
                F.when(F.col("changed"), F.array_join("kept", "\n")).otherwise(body).alias("text"),
                F.when(F.col("changed"), F.size(_lines(body)) - F.size("kept")).otherwise(0).cast("long")
                .alias("n_removed")).alias("found")))


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source puts on more than one page in fifty, and on three or more."""
    found = drop_boilerplate(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return found.select("row.doc_id", "row.source", "found.text", "found.n_removed")


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with template lines removed and ``n_chars`` brought up to date; no document is dropped."""
    new = {"text": F.col("found.text"), "n_chars": F.char_length("found.text").cast("long")}
    return drop_boilerplate(docs).select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
