"""The catalog table over raw weather documents, whose definition follows what the documents hold."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.functions import weather as W
from meteomart.operators.weather import latest_documents
from meteomart.session import ensure_on_executors, scratch_path, use_utc
from meteomart.tables import read_table

#: An observed field: the keys that lead to it (null for an array's elements), the paths above it, and what it held.
FIELD_LOG = "path string, steps array<string>, above array<string>, kind string, first_day date, last_day date"
_PLAIN = ("boolean", "bigint", "double", "string")


def _kind(value) -> str | None:
    """What a JSON value is; null, an empty object and an empty array are no values."""
    if value is None or value == {} or value == []:
        return None
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint" if -2**63 <= value < 2**63 else "double"
    return {float: "double", str: "string", dict: "object", list: "array"}[type(value)]


def document_fields(document: dict) -> Iterator[tuple[str, tuple, tuple, str]]:
    """Path, steps, paths above and kind of each value in a document, also of objects and arrays."""
    todo = [((key,), key, (), value) for key, value in document.items()]
    while todo:
        steps, path, above, value = todo.pop()
        kind = _kind(value)
        if kind is None:
            continue
        yield path, steps, above, kind
        if kind == "object":
            todo += [((*steps, key), f"{path}.{key}", (*above, path), inner) for key, inner in value.items()]
        elif kind == "array":
            todo += [((*steps, None), f"{path}[]", (*above, path), inner) for inner in value]


def observed_fields(documents: DataFrame) -> DataFrame:
    """The fields of all documents (``date_key``, ``payload``: JSON objects), with the first and last day of each kind."""
    ensure_on_executors(documents.sparkSession)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            days: dict[tuple, list] = {}
            for day, payload in zip(batch["date_key"], batch["payload"], strict=True):
                for field in set(document_fields(json.loads(payload))):
                    span = days.setdefault(field, [day, day])
                    span[0], span[1] = min(span[0], day), max(span[1], day)
            yield pd.DataFrame([(path, list(steps), list(above), kind, *span) for (path, steps, above, kind), span
                                in days.items()], columns=["path", "steps", "above", "kind", "first_day", "last_day"])

    return (documents.select("date_key", "payload").mapInPandas(walk, FIELD_LOG).groupBy("path", "steps", "above", "kind")
            .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")))


def table_definition(log: DataFrame, newest: DataFrame) -> DataFrame:
    """The fields of the table: ``path``, ``steps``, ``data_type``, ``added_on``, ``last_seen``, ``status``.

    ``log`` may hold the observations of many runs; merging them in any order, or
    twice, gives the same. The type is the narrowest that fits all values. A path
    that was an object, an array or a plain value at different times is one string
    without fields below it. ``newest`` has the last day of all documents.
    """
    kinds = F.collect_set("kind")
    fields = log.groupBy("path").agg(
        kinds.alias("kinds"), F.first("steps").alias("steps"), F.first("above").alias("above"),
        F.min("first_day").alias("added_on"), F.max("last_day").alias("last_seen"))
    plain = F.array_intersect("kinds", F.array(*map(F.lit, _PLAIN)))
    forms = (F.size(plain) > 0).cast("int") + F.size(F.array_except("kinds", F.array(*map(F.lit, _PLAIN))))
    fields = fields.withColumn("plain", plain).withColumn("mixed", forms > 1)
    mixed = fields.where("mixed").select(F.col("path").alias("upper"))
    below = (fields.select("path", F.explode("above").alias("upper")).join(mixed, "upper", "left_semi")
             .select("path").distinct())
    numbers = F.size(F.array_except("plain", F.array(F.lit("bigint"), F.lit("double")))) == 0
    data_type = (F.when(F.col("mixed"), "string").when(F.size("plain") == 1, F.col("plain")[0])
                 .when(numbers, "double").otherwise("string"))
    return (fields.where(F.col("mixed") | (F.size("plain") > 0)).join(below, "path", "left_anti")
            .crossJoin(F.broadcast(newest.agg(F.max("last_day").alias("newest"))))  # one row
            .select("path", "steps", data_type.alias("data_type"), "added_on", "last_seen",
                    F.when(F.col("last_seen") == F.col("newest"), "active").otherwise("deprecated").alias("status")))


def columns_ddl(definition: list, taken: tuple[str, ...] = ("date_key",)) -> str:
    """The column list of a table, nested as the fields are; deprecated fields say so in their comment.

    Catalog names don't tell upper from lower case: of names that differ only in
    that, or equal a name in ``taken``, the table has the first.
    """
    tree: dict = {}
    for field in sorted(definition, key=lambda r: r.path):
        node = tree
        for step in field.steps[:-1]:
            node = node.setdefault(step, {})
        node[field.steps[-1]] = field

    def type_of(node) -> str:
        if not isinstance(node, dict):
            return node.data_type
        return f"array<{type_of(node[None])}>" if None in node else f"struct<{columns(node, ':')}>"

    def columns(node: dict, between: str, names: tuple[str, ...] = ()) -> str:
        seen, out = {n.lower() for n in names}, []
        for name, inner in node.items():
            if name.lower() not in seen:
                seen.add(name.lower())
                old = not isinstance(inner, dict) and inner.status == "deprecated"
                note = f" COMMENT 'deprecated, last seen on {inner.last_seen}'" if old else ""
                out.append(f"`{name.replace('`', '``')}`{between}{type_of(inner)}{note}")
        return ", ".join(out)

    return columns(tree, " ", taken)


def evolve_weather_table(documents: DataFrame, name: str, root: str) -> DataFrame:
    """Add days of documents to the table ``name`` over ``root`` and bring its definition up to date.

    ``documents`` has whole days of ``date_key`` and ``payload``; texts that are not
    JSON objects are left out. Each day is a folder of the table, and a day that
    comes again replaces its folder. New fields are added, types widened, and
    fields that no longer come stay, marked as deprecated. What fields were seen,
    and when, is kept below ``root``, so earlier days aren't read again. Gives the
    definition. A table without any field is not registered.
    """
    spark = documents.sparkSession
    parsed = W.with_document(documents.select("date_key", "payload"), "payload").where(W.is_object(F.col("_doc")))
    # One document a line; JSON has line ends only between values, where a blank means the same.
    lines = parsed.select(F.regexp_replace("payload", r"[\r\n]+", " ").alias("payload"), "date_key")
    (lines.hint("rebalance", "date_key").write.partitionBy("date_key").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").text(f"{root}/documents"))
    observed_fields(parsed).write.mode("append").parquet(f"{root}/fields")
    log = spark.read.schema(FIELD_LOG).parquet(f"{root}/fields")
    parsed.agg(F.max("date_key").alias("last_day")).write.mode("append").parquet(f"{root}/days")
    definition = table_definition(log, spark.read.schema("last_day date").parquet(f"{root}/days"))
    columns = columns_ddl(definition.collect())  # as many rows as a table has fields
    if columns:
        # The catalog can't retype nested fields in place; the table's files are not touched.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}, date_key date) USING json PARTITIONED BY (date_key) "
                  f"LOCATION '{root}/documents'")
        spark.catalog.recoverPartitions(name)
    return definition.drop("steps")


def run_evolve_weather_table(spark: SparkSession, root: str) -> DataFrame:
    """Register the landed documents month by month and return the definition that the table ends up with."""
    use_utc(spark)
    work = scratch_path(spark, "weather_table")
    name = "weather_" + work.rsplit("-", 1)[1]
    documents = latest_documents(read_table(spark, root, "weather_payload"))
    month = F.trunc("date_key", "month")
    months = [r.month for r in documents.select(month.alias("month")).distinct().orderBy("month").collect()]
    definition = spark.createDataFrame([], "path string, data_type string, added_on date, last_seen date, status string")
    for one in months:
        definition = evolve_weather_table(documents.where(month == F.lit(one)), name, work)
    return definition
