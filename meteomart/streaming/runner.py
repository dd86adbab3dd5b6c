"""Drive a streaming query over everything available, then stop (restart-safe via checkpoints)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def drain(writer, checkpoint: str) -> None:
    """Start ``writer`` with ``checkpoint`` and process all available input once.

    ``availableNow`` splits the backlog into micro-batches and stops; progress
    and state live in the checkpoint, so a rerun after a failure resumes
    without losing or repeating input.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder in whichever store its scheme names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                like: DataFrame | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over the files of ``folder`` (optionally only those matching ``glob``).

    A table named by ``glob`` may be one file or a folder of parts. The schema comes from ``like`` or from the files present now; a stream
    never infers it again, so later files must match.
    """
    if glob and is_folder(spark, f"{folder.rstrip('/')}/{glob}"):
        folder, glob = f"{folder.rstrip('/')}/{glob}", None
    reader = spark.readStream
    static = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
        static = static.option("pathGlobFilter", glob)
    schema = (like if like is not None else static.parquet(folder)).schema
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
