"""Training order: token sequences of fixed size in shuffled order, ready for sequential reads.

Every sequence gets a number, and a keyed Feistel network permutes the numbers:
a bijection on the next power of four, walked until it lands on a number in
range. So each sequence has one slot in the training order, known from its
number and the key alone, without sorting random values. Shards hold equal
ranges of slots in order, and all records have one width, so a reader finds
slot ``s`` in shard ``s // per_shard`` and resumes there.

A shard is one plain file. Record ``r`` starts at byte ``r * (2 * length + 1)``:
``length`` little-endian 16-bit ids and a line end. After the records comes one
line of text for each, with its number and the ids of its documents, so the last
line also tells how many records there are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteomart.llm.text import mix, release_memory, slices, utf8_values
from meteomart.llm.tokens import tokenizer
from meteomart.session import ensure_on_executors, scratch_path
from meteomart.tables import read_table

_ROUNDS = 6


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` under the keyed permutation of 0 to ``size - 1``."""
    half = np.uint64(max(1, ((max(size, 2) - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**63))
    slots = numbers.astype(np.uint64)
    walking = np.ones(len(slots), bool)
    while walking.any():
        left, right = slots[walking] >> half, slots[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        slots[walking] = left << half | right
        walking[walking] = slots[walking] >= size
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer_path: str, length: int, end_id: int = 0) -> DataFrame:
    """Columns ``part``, ``place``, ``doc_ids`` and ``tokens``: the token stream of each input split, cut evenly.

    Each document ends with ``end_id``; the last sequence of a split is filled
    up with it. ``tokens`` holds little-endian 16-bit ids, so all are equally
    long. ``doc_ids`` lists the documents with tokens in the sequence; null
    texts are empty documents.
    """
    ensure_on_executors(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        rest, owners = np.zeros(0, "<u2"), np.zeros(0, np.int64)

        def rows(whole: int) -> pa.RecordBatch:
            blocks, own = rest[:whole * length].reshape(whole, length), owners[:whole * length].reshape(whole, length)
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * whole, pa.int64()), pa.array(range(place, place + whole), pa.int64()),
                 pa.array([[ids[i] for i in in_turn(o)] for o in own], pa.list_(pa.int64())),
                 pa.array([b.tobytes() for b in blocks], pa.binary())], names=["part", "place", "doc_ids", "tokens"])

        def in_turn(owner: np.ndarray) -> list[int]:
            """The documents of a stretch of tokens, each once: their numbers never fall."""
            return owner[np.diff(owner, prepend=-1) != 0].tolist()

        ids: list = []
        for batch in slices(batches):
            carried = [ids[i] for i in in_turn(owners)]
            owners = np.unique(owners, return_inverse=True)[1] if len(owners) else owners
            encoded = encoder.encode(utf8_values(batch.column("text")))
            ids = carried + batch.column("doc_id").to_pylist()
            rest = np.concatenate([rest, *(np.append(e, end_id).astype("<u2") for e in encoded)])
            owners = np.concatenate([owners, np.repeat(np.arange(len(carried), len(ids)),
                                                       [len(e) + 1 for e in encoded])])
            whole = len(rest) // length
            yield rows(whole)
            place, rest, owners = place + whole, rest[whole * length:], owners[whole * length:]
        if len(rest):
            missing = length - len(rest)
            rest = np.append(rest, np.full(missing, end_id, "<u2"))
            owners = np.append(owners, np.full(missing, owners[-1]))
            yield rows(1)
        encoder.forget_rare_words()
        release_memory()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(cut, "part long, place long, doc_ids array<long>, tokens binary")


def in_training_order(sequences: DataFrame, per_shard: int, key: int) -> DataFrame:
    """Add ``slot``, ``shard`` and ``record`` (the place in its shard); one partition per shard, in slot order.

    ``sequences`` must be a stored table: its numbering has to outlive a lost executor.
    """
    parts = sequences.groupBy("part").agg(F.count("*").alias("n"))  # one row per input split
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    total = sequences.count()

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, key))

    return (sequences.join(F.broadcast(starts), "part")
            .withColumn("slot", slot(F.col("start") + F.col("place")))
            .withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
            .repartitionById(max(1, -(-total // per_shard)), "shard").sortWithinPartitions("slot")
            .select("slot", "shard", (F.col("slot") % per_shard).alias("record"), "doc_ids", "tokens"))


def write_shards(ordered: DataFrame, path: str) -> None:
    """Store one file per shard: its token records in slot order, then the documents of each."""
    ids = F.transform("doc_ids", lambda i: F.coalesce(i.cast("string"), F.lit("")))
    owners = F.concat_ws(",", F.col("record").cast("string"), F.array_join(ids, ","))
    # The text writer puts out the bytes as they are and ends each row with one line end.
    lines = F.explode(F.array(F.struct(F.lit(0).alias("block"), F.col("tokens").cast("string").alias("value")),
                              F.struct(F.lit(1).alias("block"), owners.alias("value"))))
    (ordered.select("shard", "record", lines.alias("line")).sortWithinPartitions("shard", "line.block", "record")
     .select("shard", "line.value").write.partitionBy("shard").option("compression", "none").option("lineSep", "\n")
     .text(path))


def shard_records(content: memoryview, length: int) -> tuple[np.ndarray, list[list[int | None]]]:
    """Token ids (one row per record) and documents of a shard file."""
    stride, data = 2 * length + 1, np.frombuffer(content, np.uint8)
    start = len(data) - 1  # the last line: digits and commas between two line ends
    while data[start - 1] != 10:
        start -= 1
    n = int(bytes(content[start:]).split(b",")[0]) + 1
    owners = [[int(i) if i else None for i in line.split(b",")[1:]]
              for line in bytes(content[n * stride:]).split(b"\n")[:-1]]
    return data[:n * stride].reshape(n, stride)[:, :-1], owners


def read_shards(spark: SparkSession, path: str, length: int, per_shard: int, first: int = 0) -> DataFrame:
    """The records of all shards from number ``first`` on; earlier ones are skipped unread. ``slot`` gives the order."""
    ensure_on_executors(spark)
    names = ["slot", "shard", "record", "doc_ids", "tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                tokens, owners = shard_records(memoryview(content.as_buffer()), length)
                for a in range(0, len(tokens), 1024):
                    part = tokens[a:a + 1024]
                    record = np.arange(a, a + len(part))
                    ends = np.arange(len(part) + 1, dtype=np.int32) * (2 * length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard * per_shard + record), pa.array(np.full(len(part), shard, np.int32)),
                         pa.array(record), pa.array(owners[a:a + 1024], pa.list_(pa.int64())),
                         pa.Array.from_buffers(pa.binary(), len(part),
                                               [None, pa.py_buffer(ends), pa.py_buffer(part.tobytes())])], names=names)

    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # no sequence, so no shard
        return spark.createDataFrame([], "slot long, shard int, record long, doc_ids array<long>, tokens binary")
    return files.where(F.col("shard") >= first).select("shard", "content").mapInArrow(
        cut, "slot long, shard int, record long, doc_ids array<long>, tokens binary")


def read_from(spark: SparkSession, path: str, slot: int, per_shard: int, length: int) -> DataFrame:
    """The records from ``slot`` on, in order."""
    return read_shards(spark, path, length, per_shard, slot // per_shard).where(F.col("slot") >= slot).sort("slot")


def run_training_order(spark: SparkSession, root: str, tokenizer_dir: str | None = None, length: int = 2048,
                       per_shard: int = 4096, key: int = 20240131) -> DataFrame:
    """Write all documents as shards of 2048-token sequences in shuffled order, and give the records these hold.

    The tokenizer folder defaults to TOKENIZER_DIR.
    """
    path = scratch_path(spark, "sequences")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_sequences(read_table(spark, root, "documents"), file, length).write.option("compression", "zstd").parquet(path)
    shards = scratch_path(spark, "shards")
    write_shards(in_training_order(spark.read.parquet(path), per_shard, key), shards)
    return read_shards(spark, shards, length, per_shard)
