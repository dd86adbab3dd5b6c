"""Best-fit packing of tokenised documents into training sequences of a fixed length.

The work runs in bulk-synchronous steps. Pieces of documents are range-sorted
by length on the cluster, longest first, which gives each a rank. A superstep
takes the pieces of the next length together with the gaps of all open
sequences, sorted by size: a sweep matches pieces to their successor, the
smallest gap that holds them, ranks settle which piece gets which gap, the
gaps shrink, and the next step begins. Pieces of one length are a run of ranks
and sequences with equal gaps are a run of numbers, so a sweep matches whole
runs, of which there are few however many documents there are; every task then
places its own pieces by looking up their ranks.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteomart.llm.text import release_memory, slices, table_partitions, utf8_values
from meteomart.llm.tokens import tokenizer
from meteomart.session import ensure_on_executors, scratch_path
from meteomart.tables import read_table

_POSITION_BITS = 33  # of monotonically_increasing_id


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Columns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of the pieces of each document.

    A document is its token ids and one ``end_id``; only one longer than
    ``length`` is cut. A null text is empty and has the end alone.
    """
    ensure_on_executors(docs.sparkSession)

    def cut(batches):
        encoder = tokenizer(tokenizer_path)
        for batch in slices(batches):
            rows = []
            for doc, ids in enumerate(encoder.encode(utf8_values(batch.column("text")))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                rows += [(doc, i, a, min(length, len(ids) - a), zlib.crc32(ids[a:a + length].tobytes()))
                         for i, a in enumerate(range(0, len(ids), length))]
            doc, piece, start, size, crc = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
        encoder.forget_rare_words()
        release_memory()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def match_runs(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Sweep all pieces, longest first, into their best-fitting gaps.

    ``counts`` is the number of pieces of each length. Gives runs of pieces as
    (length, first rank within the length, number, first sequence, pieces per
    sequence, offset of the first). Exact best-fit decreasing: a gap that takes
    a piece is then the smallest one that may take the next of the same length.
    """
    gaps: list[tuple[int, int, int]] = []  # (size, first sequence, number of sequences), sorted
    runs, opened = [], 0
    for size in sorted(counts, reverse=True):
        rank, left, shrunk = 0, counts[size], []
        while left:
            at = bisect_left(gaps, (size, -1, -1))
            if at < len(gaps):
                gap, first, number = gaps.pop(at)
            else:
                gap, first, number = length, opened, -(-left // (length // size))
                opened += number
            fill = gap // size
            whole = min(number, left // fill)
            if whole:
                runs.append((size, rank, whole * fill, first, fill, length - gap))
                rank, left = rank + whole * fill, left - whole * fill
                shrunk.append((gap - fill * size, first, whole))
            if left and whole < number:  # the last pieces take part of one more gap
                runs.append((size, rank, left, first + whole, left, length - gap))
                shrunk.append((gap - left * size, first + whole, 1))
                whole, left = whole + 1, 0
            if whole < number:
                insort(gaps, (gap, first + whole, number - whole))
        for gap in shrunk:
            if gap[0]:
                insort(gaps, gap)
    return runs


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``length`` tokens.

    The order among pieces of equal length follows ``doc_id`` and ``piece``;
    equal rows may change places, which changes no sequence's filling.
    """
    spark = pieces.sparkSession
    order = [F.desc("length"), F.asc("doc_id"), F.asc("piece")]
    path = scratch_path(spark, "pieces")
    pieces.write.parquet(path)  # range partitioning reads its input twice; tokenising happens once
    pieces = spark.read.parquet(path)
    path = scratch_path(spark, "ranked-pieces")
    (pieces.repartitionByRange(table_partitions(pieces), *order, F.xxhash64("start", "ids_crc32"))
     .sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
     .select("*", F.shiftright("id", _POSITION_BITS).alias("part"),
             F.col("id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("place")).drop("id").write.parquet(path))
    ranked = spark.read.parquet(path)

    # Ranges split a length at their borders only, so there are few (length, part) pairs.
    shares = ranked.groupBy("length", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("length", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"))
                           .alias("shift"))
    counts = {r.length: r["count"] for r in ranked.groupBy("length").count().collect()}  # at most `length` rows
    runs = spark.createDataFrame(
        match_runs(counts, length) or [(0, 0, 0, 0, 1, 0)],
        "length long, first_rank long, n long, first_sequence long, fill long, first_offset long")
    rank = F.col("place") + F.col("shift")
    step = rank - F.col("first_rank")
    return (ranked.join(shares, ["length", "part"]).join(F.broadcast(runs), "length")
            .where((step >= 0) & (step < F.col("n")))
            .select(*pieces.columns, (F.col("first_sequence") + F.floor(step / F.col("fill"))).cast("long")
                    .alias("sequence_id"),
                    (F.col("first_offset") + step % F.col("fill") * F.col("length")).alias("offset")))


def run_packing(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(spark, read_table(spark, root, "documents"), root, tokenizer_dir)


def pack_documents(spark: SparkSession, docs: DataFrame, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of each piece of ``docs``; the folder of tokenizer files defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path))
