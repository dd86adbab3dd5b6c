"""Katz back-off language model: Good-Turing discounted word and word-pair counts over a whole corpus.

The corpus is encoded once into blocks of documents. Counts are not looked up
token by token: a block asks for each distinct word and pair it holds, the
questions meet by hash range, and the answers (stored in tables partitioned by
kind) go back to the block. Pairs that a context never had fall back to the
word's own probability, weighted so that the probabilities after every context
sum to one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.text import mix, split_words, table_partitions, utf8_values
from meteomart.session import ensure_on_executors, scratch_path
from meteomart.tables import read_table

END = np.uint64(0x656E64)  # closes every document and counts as a word
START = np.uint64(0x7374617274)  # the context of a document's first word
_BLOCK_BYTES = 8 << 20
_K = 5  # counts above this are not discounted
WORDS, PAIRS, CONTEXTS = 0, 1, 2
_ASKED = "kind int, bucket int, block long, keys binary, values binary"
_ANSWERED = "kind int, bucket int, block long, answers binary, owned binary, histogram array<long>"


def discounts(histogram: np.ndarray) -> np.ndarray:
    """Factor for each count 0 to k+1 (the last for all above) from how many events have count 1 to k+1.

    Raw counts of counts are uneven (texts copied five times lift the fifth),
    which can give Good-Turing factors above 1. So a line is fitted to their
    logarithms, as in simple Good-Turing. With a slope below -1 all factors lie
    within (0, 1); flatter counts get the limit at -1, and counts too few for a
    line the slope of Zipf's law, -2.
    """
    out = np.ones(_K + 2)
    out[0] = 0
    r, filled = np.arange(1, _K + 1), np.flatnonzero(histogram[1:_K + 2]) + 1
    slope = -2.0
    if len(filled) > 1:
        # A count stands for the empty ones around it as well.
        below, above = np.append(0, filled[:-1]), np.append(filled[1:], 2 * filled[-1] - filled[-2])
        slope = np.polyfit(np.log(filled), np.log(2 * histogram[filled] / (above - below)), 1)[0]
    power = min(slope + 1, -1e-6)
    tail = (_K + 1) ** power
    out[1:_K + 1] = ((1 + 1 / r) ** power - tail) / (1 - tail)
    return out


def pack(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: the many zeros lie together, and compression removes them."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def unpack(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T.copy().view(dtype).reshape(-1)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted hashes as the gaps between them, which are smaller numbers."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Rows of ``doc_ids``, ``held_out``, ``sizes`` (tokens with the end), ``words`` (hashes) and ``tokens`` (their places)."""
    kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = utf8_values(batch.column("text"))
            which = np.cumsum([len(t) for t in texts]) // _BLOCK_BYTES if texts else []
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(which)) + 1):
                if not len(part):
                    continue
                hashes = [np.append(split_words(texts[i], lower=True).hashes, END) for i in part]
                words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
                columns = [[number], [batch.column("doc_id").take(pa.array(part)).to_pylist()],
                           [batch.column("held_out").take(pa.array(part)).to_pylist()], [[len(h) for h in hashes]],
                           [pack_sorted(words)], [pack(tokens.astype(np.int32))]]
                number += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                                 names=["block", "doc_ids", "held_out", "sizes", "words", "tokens"])

    ensure_on_executors(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", F.col("text").cast("string").alias("text")).mapInArrow(
        encode, "block long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, words binary, tokens binary")


class Block:
    """One encoded block with its distinct word pairs."""

    def __init__(self, row: dict):
        self.words = unpack_sorted(row["words"])
        self.tokens = unpack(row["tokens"], np.int32)
        self.sizes = np.asarray(row["sizes"], np.int64)
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.learned = ~np.asarray(row["held_out"], bool)[self.doc]
        first = np.cumsum(self.sizes) - self.sizes
        # Contexts are the places of the words before, with one more place for the start of a document.
        self.before = np.empty(len(self.tokens), np.int64)
        self.before[1:] = self.tokens[:-1]
        self.before[first] = len(self.words)
        self.contexts = np.append(self.words, START)
        pairs = mix(self.contexts[self.before] * np.uint64(0x9E3779B97F4A7C15) ^ self.words[self.tokens])
        self.pairs, self.example, self.pair = np.unique(pairs, return_index=True, return_inverse=True)


def _questions(kind: int, block: int, keys: np.ndarray, values: np.ndarray, buckets: int) -> list[tuple]:
    """Sorted keys with their values, cut by hash range."""
    limits = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
    return [(kind, b, block, pack_sorted(keys[a:z]), pack(values[a:z]))
            for b, (a, z) in enumerate(zip(cuts, cuts[1:], strict=False)) if z > a]


def _count_questions(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row)
                for kind, keys, at in ((WORDS, block.words, block.tokens), (PAIRS, block.pairs, block.pair)):
                    counts = np.bincount(at[block.learned], minlength=len(keys)).astype(np.int32)
                    asked = _questions(kind, row["block"], keys, counts, buckets)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in
                         zip(zip(*asked, strict=True), (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()),
                             strict=True)], names=["kind", "bucket", "block", "keys", "values"])
    return ask


def _meet(asked: pd.DataFrame, dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys of a bucket: the place of each among the distinct ones, its value, and where each block begins."""
    keys = np.concatenate([unpack_sorted(k) for k in asked["keys"]])
    values = np.concatenate([unpack(v, dtype) for v in asked["values"]])
    ends = np.cumsum([len(k) // 8 for k in asked["keys"]])
    return np.unique(keys, return_inverse=True)[1], values, ends


def _add_counts(asked: pd.DataFrame) -> pd.DataFrame:
    """Total count of every key; one of the blocks that learned it owns it."""
    asked = asked.sort_values("block")
    at, counts, ends = _meet(asked, np.int32)
    totals = np.bincount(at, counts).astype(np.int64)
    owner = np.zeros(len(at), bool)
    learned = np.flatnonzero(counts)
    owner[learned[np.unique(at[learned], return_index=True)[1]]] = True
    answers = np.split(totals[at].astype(np.int32), ends[:-1])
    owned = np.split(owner, ends[:-1])
    head = asked.iloc[0]
    histogram = np.append(np.bincount(np.minimum(totals, _K + 2), minlength=_K + 3), totals.sum()).tolist()
    return pd.DataFrame({
        "kind": head["kind"], "bucket": head["bucket"], "block": [*asked["block"], -1],
        "answers": [*(pack(a) for a in answers), b""], "owned": [*(np.packbits(o).tobytes() for o in owned), b""],
        "histogram": [None] * len(asked) + [histogram]})


def _add_weights(asked: pd.DataFrame) -> pd.DataFrame:
    """Back-off weight of every context: what its pairs leave over the share of words it never had.

    Negative where the pairs leave nothing: minus one over that share.
    """
    asked = asked.sort_values("block")
    at, sums, ends = _meet(asked, np.complex128)
    used, covered = np.bincount(at, sums.real), np.bincount(at, sums.imag)
    weight = np.where(used > 1 - 1e-9, -1.0, 1 - used) / np.maximum(1 - covered, 1e-12)
    head = asked.iloc[0]
    return pd.DataFrame({"kind": head["kind"], "bucket": head["bucket"], "block": asked["block"],
                         "answers": [pack(w) for w in np.split(weight[at], ends[:-1])], "owned": b"",
                         "histogram": None})


class Model:
    """What all blocks share: totals and discounts, a few numbers in all."""

    def __init__(self, words: np.ndarray, pairs: np.ndarray):
        self.total, self.distinct = int(words[-1]), int(words[1:-1].sum())
        self.word_discount, self.pair_discount = discounts(words), discounts(pairs)
        small = np.arange(_K + 2)
        freed = float(((1 - self.word_discount) * small * words[:_K + 2]).sum()) / max(self.total, 1)
        self.unknown = max(freed, 1 / (self.total + 1))
        self.scale = (1 - self.unknown) / (1 - freed) if freed < 1 else 0.0

    def word(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these counts; all unknown words share one."""
        known = self.word_discount[np.minimum(counts, _K + 1)] * counts / max(self.total, 1) * self.scale
        return np.where(counts > 0, known, self.unknown)


def _answers(rows: pd.DataFrame, kind: int, dtype) -> np.ndarray:
    own = rows[rows["kind"] == kind].sort_values("bucket")
    return np.concatenate([unpack(a, dtype) for a in own["answers"]])


def _seen(block: Block, answers: pd.DataFrame, model: Model) -> tuple[np.ndarray, ...]:
    """Word counts, context counts, and the count and discounted share of each distinct pair."""
    words = _answers(answers, WORDS, np.int32).astype(np.int64)
    ends = words[np.searchsorted(block.words, END)]  # as many documents start as end
    contexts = np.append(words, ends)
    pairs = _answers(answers, PAIRS, np.int32).astype(np.int64)
    before = block.before[block.example]
    share = model.pair_discount[np.minimum(pairs, _K + 1)] * pairs / np.maximum(contexts[before], 1)
    return words, contexts, pairs, share


def _weight_questions(model: Model, buckets: int):
    def ask(_, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        block = Block(row)
        words, _, _, share = _seen(block, answers, model)
        own = answers[answers["kind"] == PAIRS].sort_values("bucket")
        owned = np.concatenate([np.unpackbits(np.frombuffer(o, np.uint8), count=len(a) // 4)
                                for o, a in zip(own["owned"], own["answers"], strict=True)]).astype(bool)
        example = block.example[owned]
        before, n = block.before[example], len(block.contexts)
        # Both sums of a context travel as one complex number.
        sums = np.bincount(before, share[owned], n) + 1j * np.bincount(before, model.word(words[block.tokens[example]]), n)
        order = np.argsort(block.contexts)
        return pd.DataFrame(_questions(CONTEXTS, int(row["block"]), block.contexts[order], sums[order], buckets),
                            columns=["kind", "bucket", "block", "keys", "values"])
    return ask


def _scores(model: Model):
    def score(_, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        block = Block(row)
        words, contexts, pairs, share = _seen(block, answers, model)
        weight = np.empty(len(block.contexts))
        weight[np.argsort(block.contexts)] = _answers(answers, CONTEXTS, np.float64)
        spent = weight < 0  # such a context counts one more event, which it leaves to new words
        share = np.where(spent[block.before[block.example]], share * (contexts / (contexts + 1))[block.before[block.example]],
                         share)
        weight = np.where(spent, -weight / (contexts + 1), weight)
        weight[contexts == 0] = 1.0
        count = words[block.tokens]
        chance = np.where(pairs[block.pair] > 0, share[block.pair], weight[block.before] * model.word(count))
        base = np.log10((count + 0.5) / (model.total + 0.5 * (model.distinct + 1)))
        n = len(block.sizes)
        return pd.DataFrame({
            "doc_id": pd.array(list(row["doc_ids"]), "Int64"), "held_out": list(row["held_out"]),
            "n_tokens": block.sizes, "n_known": np.bincount(block.doc, count > 0, n).astype(np.int64),
            "train_tokens": model.total, "base_score": np.bincount(block.doc, base, n),
            "score": np.bincount(block.doc, np.log10(chance), n)})
    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``held_out``, ``text``) with a model of those that are not held out.

    Gives the digest columns ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (each word by its own smoothed count) and ``score`` (the
    model's log10 probability of the text). Null texts are empty and have the
    end alone. All unknown words count as one.
    """
    spark = docs.sparkSession
    buckets = 2 * table_partitions(docs)
    name = f"encoded_{uuid.uuid4().hex}"
    # Bucketed by block, the encoded texts stay where they are when answers are joined to them.
    (encode_blocks(docs).write.bucketBy(buckets, "block").option("path", scratch_path(spark, "encoded"))
     .option("compression", "zstd").saveAsTable(name))
    encoded, path = spark.table(name), scratch_path(spark, "counts")
    encoded.mapInArrow(_count_questions(buckets), _ASKED).groupBy("kind", "bucket") \
        .applyInPandas(_add_counts, _ANSWERED).write.option("compression", "zstd").partitionBy("kind").parquet(path)
    counts = spark.read.schema(_ANSWERED).parquet(path)
    totals = {r.kind: np.array(r.n) for r in counts.where("block = -1").groupBy("kind").agg(
        F.array(*[F.sum(F.col("histogram")[i]) for i in range(_K + 4)]).alias("n")).collect()}
    nothing = np.zeros(_K + 4, np.int64)
    model = Model(totals.get(WORDS, nothing), totals.get(PAIRS, nothing))
    answers = counts.where("block != -1").drop("histogram")
    path = scratch_path(spark, "weights")
    encoded.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(_weight_questions(model, buckets), _ASKED) \
        .groupBy("kind", "bucket").applyInPandas(_add_weights, _ANSWERED).write.option("compression", "zstd").parquet(path)
    answers = answers.unionByName(spark.read.parquet(path).drop("histogram"))
    spark.sql(f"DROP TABLE {name}")  # takes the name out of the catalog; the files stay for the scores
    return encoded.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _scores(model), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                        "base_score double, score double")


def run_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one in five (by id) is held out from the counts."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_documents(read_table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "text"))
