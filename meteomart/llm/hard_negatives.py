"""Hard negatives: for each anchor and positive, the best rows of other labels inside a window of scores.

All vectors go into a multiway hyperplane tree. A node has up to sixteen split
points, and a vector goes down to the nearest one. Each split point keeps the
least and greatest distance from it to the vectors below each of its siblings. A
search window is a ring of distances around the anchor; a subtree is left out
when, seen from any split point, the ring and the kept range can't meet. The
leaves that remain are compared in full, so results are exact.

The split points come from a bounded sample, but all rows are indexed, and the
ranges cover all of them. Anchors are searched in blocks of bounded size, each
sent to the tasks that read the index; a task returns the best rows it has seen.

Scores are inner products of whole numbers. For distances to order rows as scores
do, each vector gets one more component that brings all of them to one length,
and an anchor gets a zero there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteomart.llm.text import table_partitions
from meteomart.session import ensure_on_executors, scratch_path

_WAYS, _LEVELS = 16, 2
_SAMPLE = 4096
_ANCHORS = 4096
#: Scores computed at a time.
_CELLS = 1 << 21
#: Squared length from which a vector takes no part: whole numbers are exact below it.
_TOO_LONG = 2.0**52
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


@dataclass
class SplitTree:
    """Split points of each node, and what lies below each: another node, or a leaf as -1 - its number."""

    radius: float
    points: list[np.ndarray]
    below: list[list[int]]
    leaves: int = 0
    #: For each node, least and greatest distance from split point i to the vectors below split point j.
    ranges: list[np.ndarray] | None = None

    @classmethod
    def grow(cls, sample: np.ndarray, squared_radius: float) -> SplitTree:
        tree = cls(float(np.sqrt(squared_radius)), [], [])
        tree._split(tree.lift(sample), _LEVELS)
        return tree

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that gives all of them the length ``radius``."""
        vectors = vectors.astype(np.float64)
        rest = self.radius**2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def _split(self, sample: np.ndarray, levels: int) -> int:
        if levels == 0 or len(sample) <= _WAYS:
            self.leaves += 1
            return -self.leaves
        chosen, gap = [0], _distances(sample, sample[:1])[:, 0]
        while len(chosen) < _WAYS and gap.max() > 0:  # each one as far as possible from those before
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, _distances(sample, sample[chosen[-1:]])[:, 0])
            gap[chosen] = 0
        node = len(self.points)
        self.points.append(sample[chosen])
        self.below.append([])
        nearest = _distances(sample, sample[chosen]).argmin(axis=1)
        self.below[node] = [self._split(sample[nearest == k], levels - 1) for k in range(len(chosen))]
        return node

    def descend(self, lifted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each node: the rows that reach it, their distances to its split points, and the nearest of these."""
        todo = [(0, np.arange(len(lifted)))] if self.points else []
        while todo:
            node, rows = todo.pop()
            far = _distances(lifted[rows], self.points[node])
            nearest = far.argmin(axis=1)
            yield node, rows, far, nearest
            todo += [(child, rows[nearest == k]) for k, child in enumerate(self.below[node])
                     if child >= 0 and (nearest == k).any()]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        out = np.zeros(len(vectors), np.int32)
        for node, rows, _, nearest in self.descend(self.lift(vectors)):
            out[rows] = np.maximum(-1 - np.array(self.below[node]), 0)[nearest]
        return out

    def reached(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which leaves (columns) can hold a row whose score with the anchor lies between ``least`` and ``most``."""
        squares = np.einsum("ij,ij->i", anchors, anchors) + self.radius**2
        near = np.sqrt(np.maximum(squares - 2 * most, 0))[:, None]
        far = np.sqrt(np.maximum(squares - 2 * least, 0))[:, None]
        slack = 1e-6 * (self.radius + 1)
        out = np.ones((len(anchors), max(self.leaves, 1)), bool)
        into = {0: least <= most}
        for node, points in enumerate(self.points):  # a node comes after the one above it
            away = np.sqrt(np.maximum(squares[:, None] - 2 * anchors @ points[:, :-1].T, 0))
            for k, child in enumerate(self.below[node]):
                low, high = self.ranges[node][:, k].T
                meets = (away - far <= high + slack) & (away + far >= low - slack) & (away + high >= near - slack)
                open_ = into[node] & meets.all(axis=1)
                if child >= 0:
                    into[child] = open_
                else:
                    out[:, -1 - child] = open_
        return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b)
    return np.sqrt(np.maximum(squares - 2 * a @ b.T, 0))


def _matrix(column: pa.ListArray) -> np.ndarray:
    """A list column whose rows have one size."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class BestRows:
    """The best ``k`` rows for each anchor and window among the rows seen so far.

    ``least`` and ``most`` bound the scores, with one column for each window. Higher scores come first, then smaller ids.
    """

    def __init__(self, ids, labels, vectors, least, most, k: int, same_label: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.least, self.most, self.k, self.same = least, most, k, same_label
        self.floor = least.astype(np.float64)
        self.floor_id = np.full(least.shape, np.iinfo(np.int64).max)
        self.kept = [np.zeros(0, np.int64)] * 4  # anchor, window, score, row id

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, some: np.ndarray | None = None) -> None:
        """Look at more rows, for all anchors or ``some`` of them."""
        some = np.arange(len(self.ids)) if some is None else some
        step = max(1, _CELLS // max(len(some), 1))
        for at in range(0, len(ids) if len(some) else 0, step):
            self._add(ids[at:at + step], labels[at:at + step], vectors[at:at + step], some)

    def _add(self, ids, labels, vectors, some) -> None:
        scores = self.vectors[some] @ vectors.T
        wanted = (scores >= self.floor[some].min(axis=1)[:, None]) & (scores <= self.most[some].max(axis=1)[:, None])
        wanted &= (self.labels[some][:, None] == labels) == self.same
        anchor, row = np.nonzero(wanted)
        score, anchor, row_id = scores[anchor, row].astype(np.int64), some[anchor], ids[row]
        found = []
        for w in range(self.least.shape[1]):
            floor = self.floor[anchor, w]
            fits = ((score <= self.most[anchor, w]) & (row_id != self.ids[anchor])
                    & ((score > floor) | (score == floor) & (row_id <= self.floor_id[anchor, w])))
            found.append((anchor[fits], np.full(fits.sum(), w), score[fits], row_id[fits]))
        if any(len(f[0]) for f in found):
            self._keep(*(np.concatenate(c) for c in zip(self.kept, *found, strict=True)))

    def _keep(self, anchor, window, score, row_id) -> None:
        order = np.lexsort((row_id, -score, window, anchor))
        anchor, window, score, row_id = anchor[order], window[order], score[order], row_id[order]
        group = anchor * self.least.shape[1] + window
        place = np.arange(len(group)) - np.searchsorted(group, group)
        last = place == self.k - 1
        self.floor[anchor[last], window[last]] = score[last]
        self.floor_id[anchor[last], window[last]] = row_id[last]
        self.kept = [c[place < self.k] for c in (anchor, window, score, row_id)]


def _whole_numbers(vectors: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """Rows that take part: ``vec_id``, ``label`` (hashed), ``vector`` (whole numbers) and its squared length."""
    values = F.col("vector")
    finite = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{label}`").alias("label"),
                          F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    square: Column = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
            .withColumn("square", square).where(F.col("square") < _TOO_LONG)
            .select("vec_id", F.xxhash64("label").alias("label"), F.col("vector").cast("array<int>"), "square"))


def _index(spark: SparkSession, rows: DataFrame, tree: SplitTree) -> DataFrame:
    """All rows with their ``leaf``, stored leaf by leaf; completes the ranges of the tree from them."""
    grown = spark.sparkContext.broadcast(tree)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(grown.value.leaf_of(_matrix(batch.column("vector"))))
            yield pa.RecordBatch.from_arrays([leaf, *batch.columns], names=["leaf", *batch.schema.names])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = grown.value
        low = [np.full((len(p), len(p)), np.inf) for p in tree.points]
        high = [np.full((len(p), len(p)), -np.inf) for p in tree.points]
        for batch in batches:
            for node, _, far, nearest in tree.descend(tree.lift(_matrix(batch.column("vector")))):
                for k in np.unique(nearest):
                    low[node][:, k] = np.minimum(low[node][:, k], far[nearest == k].min(axis=0))
                    high[node][:, k] = np.maximum(high[node][:, k], far[nearest == k].max(axis=0))
        for node, (a, z) in enumerate(zip(low, high, strict=True)):
            i, k = np.nonzero(a <= z)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), node)), pa.array(i), pa.array(k), pa.array(a[i, k]), pa.array(z[i, k])],
                names=["node", "i", "k", "low", "high"])

    path = scratch_path(spark, "split-tree")
    (rows.select("vec_id", "label", "vector").mapInArrow(route, "leaf int, vec_id long, label long, vector array<int>")
     .repartitionByRange(table_partitions(rows), "leaf", "vec_id").sortWithinPartitions("leaf", "vec_id")
     .write.parquet(path))
    index = spark.read.parquet(path)
    # An empty subtree keeps a range that no ring meets.
    tree.ranges = [np.stack([np.full((len(p), len(p)), np.inf), np.full((len(p), len(p)), -np.inf)], axis=2)
                   for p in tree.points]
    measured = (index.select("vector").mapInArrow(measure, "node long, i long, k long, low double, high double")
                .groupBy("node", "i", "k").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    for r in measured.collect():  # at most 17 nodes with 16 x 16 ranges
        tree.ranges[r.node][r.i, r.k] = r.low, r.high
    grown.unpersist()
    return index


def _search(index: DataFrame, tree: SplitTree, sample: tuple, best: BestRows) -> DataFrame:
    """The best rows of the whole index: ``anchor``, ``window``, ``score``, ``row_id`` and ``rank``.

    The sampled rows are looked at first: what they reach is a floor that most other rows stay below.
    """
    sent = index.sparkSession.sparkContext.broadcast((tree, sample, best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, sample, given = sent.value
        best = BestRows(given.ids, given.labels, given.vectors, given.least, given.most, given.k, given.same)
        best.add(*sample)
        best.kept = [np.zeros(0, np.int64)] * 4  # the sampled rows come again where they are stored
        open_leaves = tree.reached(best.vectors.astype(np.float64), best.floor.min(axis=1),
                                   best.most.max(axis=1).astype(np.float64))
        for batch in batches:
            leaf = batch.column("leaf").to_numpy()
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            vectors = _matrix(batch.column("vector")).astype(best.vectors.dtype)
            for one in np.unique(leaf):
                here = leaf == one
                best.add(ids[here], labels[here], vectors[here], np.flatnonzero(open_leaves[:, one]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.kept], names=["anchor", "window", "score", "row_id"])

    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "row_id")
    found = index.mapInArrow(run, "anchor long, window long, score long, row_id long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best.k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Negatives for the rows of ``vectors`` whose id is in ``anchors`` (one column of that name).

    Components become ``floor(scale * x)``, and a score is the inner product with
    the anchor; higher scores come first, then smaller ids. The positives of an
    anchor are its first other rows of the same label. For each of them come the
    first rows of other labels whose score lies within ``window``, in percent of
    the positive's score. A positive score of zero allows only zero, and a negative
    one nothing.

    Rows with a null id, label, vector or component, or one that is not finite, take
    no part, nor do vectors of a scaled length of 2**26 or more. Shorter vectors are
    filled up with zeros. Repeated rows rank one by one; a repeated anchor is searched once.
    """
    spark = vectors.sparkSession
    ensure_on_executors(spark)
    path = scratch_path(spark, "whole-vectors")
    _whole_numbers(vectors, vec_id, vector, label, scale).write.parquet(path)
    rows = spark.read.parquet(path)
    known = rows.agg(F.max("square").alias("square"), F.max(F.size("vector")).alias("size"),
                     F.min(F.size("vector")).alias("least")).first()
    results = scratch_path(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(results)
    if known.square is None:
        return spark.read.schema(RESULT).parquet(results)
    if known.least < known.size:
        rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), F.lit(known.size) - F.size("vector"))))
    # Sums of whole numbers stay exact in single precision up to 2**24.
    kind = np.float32 if known.square < 2**24 else np.float64

    def arrays(found: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.array([r.vec_id for r in found], np.int64), np.array([r.label for r in found], np.int64),
                np.array([r.vector for r in found], kind).reshape(len(found), -1))

    sample = arrays(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(_SAMPLE).collect())
    tree = SplitTree.grow(sample[2], known.square)
    index = _index(spark, rows, tree)
    path = scratch_path(spark, "anchors")
    rows.join(anchors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id")), "vec_id", "left_semi").dropDuplicates(
        ["vec_id"]).write.parquet(path)
    queries = spark.read.parquet(path)
    blocks = -(-queries.count() // _ANCHORS)
    for block in range(blocks):
        ids, labels, whole = arrays(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect())
        anywhere = np.full((len(ids), 1), np.iinfo(np.int64).max // 4)
        own = _search(index, tree, sample, BestRows(ids, labels, whole, -anywhere, anywhere, positives, True)).collect()
        score, other = np.full((len(ids), positives), -1), np.zeros((len(ids), positives), np.int64)
        for r in own:
            score[r.anchor, r["rank"] - 1], other[r.anchor, r["rank"] - 1] = r.score, r.row_id
        best = BestRows(ids, labels, whole, -(-score * window[0] // 100), score * window[1] // 100, negatives, False)
        pairs = spark.createDataFrame(
            [(a, w, int(ids[a]), int(other[a, w]), int(score[a, w])) for a, w in np.argwhere(score >= 0).tolist()],
            "anchor long, window long, anchor_id long, positive_id long, positive_score long")
        (_search(index, tree, sample, best).join(F.broadcast(pairs), ["anchor", "window"])  # 5 rows for each of 4,096 anchors
         .select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(results))
    return spark.read.schema(RESULT).parquet(results)
