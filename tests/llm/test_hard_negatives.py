"""Hard negatives against a full ranking of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteomart.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label string, score double"


def _expected(rows, wanted):
    usable = [(i, np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, 16 - len(v)))).astype(int), label)
              for i, v, label, _ in rows
              if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, x, label in usable:
        if a not in wanted:
            continue
        ranked = sorted(((-int(x @ y), i, other) for i, y, other in usable))
        for negated, positive, _ in [r for r in ranked if r[2] == label and r[1] != a][:5]:
            fits = [r for r in ranked if r[2] != label and -30 * negated <= -100 * r[0] <= -90 * negated][:10]
            out += [(a, positive, n + 1, i, -negated, -s) for n, (s, i, _) in enumerate(fits)]
    return sorted(out)


def _rows():
    """Made-up vectors in a few clusters, with many copies, ties and odd values."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 16))
    vectors = [centres[k % 6] * (k % 3) + rng.normal(size=16) for k in range(500)]
    vectors = [(v / np.linalg.norm(v)).tolist() for v in vectors]
    rows = [(v, "ab c"[k % 4]) for k, v in enumerate(vectors)]
    rows += [(vectors[3], "a")] * 60 + [(vectors[3], "b")] * 60 + [([0.0] * 16, "c"), ([0.5, 0.5], "b"), ([], "a")]
    rows += [(None, "a"), ([None] * 16, "a"), ([float("nan")] * 16, "b"), ([float("inf")] * 16, "b"), (vectors[3], None)]
    return [(int(i), v, label, 0.5) for i, (v, label) in zip(rng.permutation(len(rows)), rows, strict=True)]


@pytest.mark.parametrize("block", [4096, 25])
def test_equals_a_full_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(H, "_ANCHORS", block)
    monkeypatch.setattr(H, "_SAMPLE", 200)  # a floor and split points from some of the rows only
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = H.hard_negatives(df, df.where("vec_id % 7 = 0").select("vec_id")).collect()
    assert sorted(map(tuple, got)) == _expected(rows, set(range(0, 1000, 7)))


def test_split_tree_leaves_out_subtrees_but_no_row():
    rng = np.random.default_rng(2)
    rows = np.floor((np.repeat(rng.normal(size=(30, 8)), 100, axis=0) + rng.normal(size=(3000, 8)) * 0.02) * 200)
    tree = H.SplitTree.grow(rows[::5], float((rows**2).sum(axis=1).max()))
    tree.ranges = [np.stack([np.full((len(p),) * 2, np.inf), np.full((len(p),) * 2, -np.inf)], axis=2) for p in tree.points]
    for node, _, far, nearest in tree.descend(tree.lift(rows)):
        for k in np.unique(nearest):
            tree.ranges[node][:, k, 0] = far[nearest == k].min(axis=0)
            tree.ranges[node][:, k, 1] = far[nearest == k].max(axis=0)
    anchors, leaf = rows[::97], tree.leaf_of(rows)
    scores = anchors @ rows.T
    least, most = np.quantile(scores, 0.95, axis=1), np.quantile(scores, 0.99, axis=1)
    reached = tree.reached(anchors, least, most)
    inside = (scores >= least[:, None]) & (scores <= most[:, None])
    assert reached[:, leaf][inside].all()
    assert reached.mean() < 0.5


def test_long_vectors_few_rows_and_none(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(empty, empty.select("vec_id")).collect() == []
    # Made-up vectors with large components: sums beyond single precision must stay exact.
    rows = [(1, [9001.0, 3.0], "a", 0.0), (2, [9000.0, 2.0], "a", 0.0), (3, [5000.5, 1.0], "b", 0.0), (4, [1e30, 1.0], "b", 0.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = H.hard_negatives(df, df.select(F.lit(1).alias("vec_id"))).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 65536 * (9001 * 9000 + 6), 256 * 256 * (9001 * 5000 + 3) + 9001 * 256 * 128)]
