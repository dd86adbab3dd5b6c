"""Near-duplicate embeddings against all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from meteomart.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def _expected(rows, threshold):
    """Links and groups from every pair."""
    def unit(v):
        if not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.asarray(v, np.float32).astype(float)
        return v / np.linalg.norm(v)

    units = [unit(v) if label is not None else None for _, v, label, _ in rows]
    near = {i: set() for i in range(len(rows))}
    for i, a in enumerate(units):
        for j, b in enumerate(units):
            if i != j and a is not None and b is not None and len(a) == len(b) and rows[i][2] == rows[j][2]:
                if a @ b >= threshold:
                    near[i].add(j)
    out = {}
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        head = min(rows[j][0] for j in seen)
        out[row[0]] = (len(near[i]), head, head == row[0])
    return out


def _rows(seed=5):
    """Made-up vectors: scattered ones, chains near the threshold, copies, and odd values."""
    rng = np.random.default_rng(seed)
    rows = []
    for label in (0, 1, 1, 1):
        base = rng.normal(size=12)
        for _ in range(40):  # each a small step from the last, so that links form chains
            base = base + rng.normal(size=12) * 0.35
            rows.append((base.tolist(), label))
    rows += [(rows[50][0], 1)] * 30 + [(rows[50][0], 0)] * 3 + [([x * 4 for x in rows[7][0]], 0)]
    rows += [(None, 1), ([], 1), ([0.0] * 12, 1), ([None] + [1.0] * 11, 1), ([float("nan")] * 12, 1),
             ([float("inf")] + [1.0] * 11, 1), (rows[50][0], None), ([1.0, 0.0], 1), ([1.0, 0.0], 1)]
    order = rng.permutation(len(rows))
    return [(int(order[i]) * 3, v, label, "a clashing name") for i, (v, label) in enumerate(rows)]


@pytest.mark.parametrize("block_values", [1 << 19, 12 * 20])
def test_links_and_groups_equal_all_pairs(spark, monkeypatch, block_values):
    monkeypatch.setattr(near_vectors, "_BLOCK_VALUES", block_values)  # small blocks: many tiles for each label
    rows = _rows()
    got = near_vectors.near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == _expected(rows, 0.93)


def test_error_bounds_hold_at_the_threshold():
    rng = np.random.default_rng(3)
    units = near_vectors.unit_vectors(rng.normal(size=(300, 1)) * 0 + rng.normal(size=64) + rng.normal(size=(300, 64)) * 0.3)
    exact = units @ units.T
    for threshold in np.quantile(exact, [0.2, 0.5, 0.8]):
        got = {(int(i), int(j)) for a, b in near_vectors.similar_pairs(units, len(units), threshold)
               for i, j in zip(a, b, strict=True)}
        assert got == {(i, j) for i in range(300) for j in range(i + 1, 300) if exact[i, j] >= threshold}


def test_no_rows_and_rows_without_id(spark):
    assert near_vectors.near_vector_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, [1.0, 2.0], 1, ""), (4, [1.0, 2.0], 1, ""), (4, [1.0, 2.0], 1, "")]
    got = near_vectors.near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True)]
