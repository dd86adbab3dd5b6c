"""Near-duplicate embeddings: int8 tile products with error bounds, exact where the bounds leave it open.

Equal vectors of a label form a class and take part once. The classes of a label
are dealt into blocks, and every two blocks meet in one tile: vectors and tiles of
a bounded size, however many rows a label has. In a tile each vector is a row of
whole numbers from -127 to 127 with its own step and the exact length of its
rounding error. These lengths bound how far a product of such rows can be from
the cosine, so most pairs are decided by it, and only the others are computed
anew in double precision. A tile gives back counts and one joining link for each
vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.components import connected_components
from meteomart.session import checkpointed, ensure_on_executors
from meteomart.tables import read_table

#: Components of all vectors in one block; with 64 of them, a block holds 8,192 vectors.
_BLOCK_VALUES = 1 << 19
_STRIP = 256


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision; also for very large and very small values."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 rows, the step of each row, and the length of what the rounding left out."""
    steps = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / steps[:, None]).astype(np.int8)
    left_out = units - codes * steps[:, None]
    return codes, steps, np.sqrt(np.einsum("ij,ij->i", left_out, left_out))


def similar_pairs(units: np.ndarray, left: int, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs with a cosine of at least ``threshold``, in strips: first row, second row.

    With ``left`` rows on the left side, each of them meets each of the others; with
    all rows on the left, each pair of rows meets once.
    """
    codes, steps, errors = quantised(units)
    whole = codes.astype(np.float32)  # products of whole numbers, by the fast routine for floats
    narrow = steps.astype(np.float32)
    # For x = x' + e and y = y' + f: |xy - x'y'| <= |f| + |e| + |e||f|. The rest covers single-precision sums.
    rounding = (units.shape[1] + 8) * 2.0**-23
    widest = errors.max()
    for first in range(0, left, _STRIP):
        last = min(first + _STRIP, left)
        start = first if left == len(units) else left
        product = whole[first:last] @ whole[start:].T
        product *= narrow[first:last, None]
        product *= narrow[start:]
        floor = threshold - errors[first:last] - widest * (1 + errors[first:last]) - 2 * rounding
        a, b = np.nonzero(product >= floor[:, None].astype(np.float32))
        about = product[a, b].astype(np.float64)
        a, b = a + first, b + start
        slack = errors[a] + errors[b] + errors[a] * errors[b] + rounding
        linked = about - slack >= threshold
        unclear = np.flatnonzero(~linked & (about + slack >= threshold) & (a != b))
        for at in range(0, len(unclear), 1 << 16):
            some = unclear[at:at + (1 << 16)]
            linked[some] = np.einsum("ij,ij->i", units[a[some]], units[b[some]]) >= threshold
        if start == first:
            linked &= a < b
        yield a[linked], b[linked]


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` (the smallest row known to be joined with each row) after adding links from ``a`` to ``b``."""
    while True:
        apart = roots[a] != roots[b]
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _compare(threshold: float):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values(["side", "node"], kind="stable")
        within = tile["i"].iloc[0] == tile["j"].iloc[0]
        left = len(tile) if within else int((tile["side"] == 0).sum())
        copies = tile["copies"].to_numpy()
        links = copies - 1 if within else np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        if 0 < left and (within or left < len(tile)):
            for a, b in similar_pairs(unit_vectors(np.stack(tile["vector"].to_numpy())), left, threshold):
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                roots = join_roots(roots, a, b)
        node = tile["node"].to_numpy()
        return pd.DataFrame({"key": tile["key"], "check": tile["check"], "node": node, "root": node[roots],
                             "links": links})
    return compare


def near_vector_groups(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                       threshold: float = 0.93) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of the same label are linked when their cosine is at least
    ``threshold``. ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the vector that has it. Rows without a label or id, and vectors
    that are null, empty, zero or hold null or non-finite values, have no link and
    are kept. Vectors of different sizes are never linked. Repeated rows are copies
    of each other; different vectors under one id share a group.
    """
    ensure_on_executors(vectors.sparkSession)
    values = F.col("vector")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{label}`").alias("label"),
                          F.col(f"`{vector}`").alias("vector"))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & ~odd & F.exists(values, lambda x: x != 0)
    # Two hashes with different seeds name a class: 128 bits.
    marked = rows.select("vec_id", "label", "vector", F.coalesce(usable, F.lit(False)).alias("usable"),
                         F.xxhash64("label", "vector").alias("key"),
                         F.xxhash64(F.lit("second"), "label", "vector").alias("check"))
    classes = checkpointed(marked.where("usable").groupBy("key", "check").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("size", F.size("vector")))
    blocks = classes.groupBy("label", "size").agg(
        F.ceil(F.count("*") * F.col("size") / _BLOCK_VALUES).cast("int").alias("blocks"))
    dealt = classes.join(blocks, ["label", "size"]).withColumn("block", F.pmod("check", "blocks").cast("int"))
    tiles = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "label", "size", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "key", "check", "node", "copies", "vector")
    compared = checkpointed(tiles.groupBy("label", "size", "i", "j").applyInPandas(
        _compare(threshold), "key long, check long, node long, root long, links long"))
    groups = connected_components(compared.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (compared.groupBy("key", "check", "node").agg(F.sum("links").alias("links"))
             .join(groups, "node", "left")
             .select("key", "check", "links", F.coalesce("component", "node").alias("component"), F.lit(True).alias("usable")))
    own = F.coalesce("component", "vec_id")
    return marked.select("vec_id", "usable", "key", "check").join(found, ["key", "check", "usable"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), own.alias("component_id"),
        own.eqNullSafe(F.col("vec_id")).alias("kept"))


def run_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its group."""
    return near_vector_groups(read_table(spark, root, "embeddings"))
