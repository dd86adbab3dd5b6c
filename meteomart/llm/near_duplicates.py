"""Near-duplicate texts: a Jaccard join on word n-grams with MinHash banding.

Texts with the same n-gram set form a class and take part once, with their
number. Band hashes bring together classes that may be similar; every pair of
them is then compared on its full n-gram sets. Large families of copies are
compared in tiles of bounded size spread over many tasks, and a tile returns
counts and a few joining links, never its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.components import connected_components
from meteomart.llm.text import annotate, mix, split_words, windows
from meteomart.session import checkpointed, ensure_on_executors, scratch_path
from meteomart.tables import read_table

_TILE = 256


def band_plan(similarity: float, recall: float, max_rows: int = 8) -> tuple[int, int]:
    """Bands and rows per band that find a pair of this similarity with the target recall.

    Takes the most selective rows for which at most 24 bands reach the recall.
    """
    for rows in range(max_rows, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands <= 24 or rows == 1:
            return bands, rows


def shingles(text: bytes, size: int) -> np.ndarray:
    """The distinct n-grams of a text as sorted hashes; a shorter text has one, made of all its words."""
    words = split_words(text).hashes
    return np.unique(windows(words, min(size, len(words)))) if len(words) else np.zeros(0, np.uint64)


def _band_hashes(grams: np.ndarray, bands: int, rows: int) -> list[int]:
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
    least = np.array([((grams ^ seed) * np.uint64(0x9FB21C651E98DF25) ^ (grams >> np.uint64(29))).min()
                      for seed in seeds], np.uint64).reshape(bands, rows)
    out = mix(np.arange(bands, dtype=np.uint64) + np.uint64(977))
    for k in range(rows):
        out = mix(out ^ least[:, k])
    return out.view(np.int64).tolist()


def similar_in_tile(sets: list[np.ndarray], left: int, similarity: float) -> np.ndarray:
    """Which of the first ``left`` sets are similar to which of all sets (a set is not similar to itself)."""
    sizes = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.cumsum(shared) - 1
    keep = shared[at]
    owner, column = owner[keep], column[at[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((left, len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        a, z = np.searchsorted(column, [first, first + 4096])
        block = np.zeros((len(sets), 4096), np.float32)
        block[owner[a:z], column[a:z] - first] = 1
        common += block[:left] @ block.T
    alike = common >= similarity * (sizes[:left, None] + sizes[None] - common) - 1e-3
    alike[np.arange(left), np.arange(left)] = False
    return alike


def _compare(similarity: float, size: int):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("side", kind="stable")
        sets = [shingles(t.encode(), size) for t in tile["text"]]
        within = tile["i"].iloc[0] == tile["j"].iloc[0]
        n, left = len(sets), len(sets) if within else int((tile["side"] == 0).sum())
        alike = np.zeros((n, n), bool)
        if left:
            alike[:left] = similar_in_tile(sets, left, similarity)
            if not within:  # pairs inside one block belong to that block's own tile
                alike[:left, :left] = False
                alike |= alike.T
        weight = tile["copies"].to_numpy()
        root, last = np.arange(n), None
        while last is None or (root != last).any():
            last, root = root, np.minimum(root, np.where(alike, root[None], n).min(axis=1))
        names = tile["class"].to_numpy()
        return pd.DataFrame({"class": names, "links": (alike * weight[None]).sum(axis=1), "root": names[root]})
    return compare


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8,
                          size: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``group_id``, ``links`` and ``first``.

    ``links`` counts the other documents whose word n-grams have a Jaccard
    similarity of at least ``similarity`` with this one's. ``group_id`` is the
    smallest id of all documents joined by links. ``first`` marks the rows with
    the group's smallest (id, text hash), so one text of each group has it.
    Texts without a word are similar to nothing. A null id sorts last, and
    repeated rows are copies of each other.
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    bands, rows = band_plan(similarity, recall)

    def sketch(texts: list[bytes]) -> dict[str, list]:
        sets = [shingles(t, size) for t in texts]
        return {"class": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [_band_hashes(s, bands, rows) if len(s) else None for s in sets]}

    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"),
                         F.xxhash64(F.col(f"`{text}`").cast("string")).alias("text_hash"))
    path = scratch_path(spark, "sketches")
    annotate(source, "text", "class binary, bands array<long>", sketch).select(
        "row.doc_id", "row.text_hash", "found.*").write.parquet(path)
    sketches = spark.read.parquet(path)

    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash"))
    classes = checkpointed(sketches.where("class is not null").groupBy("class")
                           .agg(first.alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")))
    banded = classes.select("class", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("class").alias("hub"), F.count("*").alias("n")).where("n > 1")
    blocks = connected_components(banded.join(hubs, "band").select(F.col("class").alias("a"), F.col("hub").alias("b")))

    width = blocks.groupBy("component").agg(F.ceil(F.count("*") / _TILE).cast("int").alias("width"))
    members = (blocks.join(width, "component").join(classes.withColumnRenamed("class", "node"), "node")
               .select(F.col("node").alias("class"), "component", "width", "copies",
                       F.col("first.doc_id").alias("doc_id"), F.col("first.text_hash").alias("text_hash"),
                       F.pmod(F.xxhash64("node"), "width").cast("int").alias("block")))
    path = scratch_path(spark, "candidates")
    members.write.parquet(path)
    members = spark.read.parquet(path)
    # Candidates grow with the corpus, so both sides are dealt out by the text's hash at any size.
    texts = (source.alias("s").join(members.alias("m").hint("merge"), F.col("s.text_hash").eqNullSafe(F.col("m.text_hash"))
                                    & F.col("s.doc_id").eqNullSafe(F.col("m.doc_id")))
             .select("m.class", "m.component", "m.width", "m.copies", "m.block", "s.text")
             .dropDuplicates(["class"]))  # the same row may be there twice
    tiles = texts.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("other")).select(
        "class", "component", "copies", "text", F.least("block", "other").alias("i"),
        F.greatest("block", "other").alias("j"), (F.col("block") > F.col("other")).cast("int").alias("side"))
    compared = checkpointed(tiles.groupBy("component", "i", "j").applyInPandas(
        _compare(similarity, size), "class binary, links long, root binary"))
    linked = compared.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(compared.select(F.col("class").alias("a"), F.col("root").alias("b")))

    known = (classes.select("class", "first", "copies").join(linked, "class", "left")
             .join(groups.withColumnRenamed("node", "class"), "class", "left")
             .select("class", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "class").alias("component")))
    heads = known.groupBy("component").agg(F.min("first").alias("head"))
    path = scratch_path(spark, "groups")
    known.join(heads, "component").select("class", "links", "head").write.parquet(path)
    found = spark.read.parquet(path)
    is_first = (F.col("head.doc_id").eqNullSafe(F.col("doc_id"))
                & F.col("head.text_hash").eqNullSafe(F.col("text_hash")))
    return (sketches.drop("bands").join(found, "class", "left")
            .select("doc_id", "text_hash",
                    F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("group_id"),
                    F.coalesce("links", F.lit(0)).alias("links"),
                    (F.col("head").isNull() | is_first).alias("first")))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to and its number of links."""
    return near_duplicate_groups(read_table(spark, root, "documents")).select("doc_id", "group_id", "links")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates; of equal rows one stays. ``root`` is not read."""
    path = scratch_path(spark, "rows")
    near_duplicate_groups(docs).groupBy("doc_id", "text_hash").agg(
        F.max("first").alias("first"), F.max("links").alias("links"),
        F.count("*").alias("rows")).where("not first or rows > 1 and links > 0").write.parquet(path)
    judged = spark.read.parquet(path)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    same = (F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & rows.text_hash.eqNullSafe(judged.text_hash))
    unique = rows.join(judged, same, "left_anti").select("row.*")
    repeated = rows.join(judged.where("first"), same, "left_semi").select("row.*").dropDuplicates(["doc_id", "text"])
    return unique.unionByName(repeated)
