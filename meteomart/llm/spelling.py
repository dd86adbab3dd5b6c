"""Spelling variants: words one edit apart, found by pivotal bigrams and joined to their commonest form.

All bigrams of the vocabulary are ranked by how many places they have, rare ones
first. The three rarest places of a word are its prefix. Two places in it that
don't touch are its pivots; a small dynamic programme picks the cheapest two. One
edit can damage only one of them. So of two words that are near, the one whose
prefix ends earlier in the ranking has a pivot that is also in the other's prefix,
at the same place or one further, as their lengths tell. Words meet on such bigrams
only, and the edit is then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.session import checkpointed, ensure_on_executors

#: A word is a longest run of these letters: the Latin ones up to U+00FF, and the two signs among them.
LETTERS = "A-Za-zÀ-ÿ"
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
_COUNTED_AT_ONCE = 200_000
_PIECE = 1 << 20
_PREFIX = 3  # with bigrams and one edit: any three places hold two that don't touch


def pieces(text: str, letter: re.Pattern) -> Iterator[str]:
    """A long text cut between words, so that lists of its words stay small."""
    at = 0
    while len(text) - at > _PIECE:
        end = at + _PIECE
        while end < len(text) and letter.match(text, end):
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, with A to Z in lower case. Null texts have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, letter = re.compile(f"[{LETTERS}]{{{min_length},}}"), re.compile(f"[{LETTERS}]")
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                for piece in pieces((value.as_py() or "").translate(_LOWER), letter):
                    seen.update(word.findall(piece))
                if len(seen) > _COUNTED_AT_ONCE:
                    yield counted()
                    seen.clear()
        yield counted()

    texts = docs.select(F.col(f"`{text}`").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def cheapest_pivots(places: list[tuple[int, int]]) -> tuple[int, int]:
    """The two places that don't touch with the smallest sum of ranks, from (place, rank) pairs in order of place."""
    best_single: dict[int, tuple[int, int]] = {}  # up to this place: the cheapest one so far
    best_pair, cheapest = None, None
    for place, rank in places:
        apart = [p for p in best_single if p <= place - 2]
        if apart:
            before = best_single[max(apart)]
            if best_pair is None or before[0] + rank < best_pair[0]:
                best_pair = (before[0] + rank, before[1], place)
        cheapest = min(cheapest, (rank, place)) if cheapest else (rank, place)
        best_single[place] = cheapest
    return best_pair[1], best_pair[2]


def _signatures(ranks: dict[str, int]):
    """For each word its prefix, with the pivots marked, and the rank where the prefix ends."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"], strict=True):
                places = [(at, ranks[word[at:at + 2]]) for at in range(len(word) - 1)]
                end = sorted(rank for _, rank in places)[_PREFIX - 1]
                prefix = [p for p in places if p[1] <= end]  # all places of the last bigram belong to it
                pivots = cheapest_pivots(prefix)
                rows += [(word, n, len(word), end, place, rank, place in pivots) for place, rank in prefix]
            yield pd.DataFrame(rows, columns=["word", "n", "length", "end", "place", "gram", "pivot"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """Every two of ``words`` (``word``, ``n``) that are one edit apart, both ways round: ``word``, ``other``, ``other_n``.

    An edit inserts, deletes or replaces one code point. Words need four letters or more.
    """
    spark = words.sparkSession
    ensure_on_executors(spark)
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1),
                                               lambda at: F.substring("word", at, F.lit(2)))).alias("gram"))
    # At most 90 lower-case letters, so at most 8,100 bigrams, whatever the number of words.
    common = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    ranks = {r.gram: rank for rank, r in enumerate(common)}
    signed = checkpointed(words.select("word", "n").mapInPandas(
        _signatures(ranks), "word string, n long, length int, end int, place int, gram int, pivot boolean"))

    # Where a pivot lies in the other word: an edit before it moves it by the difference in length.
    shifts = F.array(*[F.struct(F.lit(longer).alias("longer"), F.lit(moved).alias("moved"))
                       for longer, moved in ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))])
    pivots = signed.where("pivot").select("word", "n", "length", "end", "place", "gram", F.explode(shifts).alias("shift")).select(
        "gram", (F.col("length") + F.col("shift.longer")).alias("length"),
        (F.col("place") + F.col("shift.moved")).alias("place"), F.col("word").alias("a"), F.col("n").alias("a_n"),
        F.col("end").alias("a_end"))
    prefixes = signed.select("gram", "length", "place", F.col("word").alias("b"), F.col("n").alias("b_n"),
                             F.col("end").alias("b_end"))
    met = (F.col("a_end") <= F.col("b_end")) & (F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    pairs = pivots.join(prefixes, ["gram", "length", "place"]).where(met)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n")))).alias("pair"))
    return both.select("pair.*").distinct()


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3,
                      times: int = 2) -> DataFrame:
    """One row per word of all texts: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words have at least ``min_length`` letters and ``min_count`` occurrences. The
    form of a word is its commonest near word (of equals the first in code-point
    order), if that occurs at least ``times`` as often; ``root`` is where its forms
    lead in the end, or the word itself. Null and empty texts have no words, and
    repeated rows count each time.
    """
    if min_length < 4 or times < 2:
        raise ValueError("words need four letters or more, and a form must be at least twice as common")
    words = checkpointed(word_counts(docs, text, min_length).where(F.col("n") >= min_count))
    # The order of the pair puts the commonest word first, then the smallest one.
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    found = checkpointed(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.other")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")))

    # Each step doubles the way covered; counts double along it, so it has at most some dozens of words.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = checkpointed(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
