"""Document quality: fixed base limits and a learned decision list over text statistics.

The list is learned by sequential covering: a rule grows by the threshold that
best separates low-quality documents from the rest, is pruned on documents it
has not seen, and takes the documents it covers out of the way of the next
rule. The result is an ordered list of readable conditions that Spark
evaluates as one CASE expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.text import annotate, beside, split_words, windows
from meteomart.session import ensure_on_executors, scratch_path
from meteomart.tables import read_table

_WINDOW = 8
_SYMBOL, _UPPER, _DIGIT, _PUNCTUATION, _SPACE, _TAIL = 1, 2, 3, 4, 5, 6
_KIND = np.zeros(256, np.uint8)
for _kind, _characters in ((_PUNCTUATION, "!\"'()+,-./:;=?@[\\]^_`{}~"), (_SYMBOL, "#*$%&|<>"),
                           (_UPPER, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (_DIGIT, "0123456789"), (_SPACE, " \t\n\x0b\f\r")):
    _KIND[[ord(c) for c in _characters]] = _kind
_KIND[0x80:0xC0] = _TAIL  # bytes within a character

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper",
          "n_digits", "n_punctuation", "n_lines")


def text_counts(data: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one UTF-8 text."""
    words = split_words(data).hashes
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=7)
    lines = [line for line in data.split(b"\n") if line.strip()]
    _, at, times = np.unique(windows(words, _WINDOW), return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[at] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + _WINDOW, -1)
    return (len(words), int(kinds.sum() - kinds[_SPACE] - kinds[_TAIL]), int(kinds[_SYMBOL]),
            len(lines) - len(set(lines)), int((np.cumsum(covered) > 0).sum()),
            int(kinds[_UPPER]), int(kinds[_DIGIT]), int(kinds[_PUNCTUATION]), len(lines))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the input row) and ``found`` with the counts of its text; null counts as empty.

    A repeated word is one inside an eight-word window that the text has twice or more.
    """
    ensure_on_executors(docs.sparkSession)

    def count(texts: list[bytes]) -> dict[str, list]:
        rows = [text_counts(t) for t in texts]
        return {name: [r[i] for r in rows] for i, name in enumerate(COUNTS)}

    return annotate(docs, text, ", ".join(f"{name} long" for name in COUNTS), count)


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def features() -> dict[str, Column]:
    """What rules may test: sizes and shares that do not depend on a text's length."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / chars,
        "upper_share": F.col("n_upper") / chars,
        "digit_share": F.col("n_digits") / chars,
        "punctuation_share": F.col("n_punctuation") / chars,
        "repeat_share": F.col("n_repeat_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "words_per_line": F.col("n_words") / F.greatest("n_lines", F.lit(1)),
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of (feature, above, threshold); a document that meets all of them is rejected."""

    tests: tuple[tuple[str, bool, float], ...]

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        hit = np.ones(len(next(iter(table.values()))), bool)
        for name, above, limit in self.tests:
            hit &= table[name] > limit if above else table[name] <= limit
        return hit

    def condition(self) -> Column:
        columns = features()
        out = F.lit(True)
        for name, above, limit in self.tests:
            out = out & (columns[name] > limit if above else columns[name] <= limit)
        return out

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>' if above else '<='} {limit:.4g}" for name, above, limit in self.tests)


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, max_tests: int) -> Rule:
    tests, inside = [], np.ones(len(bad), bool)
    while len(tests) < max_tests and (~bad[inside]).any():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best = (1e-9, None)
        for name, values in table.items():
            own = values[inside]
            order = np.argsort(own, kind="stable")
            hits, misses = np.cumsum(bad[inside][order]), np.cumsum(~bad[inside][order])
            cuts = np.flatnonzero(np.diff(own[order]) > 0)
            for above in (False, True):
                tp, fp = (p - hits[cuts], n - misses[cuts]) if above else (hits[cuts], misses[cuts])
                gain = tp * (np.log2(np.maximum(tp, 1e-9) / np.maximum(tp + fp, 1)) - np.log2(p / (p + n)))
                if len(gain) and gain.max() > best[0]:
                    k = cuts[gain.argmax()]
                    best = (gain.max(), (name, above, float((own[order][k] + own[order][k + 1]) / 2)))
        if best[1] is None:
            break
        tests.append(best[1])
        inside &= Rule((best[1],)).covers(table)
    return Rule(tuple(tests))


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, max_tests: int = 4,
                precision: float = 0.9, seed: int = 0) -> list[Rule]:
    """Sequential covering: grow on two thirds of the rows, prune on the rest, keep rules that stay precise there."""
    rules: list[Rule] = []
    fold = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), bool)
    while len(rules) < max_rules and (bad & left & fold).any():
        grown = _grow({k: v[left & fold] for k, v in table.items()}, bad[left & fold], max_tests)
        scored = []
        for length in range(1, len(grown.tests) + 1):
            rule = Rule(grown.tests[:length])
            hit = rule.covers(table) & left & ~fold
            p, n = int((hit & bad).sum()), int((hit & ~bad).sum())
            scored.append(((p - n) / max(1, p + n), p, -length, rule))
        worth, p, _, rule = max(scored, key=lambda s: s[:3], default=(0, 0, 0, None))
        if rule is None or p < 3 or worth < 2 * precision - 1:
            break
        rules.append(rule)
        left &= ~rule.covers(table)
    return rules


def train_rules(statistics: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> list[Rule]:
    """Learn from at most ``max_rows`` labelled documents (taken by a hash of their id) that pass the base limits.

    Documents whose labels are missing or disagree teach nothing. Without
    low-quality examples there is no rule.
    """
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("high")).where("quality = high"))
    rows = (statistics.where(~base_failed()).join(known.select("doc_id", "quality"), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS).limit(max_rows)
            .select("quality", *[c.alias(name) for name, c in features().items()]).toArrow())
    table = {name: rows[name].to_numpy() for name in features()}
    return learn_rules(table, rows["quality"].to_numpy() == 0)


def verdict(rules: list[Rule]) -> Column:
    """The rules as one ordered conditional expression: the name of the first that rejects, else null."""
    out = F.when(base_failed(), F.lit("base limits"))
    for rule in rules:
        out = out.when(rule.condition(), F.lit(str(rule)))
    return out


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict for every document, with the rule that rejected it."""
    path = scratch_path(spark, "text-statistics")
    beside(text_statistics(read_table(spark, root, "documents").select("doc_id", "text"))).drop("text") \
        .write.parquet(path)
    statistics = spark.read.parquet(path)
    rules = train_rules(statistics, read_table(spark, root, "labels"))
    return statistics.select("doc_id", *COUNTS[:5], base_failed().alias("base_failed"),
                             verdict(rules).isNull().alias("kept"), verdict(rules).alias("rejected_by"))
