"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from meteomart.llm import spelling

SCHEMA = "text string, word string, n int"


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(texts):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 5)
    n = {w: k for w, k in counts.items() if k >= 3}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return sorted(out)


def _texts():
    """Made-up words over few letters, so that bigrams repeat in a word and many words are near."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abnÀé", k=rng.choice((5, 5, 6, 7)))) for _ in range(250)]
    words += ["banana", "bananas", "banan", "anana", "École", "école", "aaaaa", "aaaaaa", "aaaaaaa", "abcd"]
    texts = [" ".join(rng.choices(words, weights=[1 + i % 40 for i in range(len(words))], k=60)) for _ in range(150)]
    return texts + ["Banana-BANANA, banana9banana", "", None, "z" * 3000, "  \n "] + texts[:20]


def test_equals_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_COUNTED_AT_ONCE", 50)
    texts = _texts()
    got = spelling.spelling_variants(spark.createDataFrame([(t, "x", 1) for t in texts], SCHEMA)).collect()
    expected = _expected(texts)
    assert len({r[2] for r in expected}) < len(expected) and any(r[1] and r[2] != r[1] for r in expected)
    assert sorted(map(tuple, got)) == expected


def test_pivots_are_the_cheapest_places_that_do_not_touch():
    rng = random.Random(1)
    for _ in range(200):
        places = [(p, rng.randrange(9)) for p in sorted(rng.sample(range(8), 4))]
        a, b = spelling.cheapest_pivots(places)
        ranks = dict(places)
        assert b - a >= 2
        assert ranks[a] + ranks[b] == min(ranks[x] + ranks[y] for x, y in combinations(ranks, 2) if y - x >= 2)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "_PIECE", 10)
    text = "some words, " * 20 + "x" * 35 + " end"
    parts = list(spelling.pieces(text, re.compile("[a-z]")))
    assert "".join(parts) == text and len(parts) > 5
    assert [w for p in parts for w in re.findall("[a-z]+", p)] == re.findall("[a-z]+", text)


def test_no_texts_and_settings_that_can_not_work(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert spelling.spelling_variants(empty).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(empty, min_length=3)
