"""Benchmark decontamination: find test items, exact or slightly edited, inside documents.

An item is compared with every window of a document that has its length. The
CGK embedding reads a word sequence by a random walk that now and then repeats
a word, which turns a small edit distance into a small Hamming distance;
hashes of a few sampled positions then meet with a known probability, and
enough of them reach the target recall. Every meeting is checked by the exact
edit distance. Windows that cannot lie within that distance are not embedded:
an edit changes at most three word triples, so a known number of triples of
some item of that length must still be there.

Short items would match ordinary prose if they could be edited, so they must be
there word for word; items of one or two words must be the whole text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.text import LETTER_GAPS, annotate, mix, split_words, windows
from meteomart.session import ensure_on_executors
from meteomart.tables import read_table

_WALKS = 4  # independent random walks of the embedding
_SAMPLED = 6  # positions in one hash
_CHUNK = 1 << 14
_GRAM = 3


def hash_count(edit_share: float, recall: float) -> int:
    """Hashes needed so that a window at the edit limit meets its item with the target recall.

    After an edit, both walks need a few steps to fall in step again: an edit
    costs between five and six of the three positions per word that the embedding has.
    """
    agree = (1 - min(0.9, 1.8 * edit_share)) ** _SAMPLED
    per_walk = math.ceil(math.log(1 - recall) / math.log(1 - agree) / _WALKS)
    return _WALKS * per_walk


@dataclass(frozen=True)
class Benchmark:
    """A block of items with the hashes of their embeddings."""

    ids: list
    items: list[np.ndarray]
    triples: np.ndarray  # sorted hashes of all word triples
    sizes: list[np.ndarray]  # per triple: the places in ``lengths`` of the items that have it
    lengths: np.ndarray
    keys: list[tuple[np.ndarray, np.ndarray]]  # per hash: sorted values, item of each
    edit_share: float
    min_words: int
    phrases: dict[bytes, list[int]]  # items of one or two words, by their hashes

    def edits(self, size: int) -> int:
        """Edits that an item of ``size`` words may have."""
        return int(self.edit_share * size) if size >= self.min_words else 0


def embed_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray,
                 hashes: int) -> np.ndarray:
    """Hashes (one row each) of the embeddings of windows of ``sizes`` words; past ``ends`` they hold blanks."""
    out = np.empty((hashes, len(starts)), np.uint64)
    if not len(starts):
        return out
    steps = 3 * int(sizes.max())
    per_walk = hashes // _WALKS
    padded = np.concatenate([words, np.zeros(1, np.uint64)])
    room = np.minimum(ends - starts, sizes)
    for walk in range(_WALKS):
        seeds = mix(np.arange(steps, dtype=np.uint64) + np.uint64(walk * 1_000_003 + 1)) | np.uint64(1)
        seen = np.empty((steps, len(starts)), np.uint64)
        at = np.zeros(len(starts), np.int64)
        for j in range(steps):
            symbol = padded[np.where(at < room, starts + at, len(words))]
            seen[j] = symbol
            at += ((symbol * seeds[j]) >> np.uint64(63)).astype(np.int64)
        rng = np.random.default_rng(walk)
        for k in range(per_walk):
            key = sizes.astype(np.uint64)
            for share in rng.random(_SAMPLED):
                key = mix(key ^ seen[(share * 3 * sizes).astype(np.int64), np.arange(len(starts))])
            out[walk * per_walk + k] = key
    return out


def load_benchmark(ids: list, texts: list[str], edit_share: float, recall: float, min_words: int) -> Benchmark:
    """Embed the items that have a word; those of fewer than ``min_words`` words may not be edited."""
    words = [split_words((t or "").encode(), lower=True, gaps=LETTER_GAPS).hashes for t in texts]
    known = [(i, w) for i, w in zip(ids, words, strict=True) if len(w)]
    items = [w for _, w in known]
    sizes = np.array([len(w) for w in items], np.int64)
    joined = np.concatenate(items) if items else np.zeros(0, np.uint64)
    hashes = embed_hashes(joined, np.cumsum(sizes) - sizes, np.cumsum(sizes), sizes, hash_count(edit_share, recall))
    order = np.argsort(hashes, axis=1)
    lengths = np.unique(sizes)
    owner = np.repeat(np.searchsorted(lengths, sizes), np.maximum(sizes - _GRAM + 1, 0))
    triples = [windows(w, _GRAM) for w in items]
    pairs = np.unique(np.stack([np.concatenate(triples), owner.astype(np.uint64)]), axis=1) if items else \
        np.zeros((2, 0), np.uint64)
    names, first = np.unique(pairs[0], return_index=True)
    phrases: dict[bytes, list[int]] = {}
    for i in np.flatnonzero(sizes < _GRAM).tolist():
        phrases.setdefault(items[i].tobytes(), []).append(i)
    return Benchmark([i for i, _ in known], items, names, np.split(pairs[1].astype(np.int64), first[1:]), lengths,
                     [(h[o], o) for h, o in zip(hashes, order, strict=True)], edit_share, min_words, phrases)


def best_alignment(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Least edit distance between an item and any part of a region, with the start and end of that part."""
    steps = np.arange(len(region) + 1)
    cost, start = np.zeros(len(region) + 1, np.int64), steps.copy()
    for i, word in enumerate(item, 1):
        change = cost[:-1] + (region != word)
        drop = cost + 1
        diagonal = change <= drop[1:]
        new = np.concatenate(([i], np.where(diagonal, change, drop[1:])))
        origin = np.concatenate(([0], np.where(diagonal, start[:-1], start[1:])))
        # An inserted region word costs one: the best of all earlier columns plus the distance.
        packed = np.minimum.accumulate((new - steps) * (len(region) + 1) + steps)
        source = packed % (len(region) + 1)
        cost = new[source] + steps - source
        start = origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


def possible_windows(words: np.ndarray, bench: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the windows that have enough word triples of items of their size."""
    grams = windows(words, _GRAM)
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(bench.triples) or not len(grams):
        return none
    at = np.minimum(np.searchsorted(bench.triples, grams), len(bench.triples) - 1)
    places = np.flatnonzero(bench.triples[at] == grams)
    if not len(places):
        return none
    owners = [bench.sizes[t] for t in at[places]]
    places = np.repeat(places, [len(o) for o in owners])
    owners = np.concatenate(owners)
    edits = np.array([bench.edits(n) for n in bench.lengths.tolist()])
    needed = np.maximum(1, bench.lengths - _GRAM + 1 - _GRAM * edits)
    starts, sizes = [], []
    for k in np.flatnonzero(np.bincount(owners, minlength=len(needed)) >= needed):
        size, reach = bench.lengths[k], bench.lengths[k] + edits[k] - _GRAM + 1
        own = places[owners == k]
        low, high = own[:len(own) - needed[k] + 1], own[needed[k] - 1:]
        near = high - low < reach
        spans = [np.arange(max(0, z - reach + 1), a + 1) for a, z in zip(low[near], high[near], strict=True)]
        if spans:
            starts.append(np.unique(np.concatenate(spans)))
            sizes.append(np.full(len(starts[-1]), size))
    return (np.concatenate(starts), np.concatenate(sizes)) if starts else none


def find_items(texts: list[np.ndarray], bench: Benchmark) -> list[list[tuple[int, int, int, int]]]:
    """Items within the edit limit, per text of word hashes: (item, edits, first word, word after the last)."""
    found: list[list[tuple[int, int, int, int]]] = [
        [(i, 0, 0, len(words)) for i in bench.phrases.get(words.tobytes(), ())] if 0 < len(words) < _GRAM else []
        for words in texts]
    windows_of = [possible_windows(words, bench) for words in texts]
    busy = [t for t, (starts, _) in enumerate(windows_of) if len(starts)]
    if not busy:
        return found
    words = np.concatenate([texts[t] for t in busy])
    ends = np.cumsum([len(texts[t]) for t in busy])
    text = np.repeat(np.arange(len(busy)), [len(windows_of[t][0]) for t in busy])
    begin = ends - [len(texts[t]) for t in busy]
    starts = np.concatenate([windows_of[t][0] for t in busy]) + begin[text]
    sizes = np.concatenate([windows_of[t][1] for t in busy])
    meetings = []
    for a in range(0, len(starts), _CHUNK):
        part = slice(a, a + _CHUNK)
        hashes = embed_hashes(words, starts[part], ends[text[part]], sizes[part], len(bench.keys))
        for key, (values, item) in zip(hashes, bench.keys, strict=True):
            low, high = np.searchsorted(values, key), np.searchsorted(values, key, side="right")
            window = np.repeat(np.arange(len(key)), high - low)
            rank = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            meetings.append(np.stack([text[part][window], item[low[window] + rank], starts[part][window]]))
    places: list[list[int]] = []
    for t, item, start in np.unique(np.concatenate(meetings, axis=1), axis=1).T.tolist():
        size = len(bench.items[item])
        if places and places[-1][:2] == [t, item] and start <= places[-1][3]:
            places[-1][3] = start + size
        else:
            places.append([t, item, start, start + size])
    for t, item, low, high in places:
        slack = bench.edits(len(bench.items[item]))
        low, high = max(int(begin[t]), low - slack), min(int(ends[t]), high + slack)
        edits, start, end = best_alignment(bench.items[item], words[low:high])
        if edits <= slack and end > start:
            found[busy[t]].append((item, edits, low + start - int(begin[t]), low + end - int(begin[t])))
    return found


def item_blocks(benchmark: DataFrame, edit_share: float, recall: float, min_words: int,
                block: int = 20_000) -> Iterator[Benchmark]:
    """The items in blocks of bounded size, each of which is sent to all tasks in its turn."""
    ids, texts = [], []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        if len(ids) == block:
            yield load_benchmark(ids, texts, edit_share, recall, min_words)
            ids, texts = [], []
    yield load_benchmark(ids, texts, edit_share, recall, min_words)


def find_leaks(docs: DataFrame, bench: Benchmark, text: str = "text") -> DataFrame:
    """Columns ``row`` (the input row) and ``found.leaks``: item, edits, start and length in characters.

    Null and empty texts hold no item. Equal documents each get their leaks, and equal items are each found.
    """
    ensure_on_executors(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(bench)

    def search(texts: list[bytes]) -> dict[str, list]:
        items, out = shared.value, []
        split = [split_words(data, lower=True, gaps=LETTER_GAPS) for data in texts]
        found = find_items([words.hashes for words in split], items)
        for data, words, leaks in zip(texts, split, found, strict=True):
            out.append([{"item_id": items.ids[i], "edits": edits,
                         "start": len(data[:words.starts[a]].decode()),
                         "length": len(data[words.starts[a]:words.ends[z - 1]].decode())}
                        for i, edits, a, z in leaks])
        return {"leaks": out}

    return annotate(docs, text, "leaks array<struct<item_id:long,edits:long,start:long,length:long>>", search)


def run_decontamination(spark: SparkSession, root: str, edit_share: float = 0.2, recall: float = 0.99,
                        min_words: int = 8) -> DataFrame:
    """One row per benchmark item found in a document: ids, edits in words, and the place in characters."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = [find_leaks(docs, bench).select("row.doc_id", F.explode("found.leaks").alias("leak"))
             .select("doc_id", "leak.*")
             for bench in item_blocks(read_table(spark, root, "benchmark"), edit_share, recall, min_words)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str, edit_share: float = 0.2,
                      recall: float = 0.99, min_words: int = 8) -> DataFrame:
    """The documents that contain no item of the benchmark under ``root``; those without text stay."""
    for bench in item_blocks(read_table(spark, root, "benchmark"), edit_share, recall, min_words):
        docs = find_leaks(docs, bench).where(F.size("found.leaks") == 0).select("row.*")
    return docs
