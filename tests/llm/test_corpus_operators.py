"""Corpus operators on small tables made up for these tests, against brute force, round trips and planted cases."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteomart.llm import (
    decontamination, html, language_model, lines, near_duplicates, packing, quality, secrets, toxicity, training_order,
)
from meteomart.llm.components import connected_components
from meteomart.llm.text import split_words
from meteomart.llm.tokens import tokenizer

DOCS = "doc_id long, text string, source string, row string, found string, score double"
SYLLABLES = "ka lo mi ne ru ta vo ze shi pra dun fel gor".split()


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def table(spark, rows, schema=DOCS):
    """Documents with odd rows besides: nulls, empty and blank texts, a repeated row, clashing column names."""
    width = schema.count(",") + 1
    full = [(*r, *[None] * (width - len(r))) for r in rows]
    return spark.createDataFrame(full, schema)


def odd_rows():
    return [(900, None, "a"), (901, "", None), (902, " \n\t ", "a"), (None, "short text", "a"),
            (903, "same row", "b"), (903, "same row", "b"), (904, "é" * 5000 + " 漢字", "b")]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    return table(spark, [(i, " ".join(prose(rng, rng.randint(30, 120))), f"s{i % 3}") for i in range(60)] + odd_rows())


def test_word_hashes_match_python_split():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice("ab é\t\n\x0b\x0c\r\x1c 漢") for _ in range(rng.randint(0, 60)))
        words, found = text.encode().split(), split_words(text.encode())
        assert [text.encode()[a:z] for a, z in zip(found.starts, found.ends)] == words
        assert len(set(found.hashes.tolist())) == len(set(words))


def test_long_texts_are_hashed_in_segments():
    data = ("word another " * 200_000).encode()
    found = split_words(data)
    assert len(found) == 400_000 and len(set(found.hashes.tolist())) == 2


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(30, 31), (32, 31), (40, 40)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, 30: 30, 31: 30, 32: 30, 40: 40}


# Quality rules

def test_text_counts_match_brute_force():
    rng = random.Random(2)
    for _ in range(150):
        words = [rng.choice(["x", "y", "#z|", "é%"]) for _ in range(rng.randint(0, 60))]
        text = "".join(w + rng.choice([" ", "\n", "\n\n"]) for w in words)
        repeated, grams = set(), [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        for i, gram in enumerate(grams):
            if grams.count(gram) > 1:
                repeated.update(range(i, i + 8))
        full = [line for line in text.split("\n") if line.strip()]
        counts = dict(zip(quality.COUNTS, quality.text_counts(text.encode())))
        assert counts["n_words"] == len(words)
        assert counts["word_chars"] == sum(map(len, words))
        assert counts["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert counts["n_dup_lines"] == len(full) - len(set(full))
        assert counts["n_repeat_words"] == len(repeated)


def test_learned_rules_separate_held_out_rows():
    rng = np.random.default_rng(3)
    data = {"a": rng.random(3000), "b": rng.random(3000), "c": rng.random(3000)}
    bad = (data["a"] > 0.8) & (data["b"] <= 0.5) | (data["c"] > 0.95)
    rules = quality.learn_rules({k: v[:2000] for k, v in data.items()}, bad[:2000])
    hit = np.any([r.covers({k: v[2000:] for k, v in data.items()}) for r in rules], axis=0)
    assert (hit == bad[2000:]).mean() > 0.97
    assert quality.learn_rules({"a": data["a"]}, np.zeros(3000, bool)) == []


def test_statistics_keep_odd_rows(corpus):
    found = quality.text_statistics(corpus).select("found.n_words", "row.doc_id").collect()
    assert len(found) == corpus.count()
    assert {r.doc_id: r.n_words for r in found}[900] == 0


# Page text

def test_main_text_leaves_furniture_out():
    body = "<h1>Title &amp; more</h1><p>First  <b>para</b>graph is long enough to be seen as text.</p>"
    page = (f"<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href='/'>Home</a>"
            f"</li></ul></nav><div class='ad'>Buy now</div><article>{body}<aside>Related</aside><p>Last<br>words</p>"
            "<div class='comments'><p>I liked reading this very much, thanks to all who wrote it here!</p></div>"
            "</article><footer>&copy; us</footer>")
    assert html.main_text(page) == "Title & more First paragraph is long enough to be seen as text. Last words"
    for odd in ("", "<p", "<p class='x", "<!-- open", "<script>", "<nav><a>x</a></nav>"):
        assert html.main_text(odd) == ""
    assert html.main_text("a < b and <b>c") == "a < b and c"


def test_pages_without_markup_of_their_parts():
    menu = "".join(f"<div><a href='/{i}'>Menu {i}</a></div>" for i in range(8))
    page = f"<body>{menu}<div>{'Long sentence of the story. ' * 6}</div><div>End.</div>{menu}</body>"
    assert html.main_text(page) == " ".join(["Long sentence of the story."] * 6) + " End."


def test_only_furniture_leaves_an_article():
    story = "<p>" + "Long sentence of the story. " * 6 + "</p>"
    told = " ".join(["Long sentence of the story."] * 6)
    assert html.main_text(f"<article>{story}<p class='advert'>Buy this<br>today<p>End.</article>") == told + " End."
    assert html.main_text(f"<div>{story}<ul><li class='ad'><p>Buy</p><li>One<li>Two</ul></div>") == told + " One Two"
    assert html.main_text(f"<article><h1><a href='/'>Linked title</a></h1>{story}</article>") == "Linked title " + told
    aside = "<aside>" + "<p>Elsewhere</p>" * 5 + "</aside>"
    assert html.main_text(f"<article>{story}{aside}<p>End.</p></article>") == told + " End."
    link = "<h2><a href='/'>Linked heading</a></h2>"
    assert html.main_text(f"<div>{story}{link}{story}</div>") == f"{told} Linked heading {told}"


def test_null_pages_have_empty_text(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>x</p>"), (2, "<p>x</p>")], "page_id long, html string")
    assert sorted(r.text for r in html.extract_text(pages).select("found.text").collect()) == ["", "x", "x"]


# Tokens, training order and packing

@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_cached_words_give_the_tokenizers_ids(vocabulary):
    from tokenizers import Tokenizer

    plain, rng = Tokenizer.from_file(vocabulary), random.Random(4)
    alphabet = "aAbeé́İΣσßﬁ'sl \n\t\x1c .,!0129½Å日🙂"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    got = tokenizer(vocabulary).encode([t.encode() for t in texts])
    assert [g.tolist() for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_tokenizer_forgets_rare_words_between_tasks(vocabulary):
    encoder = tokenizer(vocabulary)
    texts = [f"sale word{i} w{i}.".encode() for i in range(30_000)]
    before = encoder.encode(texts)
    encoder.forget_rare_words()
    assert len(encoder._ids) <= 20_000
    assert all(np.array_equal(a, b) for a, b in zip(before, encoder.encode(texts), strict=True))


def test_permutation_is_a_keyed_bijection():
    for n in (1, 2, 3, 17, 1000, 5000):
        assert sorted(training_order.permuted(np.arange(n), n, 7)) == list(range(n))
    assert (training_order.permuted(np.arange(1000), 1000, 7) != training_order.permuted(np.arange(1000), 1000, 8)).any()


def test_shards_round_trip_and_resume(spark, corpus, vocabulary, tmp_path):
    stored = str(tmp_path / "sequences")
    training_order.token_sequences(corpus, vocabulary, 64).write.parquet(stored)
    ordered = training_order.in_training_order(spark.read.parquet(stored), 10, 3)
    training_order.write_shards(ordered, str(tmp_path / "shards"))
    rows = training_order.read_from(spark, str(tmp_path / "shards"), 0, 10, 64).collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    assert all(len(r.tokens) == 128 and r.record == r.slot % 10 for r in rows)
    rest = training_order.read_from(spark, str(tmp_path / "shards"), 13, 10, 64).collect()
    assert rest == rows[13:]
    assert rows == ordered.sort("slot").collect()
    for shard, group in itertools.groupby(rows, key=lambda r: r.shard):
        file, = (tmp_path / "shards" / f"shard={shard}").glob("part-*")
        data = file.read_bytes()
        assert all(data[r.record * 129:r.record * 129 + 128] == r.tokens for r in group)
    by_part = sorted(spark.read.parquet(stored).collect(), key=lambda r: (r.part, r.place))
    parts = [b"".join(r.tokens for r in group) for _, group in itertools.groupby(by_part, key=lambda r: r.part)]
    stream = np.concatenate([np.frombuffer(p, "<u2") for p in parts])
    texts = [(r.text or "").encode() for r in corpus.collect()]
    assert np.count_nonzero(stream) == sum(np.count_nonzero(ids) for ids in tokenizer(vocabulary).encode(texts))


def test_training_order_gives_what_its_shards_hold(spark, corpus, tmp_path):
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    found = training_order.run_training_order(spark, str(tmp_path), length=64, per_shard=10)
    files = found.inputFiles()
    rows = sorted(found.collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(len(rows))) and len(files) == rows[-1].shard + 1 > 1
    assert {i for r in rows for i in r.doc_ids} == {r.doc_id for r in corpus.collect()}


def test_no_documents_give_no_shards(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = training_order.run_training_order(spark, str(tmp_path))
    assert got.columns == ["slot", "shard", "record", "doc_ids", "tokens"] and got.collect() == []


def test_packing_is_tight_and_loses_nothing(corpus, vocabulary):
    length = 256
    rows = packing.pack(packing.token_pieces(corpus, vocabulary, length), length).collect()
    texts = [(r.text or "").encode() for r in corpus.collect()]
    want = sorted(zlib.crc32(np.append(ids, 0).astype("<u4")[a:a + length].tobytes())
                  for ids in tokenizer(vocabulary).encode(texts) for a in range(0, len(ids) + 1, length))
    assert sorted(r.ids_crc32 for r in rows) == want
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= length
    # Best-fit decreasing needs at most 11/9 of the fewest possible sequences, and one more.
    assert len({r.sequence_id for r in rows}) <= 11 / 9 * (sum(r.length for r in rows) / length) + 1


def test_runs_equal_best_fit_decreasing_one_by_one():
    rng = random.Random(6)
    for _ in range(40):
        sizes = sorted((rng.randint(1, 60) for _ in range(rng.randint(1, 200))), reverse=True)
        gaps: list[int] = []
        for size in sizes:
            fits = [g for g in gaps if g >= size]
            if fits:
                gaps.remove(min(fits))
            gaps.append((min(fits) if fits else 60) - size)
        runs = packing.match_runs({s: sizes.count(s) for s in set(sizes)}, 60)
        filled: dict[int, int] = {}
        for size, _, number, first, fill, _ in runs:
            for k in range(number):
                filled[first + k // fill] = filled.get(first + k // fill, 0) + size
        assert sorted(60 - f for f in filled.values()) == sorted(gaps)


def test_empty_table_packs_to_nothing(corpus, vocabulary):
    assert packing.pack(packing.token_pieces(corpus.limit(0), vocabulary)).count() == 0


# Language model

def test_discounts_stay_good_turing_on_uneven_counts():
    zipf = np.array([0, 60000, 20000, 10000, 6000, 4000, 2857, 9000, 900000])
    uneven = zipf.copy()
    uneven[5] *= 2  # as if many texts were there five times
    even, found = language_model.discounts(zipf), language_model.discounts(uneven)
    assert np.abs(found - even).max() < 0.1
    for counts in (zipf, uneven, [0] * 9, [0, 5, *[0] * 7], [0, 1, 2, 3, 4, 5, 6, 7, 90], [0, 0, 3, 0, 0, 1, 0, 0, 11]):
        factors = language_model.discounts(np.array(counts))[1:6]
        assert (factors > 0).all() and (factors < 1).all() and (np.diff(factors) > 0).all()


def test_scores_match_a_direct_model(spark):
    rng = random.Random(9)
    docs = [(i, i % 4 == 0, " ".join(rng.choices("a b c d e f g h".split(), weights=range(1, 9), k=12))) for i in range(40)]
    got = {r.doc_id: r for r in language_model.score_documents(
        spark.createDataFrame(docs, "doc_id long, held_out boolean, text string").repartition(3)).collect()}
    uni, pair = {}, {}
    for _, held, text in docs:
        if not held:
            tokens = [*text.split(), "</>"]
            for a, b in zip(["<>", *tokens], tokens):
                uni[b], pair[a, b] = uni.get(b, 0) + 1, pair.get((a, b), 0) + 1
    uni["<>"] = uni["</>"]

    def histogram(counts):
        return np.append(np.bincount(np.minimum(list(counts), 7), minlength=8), sum(counts))

    model = language_model.Model(histogram([c for w, c in uni.items() if w != "<>"]), histogram(pair.values()))
    p1 = {w: float(model.word(np.array([c]))[0]) for w, c in uni.items() if w != "<>"}
    seen = {h: {w: model.pair_discount[min(c, 6)] * c / uni[h] for (g, w), c in pair.items() if g == h} for h in uni}

    def p2(h, w):
        own = seen.get(h, {})
        left, rest = 1 - sum(own.values()), 1 - sum(p1[x] for x in own)
        if own and left <= 1e-9:
            own, left = {x: p * uni[h] / (uni[h] + 1) for x, p in own.items()}, 1 / (uni[h] + 1)
        return own[w] if w in own else left / rest * p1.get(w, model.unknown)

    for h in uni:
        if h != "</>":
            assert abs(sum(p2(h, w) for w in [*p1, "unknown"]) - 1) < 1e-9
    for i, _, text in docs:
        tokens = [*text.split(), "</>"]
        assert abs(got[i].score - sum(np.log10(p2(a, b)) for a, b in zip(["<>", *tokens], tokens))) < 1e-6


# Decontamination

def test_edited_items_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(10)
    items = [prose(rng, rng.randint(14, 50)) for _ in range(40)]
    docs = []
    for i, item in enumerate(items):
        words = list(item)
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = "edited"
        docs.append((i, " ".join([*prose(rng, 40), *words, *prose(rng, 40)]).upper(), "s"))
    docs += [(100 + i, " ".join(prose(rng, 150)), "s") for i in range(40)] + odd_rows()
    bench = decontamination.load_benchmark([*range(40), 41, 42], [*(" ".join(i) for i in items), None, "too short"],
                                           0.2, 0.99, 8)
    found = decontamination.find_leaks(table(spark, docs), bench).select(
        "row.doc_id", F.explode("found.leaks").alias("leak")).collect()
    assert {(r.doc_id, r.leak.item_id) for r in found} == {(i, i) for i in range(40)}


def test_short_items_must_be_there_word_for_word(spark):
    bench = decontamination.load_benchmark([1, 2, 3, 4], ["Which river is the longest?", "Why not?", "", "which river"],
                                           0.2, 0.99, 8)
    texts = ["He asked: which river is the longest, and left.", "which river is the widest", "why not", "why not now",
             "Which River", None, "", "which river is the longest"]
    found = decontamination.find_leaks(table(spark, [(i, t, "s") for i, t in enumerate(texts)]), bench).select(
        "row.doc_id", F.explode("found.leaks").alias("leak")).collect()
    assert {(r.doc_id, r.leak.item_id, r.leak.edits) for r in found} == {(0, 1, 0), (2, 2, 0), (4, 4, 0), (7, 1, 0)}
    place = next(r.leak for r in found if r.doc_id == 0)
    assert texts[0][place.start:place.start + place.length] == "which river is the longest"


def test_alignment_matches_brute_force():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
        return row[-1]

    rng = random.Random(11)
    for _ in range(200):
        item, region = [np.array([rng.randint(0, 3) for _ in range(rng.randint(1, 9))], np.uint64) for _ in range(2)]
        edits, a, z = decontamination.best_alignment(item, region)
        spans = [region[i:j] for i in range(len(region) + 1) for j in range(i, len(region) + 1)]
        assert edits == min(distance(item, s) for s in spans) == distance(item, region[a:z])


# Line deduplication

def test_template_lines_go_and_copies_stay_whole(spark):
    rng = random.Random(12)
    own = [" ".join(prose(rng, 9)) for _ in range(40)]
    rows = [(i, f"Home | News\n{own[i]}\n\nAll rights reserved ", "site") for i in range(40)]
    rows += [(200 + i, "Copied page\nof two lines", "site") for i in range(30)]
    rows += [(300, "Home | News\nelsewhere", "other"), (301, "Home | News", None), *odd_rows()]
    got = {r.doc_id: r for r in lines.drop_boilerplate(table(spark, rows), ratio=0.2, min_pages=5)
           .select("row.doc_id", "found.*").collect()}
    assert all(got[i].text == own[i] + "\n" and got[i].n_removed == 2 for i in range(40))
    assert got[200].text == "Copied page\nof two lines"
    assert got[300].text.startswith("Home") and got[301].text == "Home | News"
    assert got[900].text is None and got[901].text == ""


def test_small_sites_lose_their_template_too(spark):
    rng = random.Random(18)
    own = {i: " ".join(prose(rng, 9)) for i in range(8)}
    rows = [(i, f"Home | News\n{own[i]}", "small" if i < 5 else "tiny") for i in own]
    rows += [(20 + i, f"A text in two versions\n{i}", "small") for i in range(2)]
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(table(spark, rows)).select("row.doc_id", "found.text").collect()}
    assert {i: got[i] for i in own} == own
    assert got[20] == "A text in two versions\n0"


# Near duplicates

def test_groups_and_links_match_brute_force(spark):
    rng = random.Random(13)
    texts = []
    for _ in range(12):
        base = prose(rng, 60)
        for _ in range(rng.randint(1, 6)):
            words = list(base)
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(SYLLABLES)
            texts.append(" ".join(words))
    rows = [(i, t, "s") for i, t in enumerate(texts)] + odd_rows()
    got = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert len(got) == len(rows)
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
            for w in ((t or "").split() for _, t, _ in rows)]
    links = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].links == len(links[i]) for i in range(len(texts)))
    for i in range(len(texts)):
        group, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - group
            group |= new
            todo += new
        assert by_id[i].group_id == min(group)
    assert by_id[903].links == 1 and by_id[900].links == 0


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(14)
    base = [" ".join(prose(rng, 50)) for _ in range(5)]
    docs = table(spark, [(i, base[i % 5], "s") for i in range(40)] + odd_rows())
    kept = near_duplicates.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.where("doc_id < 900").collect()) == list(range(5))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id >= 900").collect()) == [900, 901, 902, 903, 904]


def test_large_families_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE", 8)
    rng = random.Random(15)
    base = prose(rng, 100)
    rows = []
    for i in range(50):
        words = list(base)
        words[i] = f"own{i}"
        rows.append((i, " ".join(words), "s"))
    got = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert {(r.group_id, r.links) for r in got} == {(0, 49)}


# Secrets (all keys below are made up for this test)

def test_forest_removes_false_positives(spark):
    rng = random.Random(16)
    docs, findings = [], []
    for i in range(240):
        real = i % 2 == 0
        value = "".join(rng.choices("0123456789abcdef", k=32)) if real else f"user.name{i}@mail.example.com"
        docs.append((i, " ".join([*prose(rng, 12), *(["token =", f'"{value}"'] if real else ["write to", value])]), "s"))
        if i < 120:
            findings.append((value, int(real)))
    found = secrets.find_secrets(table(spark, docs + odd_rows()), spark.createDataFrame(findings, "value string, secret int"))
    assert {r.doc_id for r in found.where("doc_id >= 120").collect()} == set(range(120, 240, 2))
    plan = secrets.candidates(table(spark, docs))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_short_assigned_passwords_are_candidates(spark):
    rows = [(1, "login password=hunterly now", "s"), (2, "set api_key: x and Password:\"Tr0ub4dor\", done", "s"),
            (3, "time 10:30:15 a=bcdefgh key=abcdefgh unforgettable-evening", "s")]
    assert {(r.doc_id, r.value) for r in secrets.candidates(table(spark, rows + odd_rows())).collect()} == {
        (1, "hunterly"), (2, "Tr0ub4dor")}


def test_without_usable_findings_all_candidates_come_back(spark):
    docs = table(spark, [(1, "password=hunterly", "s"), (2, "no secret here", "s")])
    nothing = spark.createDataFrame([], "value string, secret int")
    assert [(r.doc_id, r.shown, r.score) for r in secrets.find_secrets(docs, nothing).collect()] == [(1, "hunt", None)]
    assert secrets.find_secrets(docs.limit(0), nothing).collect() == []


# Toxicity (insults are made up for this test)

def test_document_labels_locate_sentences(spark):
    rng = random.Random(17)
    docs, labels = [], []
    for i in range(400):
        sentences = [" ".join(prose(rng, 7)) + "." for _ in range(6)]
        if i % 4 == 0:
            sentences[3] = f"you {rng.choice(['grobnik', 'grobnar', 'snarvik'])} there."
        docs.append((i, " ".join(sentences), "s"))
        labels.append((i, int(i % 4 == 0)))
    docs, labels = table(spark, docs + odd_rows()), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 280"))
    rows = toxicity.score_toxicity(docs, model).select("row.*", F.col("found").alias("f")).collect()
    for r in rows:
        assert 0 <= r.f.score <= 1
        assert (r.f.score >= 0.5) == (r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4 == 0)
        for s in r.f.sentences:
            assert "you " in r.text[s.start:s.start + s.length]
    clean = toxicity.train_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, clean).where("found.score >= 0.5").count() == 0
