"""Toxicity by multiple-instance learning: a document is toxic if any of its sentences is.

Only documents carry labels. A logistic model scores each sentence from its
words and word beginnings, and noisy-or joins the sentences of a document:
``P(toxic) = 1 - (1 - leak) * prod(1 - P(sentence))``. Both are fitted together
on the document labels, so the sentence scores that come out locate the
offending passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.text import annotate, release_memory, slices, split_words, utf8_values
from meteomart.session import ensure_on_executors
from meteomart.tables import read_table

#: Bytes inside a word for this model: ASCII letters and everything beyond ASCII.
_WORD_GAPS = np.array([not (chr(b).isalpha() or b >= 0x80) if b < 0x80 else False for b in range(256)])
_PREFIXES = (4, 5, 6)
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?\n"]] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the sentence model, with features as sorted 64-bit hashes."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    log_clean: float  # log(1 - leak): what a document without any evidence keeps


def _sentences(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes with the sentence of each, and the byte offsets that bound the sentences."""
    words = split_words(data, lower=True, gaps=_WORD_GAPS, prefix_bytes=_PREFIXES)
    ends = np.flatnonzero(_SENTENCE_END[np.frombuffer(data, np.uint8)]) + 1
    bounds = np.concatenate(([0], ends, [len(data)]))
    sentence = np.searchsorted(ends, words.starts, side="right")
    features = np.concatenate([words.hashes, *words.prefixes])
    sentence = np.tile(sentence, 1 + len(_PREFIXES))
    there = features != 0
    return features[there], sentence[there], bounds


def _active(features: np.ndarray, sentence: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (sentence, known feature) pairs of one text, as indexes."""
    if not len(known) or not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, features), len(known) - 1)
    hit = known[at] == features
    pair = np.unique(sentence[hit].astype(np.int64) * len(known) + at[hit])
    return pair // len(known), pair % len(known)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Columns ``text`` and ``toxic`` of at most ``max_rows`` labelled documents, each text once.

    Rows are taken by a hash of their id, so a run can be repeated. Documents
    whose labels are missing or disagree teach nothing and are left out.
    """
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.min("toxic").alias("low"), F.max("toxic").alias("toxic"))
             .where("low = toxic").select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(known), "doc_id")  # max_rows rows at most
            .groupBy(F.xxhash64("text").alias("copy"))
            .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).drop("copy"))


def _candidate_features(sample: DataFrame, min_docs: int, max_features: int) -> np.ndarray:
    """Features that toxic documents have clearly more often than others, strongest first."""
    def count(batches):
        for batch in slices(batches, 2000):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            found = [np.unique(_sentences(t)[0]) for t in utf8_values(batch.column("text"))]
            sizes = [len(f) for f in found]
            names, at = np.unique(np.concatenate(found), return_inverse=True)
            n = np.bincount(at, minlength=len(names))
            bad = np.bincount(at, np.repeat(toxic, sizes), minlength=len(names))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), pa.array(bad.astype(np.int64)), pa.array(n.astype(np.int64))],
                names=["feature", "bad", "n"])
        release_memory()

    totals = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)).cast("double").alias("bad"),
                        F.count("*").alias("n")).first()
    share = totals["bad"] / totals["n"] if totals["n"] else 0.0
    if not 0 < share < 1:
        return np.zeros(0, np.uint64)
    spread = (F.col("n") * F.lit(share * (1 - share))) ** 0.5
    best = (sample.mapInArrow(count, "feature long, bad long, n long").groupBy("feature")
            .agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
            .where(F.col("bad") >= min_docs)
            .withColumn("z", (F.col("bad") - F.col("n") * F.lit(share)) / spread)
            .where("z > 4").orderBy(F.desc("z"), "feature").limit(max_features).select("feature"))
    return np.sort(np.array([r.feature for r in best.collect()], np.int64).view(np.uint64))


def fit_noisy_or(doc: np.ndarray, sentence: np.ndarray, feature: np.ndarray, toxic: np.ndarray,
                 n_features: int, steps: int = 500, ridge: float = 0.02) -> tuple[np.ndarray, float, float]:
    """Fit weights, bias and log(1 - leak) on document labels by gradient descent.

    ``sentence`` and ``feature`` list the active features; ``doc`` names the
    document of each sentence.
    """
    theta, momentum, scale = np.zeros(n_features + 2), np.zeros(n_features + 2), np.zeros(n_features + 2)
    theta[-2:] = -2.0, -3.0
    n = max(1, len(toxic))
    for step in range(1, steps + 1):
        weights, bias, leak = theta[:-2], theta[-2], theta[-1]
        z = np.clip(bias + np.bincount(sentence, weights[feature], minlength=len(doc)), -30, 30)
        log_clean = -np.logaddexp(0, leak) - np.bincount(doc, np.logaddexp(0, z), minlength=len(toxic))
        clean = np.exp(log_clean)
        pull = np.where(toxic > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)  # d loss / d sum(softplus)
        by_sentence = pull[doc] / (1 + np.exp(-z))
        slope = np.concatenate([
            np.bincount(feature, by_sentence[sentence], minlength=n_features) + ridge * weights,
            [by_sentence.sum(), pull.sum() / (1 + np.exp(-leak))]]) / n
        momentum = 0.9 * momentum + 0.1 * slope
        scale = 0.999 * scale + 0.001 * slope**2
        theta = theta - 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-9)
    return theta[:-2], float(theta[-2]), float(-np.logaddexp(0, theta[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_docs: int = 5,
                   max_features: int = 5_000) -> ToxicityModel:
    """Learn a model from labelled documents.

    ``max_rows`` bounds the labelled sample that is fitted on the driver; of its
    texts only the sentences with candidate features arrive there, as indexes.
    ``min_docs`` is the least number of toxic documents that must share a
    feature. Without labels of both kinds the model calls everything clean.
    """
    ensure_on_executors(docs.sparkSession)
    sample = labelled_sample(docs, labels, max_rows)
    known = _candidate_features(sample, min_docs, max_features)

    def encode(batches):
        for batch in slices(batches):
            found = [_active(*_sentences(t)[:2], known) for t in utf8_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.int64()),
                 pa.array([s.tolist() for s, _ in found], pa.list_(pa.int64())),
                 pa.array([f.tolist() for _, f in found], pa.list_(pa.int64()))],
                names=["toxic", "sentence", "feature"])
        release_memory()

    if not len(known):
        return ToxicityModel(known, np.zeros(0), -20.0, -1e-9)
    rows = sample.mapInArrow(encode, "toxic long, sentence array<long>, feature array<long>").toArrow()
    doc, sentence, feature = [], [], []
    for i, (s, f) in enumerate(zip(rows["sentence"].to_pylist(), rows["feature"].to_pylist(), strict=True)):
        names, at = np.unique(np.array(s, np.int64), return_inverse=True)
        sentence.append(at + len(doc))
        feature.append(np.array(f, np.int64))
        doc += [i] * len(names)
    weights, bias, log_clean = fit_noisy_or(np.array(doc, np.int64), np.concatenate(sentence).astype(np.int64),
                                            np.concatenate(feature), rows["toxic"].to_numpy(), len(known))
    return ToxicityModel(known, weights, bias, log_clean)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Columns ``row`` (the input row) and ``found``: ``score`` and ``sentences``.

    ``score`` is the probability that the document is toxic. ``sentences`` lists
    those with a probability of one half or more: start, length (in characters)
    and score. Null and empty texts have no sentence and get the leak alone.
    """
    ensure_on_executors(docs.sparkSession)

    def score(texts: list[bytes]) -> dict[str, list]:
        scores, places = [], []
        for data in texts:
            features, sentence, bounds = _sentences(data)
            at, feature = _active(features, sentence, model.features)
            names, at = np.unique(at, return_inverse=True)
            z = model.bias + np.bincount(at, model.weights[feature], minlength=len(names))
            scores.append(float(-np.expm1(model.log_clean - np.logaddexp(0, z).sum())))
            bad = []
            for s, p in zip(names, 1 / (1 + np.exp(-z)), strict=True):
                if p >= 0.5:
                    start = len(data[:bounds[s]].decode(errors="ignore"))
                    bad.append({"start": start, "score": float(p),
                                "length": len(data[bounds[s]:bounds[s + 1]].decode(errors="ignore"))})
            places.append(bad)
        return {"score": scores, "sentences": places}

    return annotate(docs, text, "score double, sentences array<struct<start:long,length:long,score:double>>", score)


def _fold(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5, F.lit(0))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one in five (by id) is held out from training. A null id is held out."""
    docs = read_table(spark, root, "documents")
    model = train_toxicity(docs, read_table(spark, root, "labels").where(_fold() != 0))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(F.col("row.doc_id").alias("doc_id"), (_fold("row.doc_id") == 0).alias("held_out"),
                         F.col("found.score").alias("score"),
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("found.sentences").alias("sentences"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the model, trained on the labels under ``root``, does not call toxic."""
    model = train_toxicity(docs, read_table(spark, root, "labels"))
    return score_toxicity(docs, model).where("found.score < 0.5").select("row.*")
