"""Secret scan: candidates by shape, then a random forest that removes false positives.

Everything runs on DataFrame functions and Spark ML. A candidate is a long word
that mixes kinds of characters. The forest sees its length, how often the kind
of character changes, how much of it is made of common words, the path it was
found under, and the words around it, and learns from reviewed findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteomart.session import checkpointed, scratch_path

#: Names that a secret is assigned to, and the start of a word that does so.
_NAMES = "(?i)passw|pwd|secret|token|api_?key"
_ASSIGNED = rf"(?:{_NAMES})[A-Za-z_]*[=:][^ \t-\r]"
_SPACES = r"[ \t-\r]+"
_NUMBERS = ("length", "runs", "run_share", "digit_share", "upper_share", "distinct_share", "dictionary_share")


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source",
               min_length: int = 16, min_assigned: int = 6) -> DataFrame:
    """Words that may be secrets: one row for each place.

    These are words of at least ``min_length`` characters with a digit, and any
    value of at least ``min_assigned`` characters that is assigned to a name such
    as ``password`` or ``api_key`` in the same word.

    ``word_index`` counts white-space separated words from 0. ``value`` is the
    word without quotes, closing punctuation and a leading ``name=``; ``around``
    are the two words before it, that name, and the word after it, in lower
    case. Null texts have no candidate.
    """
    word = F.col("hit.word")
    assigned = _ASSIGNED + f"{{{min_assigned},}}"

    def at(step: int) -> Column:
        return F.coalesce(F.try_element_at("words", (F.col("hit.place") + 1 + step).cast("int")), F.lit(""))

    def may_be_secret(x: Column) -> Column:
        text = x["word"]
        return ((F.length(text) >= min_length) & text.rlike("[0-9]")
                | (F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))) & text.rlike(assigned))

    hits = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("place"))), may_be_secret)
    before = F.when(F.col("hit.place") >= 2, at(-2)).otherwise("")
    just_before = F.when(F.col("hit.place") >= 1, at(-1)).otherwise("")
    found = (docs.where(F.col(f"`{text}`").rlike(rf"[^ \t-\r]{{{min_length},}}|{assigned}"))
             .select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{path}`").cast("string").alias("path"),
                     F.split(F.btrim(F.col(f"`{text}`"), F.lit(" \t\n\x0b\f\r")), _SPACES).alias("words"))
             .withColumn("hit", F.explode(hits))
             .select("doc_id", "path", F.col("hit.place").alias("word_index"),
                     F.regexp_replace(F.regexp_replace(word, r"^[\"'(\[]*(?:[A-Za-z_]+[=:])?[\"']*", ""),
                                      r"[\"')\],.;:!?]+$", "").alias("value"),
                     F.transform(F.array(before, just_before, F.regexp_extract(word, r"^\W*([A-Za-z_]+)[=:]", 1), at(1)),
                                 lambda w: F.lower(F.regexp_replace(w, r"[^\p{L}\p{N}_=]", ""))).alias("around")))
    named = F.element_at("around", 3).rlike(_NAMES)
    return found.where((F.length("value") >= min_length) | named & (F.length("value") >= min_assigned))


def common_words(docs: DataFrame, text: str = "text", min_share: float = 1e-3) -> DataFrame:
    """Words of three or more letters that at least ``min_share`` of the documents contain: 'word'.

    With at most a few hundred distinct words in a usual document, the list stays
    short however many documents there are.
    """
    total = docs.count()
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(f"`{text}`")), F.lit(r"[a-z]{3,}"), 0))
    return (docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= max(2.0, min_share * total)).select("word"))


def describe(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the numbers that the forest tests, and ``near``, the path and surrounding words with their roles."""
    value, length = F.col("value"), F.length("value").cast("double")
    runs = value
    for pattern, sign in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        runs = F.regexp_replace(runs, pattern, sign)
    covered = (found.select("value", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), 0))).alias("word")).distinct()
        .join(dictionary, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered")))
    return found.join(covered, "value", "left").select(
        *found.columns, length.alias("length"), F.length(runs).cast("double").alias("runs"),
        (F.length(runs) / length).alias("run_share"),
        (F.length(F.regexp_replace(value, "[^0-9]", "")) / length).alias("digit_share"),
        (F.length(F.regexp_replace(value, "[^A-Z]", "")) / length).alias("upper_share"),
        (F.size(F.array_distinct(F.split(value, ""))) / length).alias("distinct_share"),
        F.least(F.coalesce("covered", F.lit(0)) / length, F.lit(1.0)).alias("dictionary_share"),
        F.concat(F.array(F.concat(F.lit("path:"), F.coalesce("path", F.lit("")))),
                 F.transform("around", lambda w, i: F.concat(i.cast("string"), F.lit(":"), w))).alias("near"))


def train_forest(findings: DataFrame, max_rows: int = 50_000, trees: int = 40, depth: int = 8) -> PipelineModel:
    """Fit the forest on described candidates with a ``secret`` label (1 or 0), at most ``max_rows`` of them.

    Unlabelled rows teach nothing; of equal values one is used.
    """
    rows = (findings.where("secret is not null").dropDuplicates(["value"])
            .orderBy(F.xxhash64("value"), "value").limit(max_rows).withColumn("label", F.col("secret").cast("double")))
    return Pipeline(stages=[
        HashingTF(inputCol="near", outputCol="near_counts", numFeatures=256),
        VectorAssembler(inputCols=[*_NUMBERS, "near_counts"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="0.3"),
    ]).fit(rows)


def find_secrets(docs: DataFrame, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Secrets in all documents, learned from reviewed ``findings`` (``value``, ``secret``).

    One row per place: ``doc_id``, ``word_index``, ``length``, ``shown`` (the first
    four characters; the secret itself is not repeated) and ``score``. Findings
    whose labels disagree are ignored. Where the findings that occur in the
    documents are all of one kind, or there are none, nothing can be told apart:
    every candidate comes back, with a null score.
    """
    spark = docs.sparkSession
    # Both are stored, so that the texts are searched once and not at each use.
    path = scratch_path(spark, "secret-candidates")
    candidates(docs).write.parquet(path)
    described = scratch_path(spark, "described-candidates")
    describe(spark.read.parquet(path), common_words(docs)).write.parquet(described)
    found = spark.read.parquet(described)
    reviewed = (findings.where("secret is not null").groupBy("value")
                .agg(F.min("secret").alias("secret"), F.max("secret").alias("high")).where("secret = high"))
    labelled = checkpointed(found.join(reviewed.select("value", "secret"), "value"))
    shown = ["doc_id", "word_index", F.length("value").alias("length"), F.substring("value", 1, 4).alias("shown")]
    if labelled.select("secret").distinct().count() < 2:
        return found.select(*shown, F.lit(None).cast("double").alias("score"))
    score = vector_to_array("probability")[1]
    return (train_forest(labelled).transform(found).where(score >= threshold)
            .select(*shown, score.alias("score")))
