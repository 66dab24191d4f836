"""Language identification: sparse multinomial logistic regression on TF-IDF
weights of character n-grams.

Counts of all runs of one to three characters are hashed into ``BUCKETS``
features.  Document frequencies cover every training document.  The regression
is trained with follow-the-regularised-leader and elastic-net penalties on
shards of a bounded sample, whose weights are averaged; a temperature fitted on
other rows of the sample calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.corpus import bounded_sample, id_remainder, read_table
from cohortkit.llm.shingles import scramble
from cohortkit.session import materialize

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
NGRAMS = 3
MAX_TRAINING_ROWS = 20_000      # documents the regression is fitted on
SHARDS = 8
EPOCHS = 3
RATE, SMOOTHING = 0.5, 1.0      # step size of the leader's updates
L1, L2 = 1e-3, 1e-3             # elastic net
CALIBRATION_SHARE = 5           # one row in so many sets the temperature
FOLDS, HELD_OUT_FOLD = 5, 0
UNKNOWN = "und"

_PLACE = np.random.default_rng(11).integers(1, 1 << 63, NGRAMS, dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray             # by bucket
    weights: np.ndarray         # bucket by language
    temperature: float


def ngram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of the n-grams of a whole text."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    counts, total = np.zeros(BUCKETS, dtype=np.int64), np.zeros(len(points), dtype=np.uint64)
    for n in range(min(NGRAMS, len(points))):
        total = total[:len(points) - n] + points[n:] * _PLACE[n]
        counts += np.bincount((scramble(total) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=BUCKETS)
    return counts


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filled buckets and their weights, of length one together."""
    filled = np.flatnonzero(counts)
    x = np.log1p(counts[filled]) * idf[filled]
    return filled, x / max(np.sqrt((x * x).sum()), 1e-12)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int) -> np.ndarray:
    """Weights after ``EPOCHS`` passes over (buckets, values, class) rows."""
    z, n = np.zeros((BUCKETS, languages)), np.zeros((BUCKETS, languages))

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTHING + np.sqrt(n)) / RATE + L2)

    for _ in range(EPOCHS):
        for buckets, values, label in rows:
            w = leader(z[buckets], n[buckets])
            p = softmax(values @ w)
            p[label] -= 1
            gradient = values[:, None] * p
            grown = n[buckets] + gradient ** 2
            z[buckets] += gradient - (np.sqrt(grown) - np.sqrt(n[buckets])) / RATE * w
            n[buckets] = grown
    return leader(z, n)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of every bucket over all rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[:-1] += ngram_counts(text) > 0
            seen[-1] += len(batch)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS + 1), "n": seen})

    seen = np.zeros(BUCKETS + 1)
    for r in texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        seen[r["bucket"]] = r["n"]
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1


def fit(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Fit on ``text`` and ``lang``; rows with a NULL in either are left out.
    The regression uses about ``max_rows`` different texts at most, with some of
    every language."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    idf = inverse_frequencies(labelled)
    sample = materialize(bounded_sample(labelled, "lang", max_rows).withColumn(
        "spread", F.shiftrightunsigned(F.xxhash64("text", "lang"), 8)), "language-sample")
    languages = [r["lang"] for r in sample.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)), 1.0)
    label = {name: i for i, name in enumerate(languages)}

    def train(shard: pd.DataFrame) -> pd.DataFrame:
        rows = [(*tf_idf(ngram_counts(t), idf), label[name]) for t, name in zip(shard["text"], shard["lang"])]
        return pd.DataFrame({"w": [follow_leader(rows, len(languages)).ravel()], "n": [len(rows)]})

    calibrates = F.col("spread") % CALIBRATION_SHARE == 0
    training = sample.where(~calibrates) if sample.where(~calibrates).take(1) else sample
    shards = (training.withColumn("shard", F.shiftrightunsigned("spread", 8) % SHARDS)
              .groupBy("shard").applyInPandas(train, "w array<double>, n long").collect())
    weights = sum(np.array(r["w"]) * r["n"] for r in shards) / sum(r["n"] for r in shards)
    weights = weights.reshape(BUCKETS, len(languages))

    def logits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"logits": [text_logits(t, idf, weights) for t in batch["text"]],
                                "label": [label[name] for name in batch["lang"]]})

    rows = sample.where(calibrates).mapInPandas(logits, "logits array<double>, label int").collect()
    return LanguageModel(languages, idf, weights, fit_temperature(rows))


def text_logits(text: str | None, idf: np.ndarray, weights: np.ndarray) -> np.ndarray:
    buckets, values = tf_idf(ngram_counts(text), idf)
    return values @ weights[buckets]


def fit_temperature(rows: list) -> float:
    """The temperature with the highest likelihood of the labels, 0.02 to 5."""
    if not rows:
        return 1.0
    logits, labels = np.array([r["logits"] for r in rows]), np.array([r["label"] for r in rows])
    return min(np.geomspace(0.02, 5, 80), key=lambda t: -np.log(
        softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean())


def predict(docs: DataFrame, model: LanguageModel, column: str = "lang_pred", chance: str = "lang_score") -> DataFrame:
    """``docs`` with the predicted language as ``column`` and its probability as
    ``chance``, in place of columns of these names.  Texts that are NULL or have
    no letter, and all texts if nothing was learned, are ``und`` with 0."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.idf, model.weights))      # BUCKETS rows

    @F.pandas_udf("language int, score double")
    def classify(text: pd.Series) -> pd.DataFrame:
        p = np.array([softmax(text_logits(t, *shared.value) / model.temperature) for t in text])
        return pd.DataFrame({"language": p.argmax(axis=1), "score": p.max(axis=1)})

    if not model.languages:
        return docs.withColumns({column: F.lit(UNKNOWN), chance: F.lit(0.0)})
    known = F.col("text").isNotNull() & F.col("text").rlike(r"\p{L}")
    names = F.array(*[F.lit(name) for name in model.languages])
    found = "found"
    while found in docs.columns:
        found += "_"
    return docs.withColumn(found, classify("text")).withColumns({
        column: F.when(known, F.get(names, F.col(f"{found}.language"))).otherwise(F.lit(UNKNOWN)),
        chance: F.when(known, F.col(f"{found}.score")).otherwise(F.lit(0.0))}).drop(found)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of a corpus folder: ``doc_id``, ``held_out``
    (never learned from), ``lang_pred`` and ``score``."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs.where(id_remainder("doc_id", FOLDS) != HELD_OUT_FOLD))
    return predict(docs.select("doc_id", "text"), model, chance="score").select(
        "doc_id", (id_remainder("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score")
