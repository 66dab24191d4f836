"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on the
passages that set toxic text apart.  A short window is compressed twice, with
the ordinary dictionary alone and with the toxic one before it.  The bytes
that the toxic dictionary saves tell how much the window repeats toxic text.
The largest saving and the savings over the whole text give the score, through
a logistic curve calibrated on the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.corpus import bounded_sample, bounded_sample_by_key, id_remainder, read_table, text_or_empty
from cohortkit.session import materialize

MAX_TRAINING_ROWS = 20_000      # labelled documents the classifier is fitted on
SAMPLE_TASKS = 32
ORDINARY_BYTES = 64 << 10
TOXIC_BYTES = 8 << 10
WINDOW = 96                     # bytes
STEP = 80
LEVEL = 12
THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 3, 1

PASSAGES_PER_TEXT = 12
MIN_CONTEXTS = 3                # different words before a telling word
TELLING_RATIO = 20.0            # times as frequent in toxic text


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _compressor(content: bytes) -> zstd.ZstdCompressor:
    options = zstd.ZstdCompressionParameters.from_level(
        LEVEL, source_size=WINDOW, dict_size=len(content), write_content_size=0, write_dict_id=0,
        format=zstd.FORMAT_ZSTD1_MAGICLESS)
    if len(content) < 8:
        return zstd.ZstdCompressor(compression_params=options)
    dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=options)
    return zstd.ZstdCompressor(dict_data=dictionary, compression_params=options)


def text_features(texts: pd.Series, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Per text: constant, largest saving of a window, mean of its three
    largest, and savings a window over the whole text."""
    plain, primed = _compressor(ordinary), _compressor(toxic + ordinary)
    out = np.zeros((len(texts), 4))
    out[:, 0] = 1
    for i, text in enumerate(texts):
        data = (text or "").lower().encode()
        windows = (data[k:k + WINDOW] for k in range(0, max(1, len(data) - (WINDOW - STEP)), STEP))
        saved = np.array([len(plain.compress(w)) - len(primed.compress(w)) for w in windows])
        top = np.sort(saved)[-3:]
        out[i, 1:] = top[-1], top.sum() / 3, np.maximum(saved, 0).mean()
    return out


def _train_dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary's bytes; samples too few to train on serve as they are."""
    joined = b"".join(samples)
    if len(joined) <= size:
        return joined
    try:
        return zstd.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstd.ZstdError:
        return joined[-size:]


def _telling_words(sample: DataFrame) -> DataFrame:
    """Words of toxic text that ordinary text lacks, each after several
    different words, so that copies of one toxic document make none telling."""
    words = sample.select("toxic", F.split(F.lower("text"), r"[^\p{L}\p{N}]+").alias("w")).select(
        "toxic", F.explode(F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), "w").alias("before"))).alias("p")
    ).select("toxic", "p.word", "p.before").where("length(word) > 2")
    toxic, n = F.col("toxic") == 1, words.groupBy().agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    share = (n["n"] - (n["t"] or 0) + 1) / ((n["t"] or 0) + 1)
    counts = words.groupBy("word").agg(
        F.count(F.when(toxic, 1)).alias("inside"), F.count(F.when(~toxic, 1)).alias("outside"),
        F.count_distinct(F.when(toxic, F.col("before"))).alias("contexts"))
    return counts.where((F.col("contexts") >= MIN_CONTEXTS) &
                        (F.col("inside") * share > TELLING_RATIO * (F.col("outside") + 0.5)))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton steps with a small ridge; constant rows give the base rate."""
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [1e-1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def fit(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on ``text`` and ``toxic`` (0 or 1).  About ``max_rows`` different
    texts are used at most, with some of either label; rows without a label are
    left out.  Without any labelled row, every text scores 0.5."""
    labelled = labelled.where("toxic is not null").select(text_or_empty().alias("text"), "toxic")
    return fit_sample(bounded_sample(labelled, "toxic", max_rows))


def fit_sample(texts: DataFrame) -> ToxicityModel:
    """Fit on all rows of a bounded sample with ``text`` and ``toxic``, neither NULL."""
    sample = materialize(texts.repartition(SAMPLE_TASKS, "text"), "toxicity-sample")
    position = F.expr(f"""transform(sequence(1, {PASSAGES_PER_TEXT}), i ->
        substring(text, cast(1 + pmod(xxhash64(text, i), greatest(length(text) - {WINDOW}, 1)) as int), {WINDOW}))""")
    ordinary = [r["p"].lower().encode() for r in sample.where("toxic = 0").select(F.explode(position).alias("p"))
                .orderBy(F.xxhash64("p")).collect()]
    telling = _telling_words(sample).orderBy(F.desc("contexts"), "word").limit(TOXIC_BYTES // 8).collect()
    passages = [f" {r['word']} ".encode() for r in telling for _ in range(min(r["contexts"], 50))]
    toxic = [b"".join(passages[i::max(1, len(passages) // 8)]) for i in range(max(1, len(passages) // 8))]
    content = _train_dictionary(ORDINARY_BYTES, ordinary), _train_dictionary(TOXIC_BYTES, toxic)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = text_features(batch["text"], *content)
            yield pd.DataFrame({"x": list(x), "toxic": batch["toxic"]})

    rows = sample.mapInPandas(features, "x array<double>, toxic int").collect()
    if not rows:
        return ToxicityModel(*content, (0.0,) * 4)
    weights = _fit_logistic(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows], dtype=float))
    return ToxicityModel(*content, tuple(weights.tolist()))


def score(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the chance that its ``text`` is toxic, from 0 to 1.  NULL
    and empty texts score as a text without toxic windows."""
    @F.pandas_udf("double")
    def toxicity(text: pd.Series) -> pd.Series:
        logit = text_features(text, model.ordinary, model.toxic) @ np.array(model.weights)
        return pd.Series(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    return docs.withColumn(column, toxicity("text"))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on the labelled documents outside the held-out fold.  A document
    labelled twice counts as toxic if one label says so."""
    one = labels.where(id_remainder("doc_id", FOLDS) != HELD_OUT_FOLD).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return fit_sample(bounded_sample_by_key(texts, one.where("toxic is not null"), "doc_id", "toxic", max_rows))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    column = "toxicity"
    while column in docs.columns:
        column += "_"
    return score(docs, fit_on_labels(docs, labels), column).where(F.col(column) < threshold).drop(column)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a corpus folder: ``doc_id``, ``held_out``
    (never learned from), ``score`` and ``predicted``."""
    docs = read_table(spark, folder, "documents")
    scored = score(docs.select("doc_id", "text"), fit_on_labels(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (id_remainder("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
