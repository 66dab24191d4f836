"""Removal of passages that repeat across documents.

Texts are cut into small units: lines, and the sentences inside them.  A cut is
also made before a capital letter, so a passage pasted into the middle of a
sentence still starts a unit.  Neighbouring units form groups of at least
``MIN_WORDS`` words: the shortest one from every unit on, and the shortest one up
to every unit, so that together they reach both ends of any longer passage.
A whole line of at least ``MIN_LINE_WORDS`` words is a group too, however short.
Digests of the groups are compared over all documents, whatever white space is
between the words.  The earliest occurrence,
by document id and place, stays and later ones are removed.  Units repeated
singly, in another order, and lines of a few words are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.corpus import read_table, text_or_empty
from cohortkit.session import materialize

MIN_WORDS = 30
MIN_LINE_WORDS = 5
DOCUMENT = ["doc_id", "text_hash"]
SPANS = "array<struct<start:int,end:int>>"

_CUT = re.compile(r"\n+|[.!?]+[^\S\n]+|[^\S\n]+(?=[A-ZÀ-ÖØ-Þ])")


def unit_ends(text: str) -> list[int]:
    """Ends of all units, in characters; the last one is the end of the text."""
    ends = [m.end() for m in _CUT.finditer(text)]
    return ends if ends and ends[-1] == len(text) else [*ends, len(text)]


def unit_groups(words: np.ndarray, lines: np.ndarray, min_words: int) -> np.ndarray:
    """First and last unit of every group, one row each, for units of
    ``words`` words (none of them empty) in ``lines``, numbered in order."""
    units, after = np.arange(len(words)), np.cumsum(words)
    before = after - words
    last = np.searchsorted(after, before + min_words)
    first = np.searchsorted(before, after - min_words, side="right") - 1
    onward, back = last < len(words), first >= 0
    opens, closes = np.flatnonzero(np.diff(lines, prepend=-1)), np.flatnonzero(np.diff(lines, append=-1))
    length = after[closes] - before[opens]
    whole = (length >= MIN_LINE_WORDS) & (length < min_words)       # longer lines consist of groups
    return np.unique(np.concatenate([np.stack([units[onward], last[onward]], axis=1),
                                     np.stack([first[back], units[back]], axis=1),
                                     np.stack([opens[whole], closes[whole]], axis=1)]), axis=0)


def text_groups(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Starts and ends, in characters, and digests of the groups of a text."""
    ends = unit_ends(text)
    units = [(a, b, u) for a, b in zip([0, *ends[:-1]], ends) if (u := " ".join(text[a:b].lower().split()))]
    normal = [u for _, _, u in units]
    breaks = [b for b in ends if text[b - 1:b] == "\n"]
    lines = np.searchsorted(breaks, [b for _, b, _ in units])
    groups = unit_groups(np.array([u.count(" ") + 1 for u in normal], dtype=np.int64), lines, min_words)
    start, end = np.array([(a, b) for a, b, _ in units], dtype=np.int64).reshape(-1, 2).T
    return start[groups[:, 0]], end[groups[:, 1]], [
        xxhash.xxh3_64_intdigest(" ".join(normal[i:k + 1])) for i, k in groups.tolist()]


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``removed``, the spans to take out, for
    every document that repeats passages of earlier ones or of its own."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_groups(text, min_words) for text in batch["text"]]
            rows = np.repeat(np.arange(len(batch)), [len(digests) for _, _, digests in found])
            yield pd.DataFrame({
                "doc_id": pd.array(batch["doc_id"], dtype="Int64")[rows], "text_hash": batch["text_hash"].to_numpy()[rows],
                "start": np.concatenate([np.arange(0), *(start for start, _, _ in found)]),
                "end": np.concatenate([np.arange(0), *(end for _, end, _ in found)]),
                "digest": np.array([d for _, _, digests in found for d in digests], dtype=np.uint64).view(np.int64)})

    texts = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), "text").where("text != ''")
    groups = materialize(texts.mapInPandas(split, "doc_id long, text_hash long, start int, end int, digest long"), "text-groups")
    # Two numbers that sort by id (NULL last), text and place.
    high = F.col("text_hash").bitwiseAND(F.lit(-(1 << 32)))
    rank = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), high.bitwiseOR(F.col("start")).alias("rest"))
    # Written before the join, so that adaptive execution can split hot digests.
    first = materialize(groups.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"), "repeated-groups")
    later = groups.join(first, "digest").where(rank != F.col("first")).select(*DOCUMENT, "start", "end")
    # Groups that overlap or touch are one span.
    ordered = Window.partitionBy(*DOCUMENT).orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    spans = (later.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
             .withColumn("span", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*DOCUMENT, "span").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return spans.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, column: str = "removed") -> DataFrame:
    """``docs`` without repeated passages in ``text``, and with ``column``, the
    spans removed, as offsets in the original text.

    NULL and empty texts stay as they are.  Rows that repeat an id and its text
    are one document and cut alike.  A NULL id ranks last.
    """
    spans = repeated_spans(docs, min_words).select(
        F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"), F.col("removed").alias("cut_spans"))
    same = docs["doc_id"].eqNullSafe(spans["cut_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == spans["cut_hash"])
    gaps = F.zip_with(F.concat(F.array(F.lit(0)), spans["cut_spans"]["end"]),
                      F.concat(spans["cut_spans"]["start"], F.array(F.length(docs["text"]))),
                      lambda a, b: F.substring(docs["text"], a + 1, b - a))
    text = F.when(spans["cut_spans"].isNull(), docs["text"]).otherwise(F.array_join(gaps, ""))
    return docs.join(spans, same, "left").select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(spans["cut_spans"], F.array().cast(SPANS)).alias(column))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a corpus folder without repeated passages: ``doc_id``,
    ``text``, ``removed`` and ``removed_chars``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    chars = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(docs).withColumn("removed_chars", chars)
