"""Benchmark decontamination: approximate search for test items in documents.

An item may differ from a passage by a budget of edits.  It is cut into one
piece more than that, so any passage within the budget contains some piece
unchanged.  One automaton finds all pieces of a block of items in a single scan
of a text, and each hit is verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.corpus import read_table

EDIT_SHARE = 0.05           # edits allowed for each character of an item
MIN_PIECE = 12              # characters; limits the edits allowed for short items
WHOLE_WORDS = 24            # items with fewer characters count only between word boundaries
BLOCK_CHARS = 4_000_000     # items searched for in one scan

MATCH = "struct<item_id:bigint,distance:int,start:bigint,end:bigint>"


def normalise(text: str | None) -> str:
    """Lower case with every white space as a blank; offsets stay the same."""
    text = text or ""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return lowered.translate({ord(c): " " for c in "\t\n\r\x0b\x0c "})


def edit_budget(length: int) -> int:
    return max(0, min(int(length * EDIT_SHARE), length // MIN_PIECE - 1))


def pieces(item: str) -> list[tuple[int, str]]:
    """Budget-plus-one consecutive pieces with their offsets."""
    n = edit_budget(len(item)) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest_end(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and the
    end of the first such part.  One machine word step per character of
    ``text``, on integers of ``len(item)`` bits."""
    m = len(item)
    full, top = (1 << m) - 1, 1 << (m - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance = full, 0, m
    best, end = m, 0
    for j, c in enumerate(text, 1):
        equal = where.get(c, 0)
        same = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = (right_up << 1) & full, (right_down << 1) & full
        up, down = right_down | ~(same | right_up) & full, right_up & same
        if distance < best:
            best, end = distance, j
    return best, end


def at_boundaries(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across either end of a passage."""
    return not (start > 0 and text[start - 1].isalnum() and text[start].isalnum()) and \
        not (end < len(text) and text[end - 1].isalnum() and text[end].isalnum())


class ItemBlock:
    """Automaton over the pieces of some items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        found: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item) in enumerate(items):
            for offset, piece in pieces(item):
                found.setdefault(piece, []).append((n, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """The closest passage of every item found: id, edits, start, end."""
        text = normalise(text)
        best: dict[int, tuple[int, int, int]] = {}
        tried = set()
        for last, (length, places) in self.automaton.iter(text):
            for n, offset in places:
                begin, item = last + 1 - length - offset, self.items[n][1]
                budget = edit_budget(len(item))
                if (n, begin) in tried or best.get(n, (1,))[0] == 0:
                    continue
                tried.add((n, begin))
                low = max(0, begin - budget)
                if text.startswith(item, max(begin, 0)) and begin >= 0:
                    if len(item) >= WHOLE_WORDS or at_boundaries(text, begin, begin + len(item)):
                        best[n] = 0, begin, begin + len(item)
                    continue
                window = text[low:max(0, begin + len(item) + budget)]
                distance, end = closest_end(item, window)
                if distance <= budget and distance < best.get(n, (budget + 1,))[0]:
                    start = end - closest_end(item[::-1], window[:end][::-1])[1]
                    best[n] = distance, low + start, low + end
        return [(self.items[n][0], *found) for n, found in sorted(best.items())]


def item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Distinct normalised items, in blocks of at most ``block_chars``
    characters (or one item) that the driver reads one after another."""
    block, size = [], 0
    rows = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    for r in rows.orderBy("item_id").toLocalIterator():
        item = normalise(r["text"]).strip()
        if not item:
            continue
        if block and size + len(item) > block_chars:
            yield block
            block, size = [], 0
        block.append((r["item_id"], item))
        size += len(item)
    if block:
        yield block


def _searcher(shared: Broadcast):
    """A column function that searches texts for the shared block of items."""
    @F.pandas_udf(f"array<{MATCH}>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        block = ItemBlock(shared.value)
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "distance", "start", "end"), m)) for m in block.matches(t)]
                             for t in texts], dtype=object)

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks",
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with an array ``column`` of the benchmark items their text
    contains: ``item_id``, edit ``distance`` and the passage's ``start`` and
    ``end`` in the text.  It is empty for clean, empty and NULL texts.

    Items that repeat a text are searched once, under their smallest id.  Those of
    fewer than ``WHOLE_WORDS`` characters are found only word for word, not inside
    a longer word.  NULL and blank items are in no text.
    """
    docs = docs.withColumn(column, F.array().cast(f"array<{MATCH}>"))
    for items in item_blocks(benchmark, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(items)    # at most block_chars characters
        docs = docs.withColumn(column, F.concat(column, _searcher(shared)("text")))
    return docs


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    column = "leaks"
    while column in docs.columns:
        column += "_"
    return find_leaks(docs, benchmark, column).where(F.size(column) == 0).drop(column)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in every document of a corpus folder: ``doc_id``,
    ``contaminated`` and ``leaks``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks")
