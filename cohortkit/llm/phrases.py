"""Collocations: frequent phrases whose words occur together more often than chance.

Phrases are counted in tasks by a HAT-trie: hash containers under a shallow trie
of word ids.  A container that grows too large bursts: its phrases move into
containers one word deeper.  A trie that is full spills its largest subtrees as
sorted runs.  Spark brings the runs of one phrase together and adds their counts.

A phrase is frequent only if all its parts are.  So words, pairs and triples of words
are hashed into a fixed number of buckets first, and only the buckets are counted,
at about a byte for each part that tasks hand on.  Then the phrases are counted whose
parts all lie in full buckets.  A rare part that shares a full bucket is counted for
nothing, and no frequent one is dropped.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.corpus import read_table, text_or_empty
from cohortkit.session import materialize

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
SUBSUMED_PERCENT = 100          # of a phrase's occurrences inside one longer phrase

BURST = 1 << 16                 # entries of a container
BRANCH = 1 << 10                # phrases of one word that move deeper
RUN_ROWS = 1 << 16
PIECES_AT_ONCE = 1 << 14
MAX_ENTRIES = 400_000           # entries and words that a task holds
FILTER_BITS = 28                # of the number of buckets
PART_BITS = 17                  # of the number of buckets that are added up together
HASHED_WORDS = 3                # of the longest parts in buckets
HASHED_AT_ONCE = 1 << 22
JUMP = 255                      # a step between buckets that counts nothing

RUNS = "key string, n long"       # phrases have no tab, so one text holds phrase and language
PIECE = re.compile(rb"[^\n]+")
SEPARATORS = bytes.maketrans(b".,;:!?\r\x0b\x0c\t", b"\n" * 9 + b" ")


def pieces(text: str) -> Iterator[list[bytes]]:
    """The words of each piece between punctuation or line ends, A-Z lowered."""
    for piece in PIECE.finditer(text.encode().lower().translate(SEPARATORS)):
        if words := piece[0].split():
            yield words


class Container(Counter):
    """Phrases by the words still to go, with their counts, and deeper containers
    for the next words that have many."""

    def __init__(self):
        super().__init__()
        self.deeper: dict[int, Container] = {}
        self.limit = BURST

    def burst(self) -> None:
        """Move the phrases of words that start many of them one word deeper."""
        heads = Counter(rest[0] for rest in self if len(rest) > 1)
        for word, n in heads.items():
            if n >= BRANCH and word not in self.deeper:
                self.deeper[word] = Container()
        if self.deeper:
            for rest in [rest for rest in self if len(rest) > 1 and rest[0] in self.deeper]:
                self.deeper[rest[0]][rest[1:]] += self.pop(rest)
            for child in self.deeper.values():
                if len(child) > child.limit:
                    child.burst()
        self.limit = max(BURST, 2 * len(self))

    def size(self) -> int:
        return len(self) + sum(child.size() for child in self.deeper.values())

    def phrases(self, names: pa.Array, start: list[pa.Scalar]) -> Iterator[pa.Table]:
        """Texts and counts of all phrases, after the text in ``start``, if any."""
        for size in set(map(len, self)):
            rests = {rest: n for rest, n in self.items() if len(rest) == size}
            ids = np.fromiter(chain.from_iterable(rests), dtype=np.int64, count=size * len(rests)).reshape(-1, size)
            words = [names.take(pa.array(ids[:, i])) for i in range(size)]
            texts = pc.binary_join_element_wise(*start, *words, b" ")
            yield pa.table({"phrase": texts, "n": np.fromiter(rests.values(), dtype=np.int64, count=len(rests))})
        for word, child in self.deeper.items():
            yield from child.phrases(names, [pc.binary_join_element_wise(*start, names[word], b" ")])


class PhraseTrie:
    """Counts of word sequences, in one trie for each language."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.languages: dict[str, Container] = defaultdict(Container)
        self.ids: dict[bytes, int] = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.hashes = np.zeros(0, dtype=np.int64)       # by word id
        self.entries = 0

    def _hashes_of(self, words: np.ndarray) -> np.ndarray:
        if len(self.ids) > len(self.hashes):
            new = [zlib.crc32(word) for word in islice(self.ids, len(self.hashes), None)]
            self.hashes = np.concatenate((self.hashes, np.array(new, dtype=np.int64)))
        return self.hashes[words]

    def count(self, language: str, some: list[list[bytes]], shortest: int, longest: int,
              frequent: np.ndarray | None = None) -> None:
        """Count all phrases with ``shortest`` to ``longest`` words inside the pieces
        ``some``, if all their parts of up to ``HASHED_WORDS`` have their bit in ``frequent``."""
        words = np.fromiter(map(self.ids.__getitem__, chain.from_iterable(some)), dtype=np.int64)
        parts = whole_phrases(some, longest)
        buckets = [] if frequent is None else hashed_parts(language, self._hashes_of(words))
        root, whole = self.languages[language], None
        for size, inside in enumerate(parts, 1):
            # A phrase is possible if the two that leave out its last or first word are.
            whole = inside if whole is None else whole[:-1] & whole[1:] & inside
            if size <= len(buckets):
                place = buckets[size - 1]
                whole = whole & (frequent[place >> 3] >> (place & 7) & 1).astype(bool)
            if size >= shortest:
                starts = np.flatnonzero(whole)
                root.update(zip(*[words[starts + i].tolist() for i in range(size)]))
        if len(root) > root.limit:
            root.burst()
            self.entries = sum(root.size() for root in self.languages.values())

    def forget_words(self) -> None:
        """Forget the words that no counted phrase has and number the others anew."""
        names, languages = list(self.ids), self.languages
        self.ids = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.hashes = np.zeros(0, dtype=np.int64)

        def renumbered(old: Container) -> Container:
            new = Container()
            new.limit = old.limit
            for rest, n in old.items():
                new[tuple(self.ids[names[word]] for word in rest)] = n
            new.deeper = {self.ids[names[word]]: renumbered(child) for word, child in old.deeper.items()}
            return new

        self.languages = defaultdict(Container, {language: renumbered(root) for language, root in languages.items()})

    def spill(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Take out whole subtrees, the largest first, until at most ``keep``
        entries stay.  Those of a language come as one run sorted by phrase."""
        subtrees = []
        for language, root in self.languages.items():
            subtrees += [(child.size(), language, word, child) for word, child in root.deeper.items()]
            root.deeper = {}
            subtrees.append((len(root), language, None, root))
        subtrees.sort(key=lambda s: -s[0])
        self.languages = defaultdict(Container)
        self.entries = sum(s[0] for s in subtrees)
        names, left, runs = pa.array(list(self.ids), pa.binary()), [], defaultdict(list)
        for size, language, word, container in subtrees:
            if self.entries > keep:
                self.entries -= size
                runs[language] += container.phrases(names, [] if word is None else [names[word]])
            else:
                left.append((language, word, container))
        for language, word, container in left:
            if word is None:
                container.deeper = self.languages[language].deeper
                self.languages[language] = container
            else:
                self.languages[language].deeper[word] = container
        if not self.entries:
            self.clear()
        for language, tables in runs.items():
            run = pa.concat_tables(tables).sort_by("phrase")
            for batch in run.to_batches(max_chunksize=RUN_ROWS):
                keys = pc.binary_join_element_wise(batch["phrase"].cast(pa.string()), language, "\t")
                yield pa.RecordBatch.from_arrays([keys, batch["n"]], ["key", "n"])


class WordHashes(dict):
    """The CRC-32 of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = zlib.crc32(word)
        return found


def whole_phrases(some: list[list[bytes]], longest: int) -> Iterator[np.ndarray]:
    """For each size up to ``longest``, whether the phrase from each word on ends in its piece."""
    left = np.concatenate([np.arange(len(piece), 0, -1) for piece in some])
    for size in range(1, min(longest, len(left)) + 1):
        yield left[:len(left) - size + 1] >= size


def hashed_parts(language: str, hashes: np.ndarray) -> list[np.ndarray]:
    """The buckets of the words with these CRC-32, of all pairs and of all triples."""
    found = [np.full(len(hashes) + 1, zlib.crc32(language.encode()))]
    for size in range(min(HASHED_WORDS, len(hashes))):
        found.append((found[-1][:-1] * 40503 + hashes[size:]) & ((1 << FILTER_BITS) - 1))
    return found[1:]


def pieces_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[list[bytes]]]]:
    """The pieces of ``text`` in batches, many of one ``lang`` at once."""
    for batch in batches:
        texts = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            texts[language].append(text)
        for language, own in texts.items():
            of_all = chain.from_iterable(pieces(text.as_py()) for text in own)
            while some := list(islice(of_all, PIECES_AT_ONCE)):
                yield language, some


def packed(buckets: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Buckets, repeats kept, by part: the steps from one to the next as a byte each,
    after a ``JUMP`` for every 255 buckets that a step passes."""
    buckets = np.sort(buckets)
    parts, first = np.unique(buckets >> PART_BITS, return_index=True)
    steps = np.diff(buckets, prepend=0)
    steps[first] = buckets[first] & ((1 << PART_BITS) - 1)
    ends = np.cumsum(steps // JUMP + 1)
    out = np.full(ends[-1] if len(ends) else 0, JUMP, dtype=np.uint8)
    out[ends - 1] = steps % JUMP
    begins = [0, *ends[first[1:] - 1].tolist(), len(out)]
    for i, part in enumerate(parts.tolist()):
        yield part, out[begins[i]:begins[i + 1]].tobytes()


def unpacked(steps: bytes) -> np.ndarray:
    """The buckets of one part, counted from its first."""
    steps = np.frombuffer(steps, dtype=np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != JUMP]


def frequent_parts(docs: DataFrame, min_count: int) -> np.ndarray:
    """A bit for every bucket, set if at least ``min_count`` parts of phrases fall into it.
    The bits reach the driver in parts, ``2 ** FILTER_BITS`` together."""
    def hand_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, found, n = WordHashes(), [], 0

        def run() -> pa.RecordBatch:
            parts = list(packed(np.concatenate(found)))
            return pa.RecordBatch.from_arrays([pa.array([p for p, _ in parts], pa.int32()), pa.array([b for _, b in parts], pa.binary())],
                                              ["part", "steps"])

        for language, some in pieces_by_language(batches):
            words = np.fromiter(map(hashes.__getitem__, chain.from_iterable(some)), dtype=np.int64)
            for buckets, inside in zip(hashed_parts(language, words), whole_phrases(some, HASHED_WORDS)):
                found.append(buckets[inside].astype(np.int32))
                n += len(found[-1])
            if n > HASHED_AT_ONCE:
                yield run()
                found, n = [], 0
            if len(hashes) > MAX_ENTRIES:
                hashes.clear()
        if found:
            yield run()

    def full(part: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.bincount(unpacked(steps), minlength=1 << PART_BITS) for steps in part["steps"])
        return pd.DataFrame({"part": part["part"][:1], "bits": [np.packbits(counts >= min_count, bitorder="little").tobytes()]})

    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    size = 1 << (PART_BITS - 3)
    for row in docs.mapInArrow(hand_on, "part int, steps binary").groupBy("part").applyInPandas(full, "part int, bits binary").toLocalIterator():
        bits[row["part"] * size:][:size] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def partial_counts(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """Counts of phrases as tasks hand them on, by language and phrase in ``key``.

    Every task counts nearly all frequent phrases.  So there are only as many tasks as
    run at once, each with its share of the partitions: a task for every partition would
    multiply the partial counts of ever more phrases by ever more tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, total = PhraseTrie(), Counter()
        for language, some in pieces_by_language(batches):
            total["\t" + language] += sum(map(len, some))
            trie.count(language, some, 1, MAX_WORDS, bits)
            if trie.entries > MAX_ENTRIES:
                yield from trie.spill(MAX_ENTRIES // 2)
            if len(trie.ids) > MAX_ENTRIES:
                trie.forget_words()         # most are rare, so the counts can stay
                if len(trie.ids) > MAX_ENTRIES // 2:
                    yield from trie.spill(0)
        yield from trie.spill(0)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["key", "n"])

    return docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(count, RUNS)


def count_phrases(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of phrases of up to ``MAX_WORDS`` words, single words
    included.  Only those that occur ``min_count`` times are counted for certain.  The
    empty phrase has the number of all words."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    counts = partial_counts(docs, frequent_parts(docs, min_count)).repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
    return counts.select(F.expr("substring(key, instr(key, '\t') + 1)").alias("lang"),
                         F.substring_index("key", "\t", 1).alias("phrase"), "n")


def parts_of(phrase: Column, shortest: int) -> Column:
    """All shorter phrases of at least ``shortest`` words inside a phrase, as an array."""
    words = F.split(phrase, " ")
    return F.flatten(F.transform(F.sequence(F.lit(shortest), F.size(words) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))))


def association(a: str, n: str, left: str, right: str) -> Column:
    """floor(1000 * a * n / (left * right)), exact for counts of up to 19 digits."""
    def exact(c: str) -> str:
        return f"cast({c} as decimal(19, 0))"
    return F.expr(f"cast((cast(1000 * {a} as decimal(19, 0)) * {exact(n)}) div ({exact(left)} * {exact(right)}) as long)")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP,
                 subsumed_percent: int = SUBSUMED_PERCENT) -> DataFrame:
    """The ``top`` phrases of two to five words of each language.

    A phrase of ``a`` occurrences is scored at its weakest cut into a left part
    (``l`` occurrences) and a right part (``r``) among ``n`` words.  One that
    stands inside a longer phrase in ``subsumed_percent`` of its occurrences is
    left out.  NULL text has no words, a NULL ``lang`` counts as ``und``, and an
    empty table gives no phrases.
    """
    counts = materialize(count_phrases(docs, min_count).where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrases")
    frequent, size = counts.where("phrase != ''"), F.size(F.split("phrase", " "))
    candidates, longer = frequent.where(size > 1), frequent.where(size > 2)

    inside = longer.select("lang", F.explode(parts_of(F.col("phrase"), 2)).alias("phrase"), F.col("n").alias("longer")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = candidates.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < subsumed_percent * F.col("n")))

    split = F.split("phrase", " ")
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(split) - 1)).alias("k"), split.alias("w"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("right"))
    total = counts.where("phrase = ''").select("lang", "n")
    scored = (cuts.join(frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(total, "lang").withColumn("score", association("a", "n", "l", "r")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", rank).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the documents of a corpus folder, by language."""
    return collocations(read_table(spark, folder, "documents").select("lang", "text"))
