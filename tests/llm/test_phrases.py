"""Collocations against plain counting, with small tries that burst and spill."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortkit.llm import phrases


def plain_collocations(rows, min_count, top):
    counts, total, result = Counter(), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        counts[lang, tuple(words[i:i + k])] += 1
    found = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= min_count}
    inside = defaultdict(int)
    for (lang, p), n in found.items():
        for size in range(2, len(p)):
            for i in range(len(p) - size + 1):
                inside[lang, p[i:i + size]] = max(inside[lang, p[i:i + size]], n)
    for lang in total:
        scored = []
        for (of, p), a in found.items():
            if of == lang and inside[of, p] < a:
                score, _, left, right = min((1000 * a * total[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k,
                                             counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return result


@pytest.fixture
def rows():
    rng = random.Random(4)
    words = ["a", "B", "b", "\xe9t\xe9", "\xc9", "of", "the", "x\xa0y", "<|", "zz", "\U0001f642", "in", "at"]
    made = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice("    \t.\n!,") for _ in range(rng.randrange(60))))
            for _ in range(400)]
    return made + [("en", None), (None, ""), ("fr", "..."), ("en", "of the " * 3000)] + [("de", "one fixed line in all")] * 30


def test_equals_plain_counts(spark, rows):
    docs = spark.createDataFrame([(*r, 5) for r in rows], "lang string, text string, n int").repartition(3)
    found = phrases.collocations(docs, min_count=12, top=150).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, 12, 150))
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_burst_and_spilled_tries_lose_nothing(rows, monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 3)
    monkeypatch.setattr(phrases, "BRANCH", 2)
    trie, spilled, want = phrases.PhraseTrie(), Counter(), Counter()

    def take(batches):
        for batch in batches:
            for r in batch.to_pylist():
                phrase, lang = r["key"].split("\t", 1)
                spilled[lang, phrase] += r["n"]

    for lang, text in rows:
        for words in phrases.pieces(text or ""):
            trie.count(lang or "und", [words], 1, 4)
            want.update((lang or "und", b" ".join(words[i:i + k]).decode()) for i in range(len(words))
                        for k in range(1, 5) if i + k <= len(words))
            if trie.entries > 200:
                take(trie.spill(100))
                assert trie.entries <= 100
    take(trie.spill(0))
    assert spilled == want


def test_forgotten_words_take_no_counts_along(rows, monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 3)
    monkeypatch.setattr(phrases, "BRANCH", 2)
    kept, plain = phrases.PhraseTrie(), phrases.PhraseTrie()
    for i, (lang, text) in enumerate(rows):
        for words in phrases.pieces(text or ""):
            for trie in (kept, plain):
                trie.count(lang or "und", [words], 1, 4)
        kept.ids[b"rare%d" % i]
        if i % 50 == 0:
            kept.forget_words()
            assert b"rare%d" % i not in kept.ids

    def counts(trie):
        return Counter({r["key"]: r["n"] for batch in trie.spill(0) for r in batch.to_pylist()})

    assert counts(kept) == counts(plain)


def test_only_full_buckets_of_pairs_are_counted(spark):
    """Made-up texts with one frequent pair among many rare ones."""
    rows = [("en", f"good morning w{i} x{i}. y{i} z{i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = {r["phrase"]: r["n"] for r in phrases.count_phrases(docs, 100).collect()}
    assert found["good morning"] == found["good"] == 300 and found[""] == 1800
    assert len(found) < 10      # of 4204 different phrases


def test_partial_counts_do_not_grow_with_partitions(spark):
    """Made-up texts that all hold the same phrases."""
    docs = spark.createDataFrame([("en", "one two three")] * 400, "lang string, text string").repartition(40)
    every = np.full(1 << (phrases.FILTER_BITS - 3), 255, dtype=np.uint8)
    found = phrases.partial_counts(docs, every).collect()
    assert len(found) <= 7 * spark.sparkContext.defaultParallelism      # six phrases and the number of words
    assert sum(r["n"] for r in found if r["key"] == "one two\ten") == 400


def test_packed_buckets_come_back():
    rng, width = random.Random(1), 1 << phrases.PART_BITS
    for n in (1, 5, 4000):
        buckets = [rng.randrange(5 * width) for _ in range(n)] * 2 + [0, width - 1, width, 3 * width]
        parts = dict(phrases.packed(np.array(buckets)))
        assert sorted(buckets) == [part * width + b for part in parts for b in phrases.unpacked(parts[part]).tolist()]


def test_scores_pass_64_bits(spark):
    a, n, left, right = 9 * 10 ** 14, 8 * 10 ** 18, 10 ** 17 + 7, 9 * 10 ** 14
    row = spark.range(1).selectExpr(*[f"{v}L as {k}" for k, v in dict(a=a, n=n, l=left, r=right).items()])
    assert row.select(phrases.association("a", "n", "l", "r")).first()[0] == 1000 * a * n // (left * right)
