"""Budgets against a recursive division, and selected tokens against them."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortkit.llm import mixture

SCHEMA = "doc_id long, text string, lang string, source string, tokens string"


def divide(budget, children):
    """Shares of (weight, capacity) children."""
    share, open_ones = [0.0] * len(children), set(range(len(children)))
    while open_ones and budget > 1e-9:
        unit = budget / sum(children[i][0] for i in open_ones)
        full = {i for i in open_ones if children[i][1] <= unit * children[i][0]}
        for i in full or open_ones:
            share[i] = children[i][1] if full else unit * children[i][0]
        budget = budget - sum(share[i] for i in full) if full else 0
        open_ones -= full
    return share


def test_leaf_shares_fill_siblings_first(spark):
    rng = random.Random(5)
    leaves = {(d, l, f"{d}{l}{o}"): rng.choice([3, 50, 900]) for d in "xy" for l in ("en", "de", "fr") for o in range(4)}
    weights = {"domain": {"x": 3.0}, "language": {"en": 4.0}}
    for budget in (100.0, 3000.0, 60_000.0):
        df = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, language string, origin string, tokens long")
        found = {tuple(r[c] for c in mixture.LEVELS): r["share"] for r in mixture.leaf_shares(df, budget, weights, 2).collect()}
        want = {}

        def walk(prefix, amount):
            if len(prefix) == 3:
                want[prefix] = amount
                return
            names = sorted({k[:len(prefix) + 1] for k in leaves if k[:len(prefix)] == prefix})
            level = mixture.LEVELS[len(prefix)]
            kids = [(weights.get(level, {}).get(n[-1], 1.0), 2.0 * sum(v for k, v in leaves.items() if k[:len(n)] == n)) for n in names]
            for n, s in zip(names, divide(amount, kids)):
                walk(n, s)

        walk((), budget)
        assert found == pytest.approx(want)


def test_selection_spends_each_share(spark):
    rng, rows = random.Random(6), []
    for i in range(2000):
        source = "web1" if i % 3 else f"web{rng.randrange(9)}"
        rows.append((i, "w " * rng.randrange(0, 30), rng.choice(["en", "de", None]), source, "x"))
    rows += [(5000, None, "en", None, "x"), (None, "a b", "en", None, "x"), (5001, "long " * 9000, "fr", "book", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = mixture.mix(docs, budget_share=0.9, max_epochs=3)
    assert found.columns == [*docs.columns, "mix_epoch", "mix_tokens"]
    assert sorted(map(str, found.collect())) == sorted(map(str, mixture.mix(docs.repartition(3), 0.9, max_epochs=3).collect()))
    size = Counter()
    for _, text, lang, source, _ in rows:
        size[lang, source] += len((text or "").split())
    leaves = spark.createDataFrame([("" if s is None else "book" if s == "book" else "web", a, s, n) for (a, s), n in size.items() if n],
                                   "domain string, language string, origin string, tokens long")
    leaves = leaves.replace("", None, ["domain"])
    want = {(r["language"], r["origin"]): r["share"] for r in mixture.leaf_shares(
        leaves, 0.9 * sum(size.values()), {"language": mixture.LANGUAGE_WEIGHTS}, 3).collect()}
    spent, seen = Counter(), Counter()
    for r in found.collect():
        spent[r["lang"], r["source"]] += r["mix_tokens"]
        seen[r["doc_id"], r["mix_epoch"]] += 1
    assert max(seen.values()) == 1 and max(e for _, e in seen) <= 2
    for leaf, share in want.items():
        longest = max(len((r[1] or "").split()) for r in rows if (r[2], r[3]) == leaf)
        assert share - longest - 1e-6 <= spent[leaf]
    # What a leaf spends above its share is what others cannot spend on whole documents.
    longest = max(r["mix_tokens"] for r in found.collect())
    assert sum(want.values()) - longest < sum(spent.values()) <= sum(want.values()) + 1e-6
    over = {leaf: spent[leaf] - share for leaf, share in want.items() if spent[leaf] > share + 1e-6}
    assert sum(over.values()) <= sum(max(0, share - spent[leaf]) for leaf, share in want.items()) + 1e-6
    assert mixture.mix(docs.limit(0)).count() == 0


def test_used_up_leaf_with_the_lowest_place(spark):
    """A source read in all epochs whose document comes in the first slice of the order."""
    place = F.xxhash64(F.lit(mixture.SEED), F.lit(2).cast("long"), "id", F.xxhash64(F.lit("a b")))
    lowest = spark.range(100_000).where(F.shiftright(place, 64 - mixture.SLICE_BITS) == -(1 << mixture.SLICE_BITS - 1)).first()[0]
    rows = [(lowest, "a b", "en", "rare", "x"), *((-i, "c d e", "en", "web", "x") for i in range(1, 50))]
    found = mixture.mix(spark.createDataFrame(rows, SCHEMA), max_epochs=2).where("source = 'rare'").collect()
    assert sorted(r["mix_epoch"] for r in found) == [0, 1]


def test_sources_of_one_document_spend_the_budget(spark):
    """No source's share holds its only document, and one document is longer than most budgets."""
    rng = random.Random(7)
    rows = [(i, "w " * rng.randrange(20, 40), "en" if i % 2 else "de", f"host{i}", "x") for i in range(300)]
    rows.append((300, "long " * 3000, "en", "host300", "x"))
    total = sum(len(r[1].split()) for r in rows)
    for share in (0.1, 0.5):
        found = mixture.mix(spark.createDataFrame(rows, SCHEMA), share, {"language": {"en": 1.0}}, max_epochs=1).collect()
        spent = Counter()
        for r in found:
            spent[r["lang"]] += r["mix_tokens"]
        assert len({r["doc_id"] for r in found}) == len(found)
        longest = max(r["mix_tokens"] for r in found)
        assert share * total - longest < sum(spent.values()) <= share * total
        if share == 0.1:
            assert abs(spent["en"] - spent["de"]) <= 2 * longest


def test_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([(i, "a b c", "en", "web", 7, 8, 9) for i in range(20)],
                                 "doc_id long, text string, lang string, source string, mix_tokens int, mix_language int, mix_row int")
    found = mixture.mix(docs, 1.0)
    assert found.columns == [c for c in docs.columns if c != "mix_tokens"] + ["mix_epoch", "mix_tokens"]
    assert {(r["mix_tokens"], r["mix_language"], r["mix_row"]) for r in found.collect()} == {(3, 8, 9)}
