"""Approximate item search against a plain edit-distance table."""

import random

from cohortkit.llm import decontaminate as d


def least_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(rng, text, edits):
    for _ in range(edits):
        k = rng.randrange(len(text))
        text = text[:k] + rng.choice(["", "x", text[k] + "y"]) + text[k + 1:]
    return text


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choice("abcd") for _ in range(rng.randrange(5, 90)))
        text = "".join(rng.choice("abcd") for _ in range(rng.randrange(0, 60))) + edited(rng, item, 3)
        assert d.closest_end(item, text)[0] == least_distance(item, text)


def test_finds_all_passages_within_the_budget(spark):
    """Made-up items hidden in made-up documents with a known number of edits."""
    rng = random.Random(2)
    letters = "abcdefghij klmnop"
    items = [(i, "Q" + "".join(rng.choice(letters) for _ in range(rng.choice([30, 120, 300]))) + "z") for i in range(30)]
    rows = [(-1, None, "a"), (-2, "", "a"), (-3, "b" * 100_000, "a")]
    for n in range(90):
        i, item = rng.choice(items)
        inside = edited(rng, item, rng.choice([0, 1, 3, 6, 9]))
        rows.append((n, "".join(rng.choice(letters) for _ in range(60)) + inside + " tail", "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string").repartition(3)
    bench = spark.createDataFrame(items + [(50, None), (51, " \n"), (52, items[0][1])], "item_id long, text string")
    norm = {i: d.normalise(t) for i, t in items}
    want = {(r[0], i) for r in rows if r[0] >= 0 for i, t in norm.items()
            if least_distance(t, d.normalise(r[1])) <= d.edit_budget(len(t))}
    for chars in (d.BLOCK_CHARS, 700):
        found = d.find_leaks(docs, bench, "hits", chars).collect()
        assert {(r["doc_id"], h["item_id"]) for r in found for h in r["hits"]} == want
    for r in found:
        for h in r["hits"]:
            passage = d.normalise(r["text"])[h["start"]:h["end"]]
            assert least_distance(norm[h["item_id"]], passage) == h["distance"]
    left = d.drop_leaks(docs, bench)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {r[0] for r in rows} - {doc for doc, _ in want}
    assert d.drop_leaks(docs, bench.limit(0)).count() == len(rows)


def test_finds_short_items_between_words(spark):
    """Made-up items of 1 to 23 characters, inside longer words and on their own."""
    items = ["What is 17 times 23?", "short", "7", "(a) or (b)?", "three words in one row"[:23]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = {f"Say {t} Or{t.strip('?()')}not": i for i, t in enumerate(items)} | {f"x{t}x": None for t in ("short", "7", items[4])}
    texts |= {items[0].upper(): 0, "shorts and 17": None, "shortshort short": 1}
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    for r in d.find_leaks(docs, bench).collect():
        assert [h["item_id"] for h in r["leaks"]] == [i for i in [texts[r["text"]]] if i is not None], r
    assert d.drop_leaks(docs.limit(0), bench).count() == 0
