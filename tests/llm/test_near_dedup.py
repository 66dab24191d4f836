"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from cohortkit.llm import near_dedup, shingles

SCHEMA = "doc_id long, text string, node string"


def brute_force(rows):
    def words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    sets = []
    for _, text, *_ in rows:
        w = words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return {row[0]: (len(s), lowest[g]) for row, s, g in zip(rows, sets, group)}


def edited_copies(seed=3):
    """Made-up texts with copies of one to many changed words."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(900)]
    rows = [(0, None, "x"), (1, "", "x"), (2, " \n\t", "x"), (3, "Same few", "x"), (4, "same FEW", "x"), (5, "É a", "x"),
            (6, "é a", "x"), (7, "long " * 30_000, "x")]
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([5, 12, 60, 150]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy), "x"))
    rng.shuffle(rows)
    return rows


def test_groups_match_all_pairs(spark):
    rows = edited_copies()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = brute_force(rows)
    for block in (near_dedup.BLOCK_SHINGLES, 500):
        found = near_dedup.near_duplicates(docs, block).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {lowest for _, lowest in want.values()}


def test_clusters_cut_into_blocks_match_all_pairs(spark, monkeypatch):
    """Without shared members, most links cross blocks and are found later."""
    monkeypatch.setattr(near_dedup, "ANCHORS", 0)
    rows = edited_copies(seed=4)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), 150).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(rows)


def test_rows_grow_with_the_group(spark):
    """One connected part never meets itself: twice the group, about twice the rows."""
    def rows(n):
        members = spark.range(n).select(
            F.col("id").alias("node"), F.when(F.col("id") < 10, F.col("id")).otherwise(10).alias("root"),
            F.lit(100).cast("long").alias("n_shingles"), F.array(F.lit(1).cast("long")).alias("keys"))
        return near_dedup.open_meetings(members, 2_000).count()

    assert rows(4_000) < 2.2 * rows(2_000)


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "a b c d e f g"), (9, "a b c d e f g"), (9, "a b c d e f g"), (9, "other words here"), (None, None)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 5 and {r["component_id"] for r in found if r["n_shingles"] == 3} == {9}
    assert near_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a = rng.integers(0, 1 << 16, (near_dedup.CHUNKS, near_dedup.SLOTS), dtype=np.uint64)
        b = a.copy().ravel()
        b[rng.choice(b.size, 2 * near_dedup.CHUNKS - 1, replace=False)] ^= np.uint64(1)
        assert set(near_dedup.index_keys(a)) & set(near_dedup.index_keys(b.reshape(a.shape)))


def test_linking_pairs_of_a_dense_group():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 40, 100, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(100) < 0.1, rng.integers(0, 1 << 40, 100, dtype=np.uint64), base))
            for _ in range(120)]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                group = [group[j] if g == group[i] else g for g in group]
    links = near_dedup.linking_pairs(sets)
    assert len(links) == len(sets) - len(set(group))
    assert all(group[i] == group[j] for i, j in links)


def test_shingles_of_short_texts():
    assert len(shingles.shingle_set("one two")) == 1 and not len(shingles.shingle_set(None))
    assert not np.array_equal(shingles.shingle_set("one two"), shingles.shingle_set("two one"))
