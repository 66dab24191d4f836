"""Exact deduplication against a dictionary of texts."""

import hashlib

import pyarrow as pa
from pyspark.sql import functions as F

from cohortkit.llm import exact_dedup
from cohortkit.llm.corpus import ARROW_ROWS

SCHEMA = "doc_id long, text string, key string, rows long"


def sample(spark):
    rows = [(i, f"text {i % 7}", "a", i) for i in range(60)]
    rows += [(100, None, None, 1), (101, "", "b", 2), (None, "text 1", "c", 3), (None, "alone", "d", 4),
             (102, "x" * 200_000, "e", 5), (103, "x" * 200_000, "e", 6), (104, "Text 1", "f", 7),
             (105, "twice", "g", 8), (105, "twice", "g", 8)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def expected_groups(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return {t: (max((i for i in ids if i is not None), default=None), len(ids)) for t, ids in groups.items()}


def test_groups_match_a_dictionary(spark):
    rows, docs = sample(spark)
    found = exact_dedup.copy_groups(docs).collect()
    want = {hashlib.sha256(t.encode()).hexdigest(): g for t, g in expected_groups(rows).items()}
    assert len(found) == len(rows)
    assert {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in found} == want
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(want) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_colliding_keys_are_told_apart_by_their_bytes(spark):
    rows, docs = sample(spark)
    found = exact_dedup.distinct_texts(docs, bucket_bytes=64, key=lambda t: F.length(t).cast("long")).collect()
    assert {r["text"]: (r["id"], r["rows"]) for r in found} == expected_groups(rows)
    assert len(found) == len(expected_groups(rows))


def test_chains_go_on_across_batches(spark):
    rows, docs = sample(spark)
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, 3)
    try:
        found = exact_dedup.distinct_texts(docs, ["key"], key=lambda t: F.length(t).cast("long")).collect()
    finally:
        spark.conf.set(ARROW_ROWS, before)
    assert {r["text"]: (r["id"], r["rows"]) for r in found} == expected_groups(rows)
    assert len(found) == len(expected_groups(rows))


def test_common_text_leaves_an_input_partition_once():
    texts = [t for i in range(3_000) for t in ("common", f"text {i}", "common")]
    table = pa.table({"key": [hash(t) for t in texts], "id": range(len(texts)), "text": texts,
                      "rows": pa.array([1] * len(texts), pa.int64()), "row": [{"none": 0}] * len(texts)})
    for held_bytes, most in ((1 << 20, 1), (0, 90)):
        found = pa.Table.from_batches(exact_dedup.combine_batches(iter(table.to_batches(100)), held_bytes)).to_pylist()
        common = [r for r in found if r["text"] == "common"]
        assert len(common) == most and sum(r["rows"] for r in common) == 6_000
        assert max(r["id"] for r in common) == len(texts) - 1 and len(found) == 3_000 + most


def test_survivors_keep_their_own_columns(spark):
    rows, docs = sample(spark)
    left = exact_dedup.drop_copies(docs)
    assert left.schema.names == docs.schema.names
    found = {tuple(r) for r in left.collect()}
    assert found <= set(rows) and len(found) == left.count() == len(expected_groups(rows))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.copy_groups(docs).count() == 0 and exact_dedup.drop_copies(docs).count() == 0


def test_directory_splits_only_overfull_buckets():
    starts = exact_dedup.double_directory({0: 10, 1: 10, 2: 1, 9: 50}, 4, 12)
    assert starts == [0, 1, 2, 4, 8, 9, 10, 12]
