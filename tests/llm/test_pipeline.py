"""The whole pipeline on a small extract: each stage only drops documents, and
known copies and leaks are gone."""

import corpus_pipeline


def test_stages_follow_each_other(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    left, sizes = docs, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.materialize(stage(spark, left, folder), "stage")
        assert left.columns == docs.columns
        sizes.append(left.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    texts = [r["text"] for r in left.collect()]
    assert len(set(texts)) == len(texts) and not any(i in t for t in texts for i in items)
    mixed = corpus_pipeline.STAGES[-1][1](spark, left, folder)
    assert {r["doc_id"] for r in mixed.select("doc_id").collect()} <= {r["doc_id"] for r in left.select("doc_id").collect()}
