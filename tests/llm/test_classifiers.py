"""Toxicity and language models on held-out, made-up documents."""

import random

import pytest

from cohortkit.llm import corpus, language, toxicity

SYLLABLES = {"aa": "ka lo mi ne ru ta", "bb": "sch ung ein ver lich zu", "cc": "eau oir que les ou é"}


def made_up(rng, lang, words=60):
    parts = SYLLABLES[lang].split()
    return [rng.choice(parts) + rng.choice(parts) + rng.choice(parts) for _ in range(words)]


@pytest.fixture(scope="module")
def rows():
    """Toxic texts have a few made-up insults among ordinary words."""
    rng = random.Random(4)
    out = []
    for i in range(400):
        lang, words = rng.choice(list(SYLLABLES)), None
        words, toxic = made_up(rng, lang), int(i % 4 == 0)
        for _ in range(5 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["blorgface", "snivelwit", "grumbledolt"]))
        out.append((i, " ".join(words), lang, toxic, 0.5))
    return out


def test_toxicity_on_unseen_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, score double")
    model = toxicity.fit(docs.where("doc_id < 250"))
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "ka" * 50_000, 0)], "doc_id long, text string, toxic int")
    scored = toxicity.score(docs.where("doc_id >= 250").select("doc_id", "text", "toxic").union(odd), model, "chance").collect()
    assert sum((r["chance"] >= 0.7) == bool(r["toxic"]) for r in scored) >= 0.95 * len(scored)
    assert all(0 <= r["chance"] <= 1 for r in scored)
    left = toxicity.drop_toxic(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert left.columns == docs.drop("toxic").columns and 280 <= left.count() <= 320


def test_toxicity_without_labels(spark):
    empty = spark.createDataFrame([], "text string, toxic int")
    docs = spark.createDataFrame([("some text",), (None,)], "text string")
    assert {r["score"] for r in toxicity.score(docs, toxicity.fit(empty)).collect()} == {0.5}


def test_language_of_unseen_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found int, score double")
    model = language.fit(docs.where("doc_id < 250").union(
        spark.createDataFrame([(500, None, "aa", 0, 0.5), (501, "x", None, 0, 0.5)], docs.schema)))
    odd = spark.createDataFrame([(-1, None, "und", 0, 0.5), (-2, "", "und", 0, 0.5), (-3, "12 ***", "und", 0, 0.5)], docs.schema)
    found = language.predict(docs.where("doc_id >= 250").union(odd), model).collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.99 * len(found)
    assert all(r["lang_pred"] == "und" and r["lang_score"] == 0 for r in found if r["doc_id"] < 0)
    assert all(r["score"] == 0.5 and r["found"] in (0, 1) for r in found)
    assert language.predict(docs, language.fit(docs.limit(0))).where("lang_pred = 'und'").count() == len(rows)


def test_samples_keep_rare_labels_and_no_copies(spark):
    """One text fills most rows, and one label has few."""
    rows = [("copied", "en")] * 5000 + [(f"text {i}", "en") for i in range(5000)] + [(f"rare {i}", "is") for i in range(20)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    found = [tuple(r) for r in corpus.bounded_sample(labelled, "lang", 500).collect()]
    assert len(set(found)) == len(found) and 400 < len(found) < 600
    assert sum(lang == "is" for _, lang in found) == 20
    assert corpus.bounded_sample(labelled, "lang", 6000).count() == 5021
    assert corpus.bounded_sample(labelled.limit(0), "lang", 500).count() == 0


def test_samples_by_key_shuffle_no_other_text(spark):
    """Labels in a table of their own; an id may stand for two texts, and texts repeat."""
    rows = [(i, "copied") for i in range(3000)] + [(i, f"text {i}") for i in range(2900, 8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(7990).selectExpr("id as doc_id", "int(id >= 7970) as toxic")
    sample = corpus.bounded_sample_by_key(docs, labels, "doc_id", "toxic", 500)
    found = [tuple(r) for r in sample.collect()]
    assert len(set(found)) == len(found) and 400 < len(found) < 600 and sum(toxic for _, toxic in found) == 20
    assert "SortMergeJoin" not in sample._jdf.queryExecution().executedPlan().toString()
    assert corpus.bounded_sample_by_key(docs, labels, "doc_id", "toxic", 9000).count() == 5091
    assert corpus.bounded_sample_by_key(docs, labels.limit(0), "doc_id", "toxic", 500).count() == 0
