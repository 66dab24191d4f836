"""Token ids against the tokenizer on whole texts, and exact round trips."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.llm import tokens

PIECES = ["a", "Ab", " ", "  ", "\n", "\t", "\xa0", "\u2003", "\x1c", "'s", "'", "\xe9", "\u65e5\u672c", "12", "\xbd", "...",
          "\U0001f642", "\u0301", "\u200b"]


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.read_ranks(os.path.join(folder, tokens.RANK_FILE))


def test_chunks_do_not_change_ids(ranks, monkeypatch):
    whole, rng = tokens.encodings(ranks)[0], random.Random(7)
    monkeypatch.setattr(tokens, "LONG_BLANKS", tokens.re.compile(f"[{tokens.WHITE}]{{3,}}"))
    monkeypatch.setattr(tokens.chunks, "__defaults__", (5,))
    for _ in range(3000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(40)))
        assert tokens.encode_text(text, ranks).tolist() == whole.encode_ordinary(text), repr(text)


def test_round_trip(spark, ranks):
    rng = random.Random(8)
    texts = [None, "", " ", "<|endoftext|>", " " * 2_000_000 + "x", "x" + "\n" * 1_500_000, "ab" * 300_000, "word " * 200_000]
    texts += ["".join(rng.choices(PIECES, k=rng.randrange(60))) for _ in range(200)] + ["same", "same"]
    rows = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    found = tokens.decode(tokens.encode(rows, ranks), ranks).select("doc_id", F.size("token_ids").alias("n"), "decoded").collect()
    assert {r["doc_id"]: bytes(r["decoded"]) for r in found} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert [r["n"] for r in found if r["doc_id"] < 2] == [0, 0]
    assert tokens.encode(rows.limit(0), ranks).count() == 0
