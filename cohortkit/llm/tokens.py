"""Byte-level BPE token ids of texts, and texts from token ids.

The vocabulary is a local rank file, one Base64 token and its rank per line.
The driver reads it and ships its bytes with the tasks, so executors need no copy.

Long texts are cut before the tokenizer sees them, only where every split
pattern match ends anyway: between a character and the white space after it.
White space runs that are too long for the pattern's lookahead are matched here.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.corpus import read_table, text_or_empty

RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_RANK_BYTES = 64 << 20
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16                 # characters
LONG_BLANK = 1 << 12

# Unicode's White_Space, which the split pattern calls \s.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BOUNDARY = re.compile(f"(?<=[^{WHITE}])[{WHITE}]")
LONG_BLANKS = re.compile(f"[{WHITE}]{{{LONG_BLANK},}}")


def read_ranks(path: str) -> bytes:
    """The rank file's bytes; a file too large to ship with tasks is an error."""
    if os.path.getsize(path) > MAX_RANK_BYTES:
        raise ValueError(f"{path} is larger than {MAX_RANK_BYTES} bytes; not a rank file")
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encodings(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The tokenizer, and one that takes a whole white space run as one match."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, ranks.splitlines()))}
    return (tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={}),
            tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=tokens, special_tokens={}))


def chunks(text: str, size: int = CHUNK) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters.  One that has no white
    space after a word further on stays whole."""
    start = 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str, ranks: bytes) -> np.ndarray:
    words, blanks = encodings(ranks)
    ids: list[int] = []
    for chunk in chunks(text):
        start = 0
        for run in LONG_BLANKS.finditer(chunk):
            # The last blank before a word belongs to the word's own match.
            end = run.end() - (run.end() < len(chunk))
            ids += words.encode_ordinary(chunk[start:run.start()])
            ids += blanks.encode_ordinary(chunk[run.start():end])
            start = end
        ids += words.encode_ordinary(chunk[start:])
    return np.array(ids, dtype=np.int32)


def ids_of(array: pa.ListScalar) -> np.ndarray:
    return np.array([], dtype=np.int32) if array.values is None else array.values.to_numpy(zero_copy_only=False)


def encode(docs: DataFrame, ranks: bytes, column: str = "token_ids") -> DataFrame:
    """``docs`` with the array ``column`` of its ``text``'s token ids, without
    special tokens.  NULL text counts as empty and has no ids; a column of that
    name is replaced."""
    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        ids = [encode_text(t.as_py(), ranks) for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else np.array([], dtype=np.int32))

    return docs.withColumn(column, token_ids(text_or_empty()))


def decode(rows: DataFrame, ranks: bytes, ids: str = "token_ids", column: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that the token ids stand for.  They are not text yet,
    since a cut between tokens can fall inside a character.  NULL gives no bytes."""
    @F.arrow_udf("binary")
    def raw_bytes(arrays: pa.Array) -> pa.Array:
        words = encodings(ranks)[0]
        return pa.array([words.decode_bytes(ids_of(a).tolist()) for a in arrays], pa.binary())

    return rows.withColumn(column, raw_bytes(ids))


def ids_digest(column: str) -> Column:
    """SHA-256 of token ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("string")
    def digest(arrays: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(ids_of(a).astype("<u4").tobytes()).hexdigest() for a in arrays], pa.string())

    return digest(column)


def document_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Every document of a corpus folder encoded and decoded again: ``doc_id``,
    ``n_tokens`` and digests of the ids and of the decoded bytes.  Without
    ``rank_file``, the vocabulary is the one in the folder ``TOKENIZER_DIR`` names."""
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode(docs, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), ids_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
