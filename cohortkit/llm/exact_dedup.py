"""Exact deduplication with an extendible-hash index.

Every text has a 64-bit key.  A directory over the leading key bits starts
with one bucket and doubles while a bucket holds more distinct text than its
capacity, so a bucket is always one contiguous range of keys.  Copies are
combined inside each input partition first, so even a text that fills half of
the table leaves a partition about once; what is left travels once to the task
that owns its range.  There, texts with the same key form a chain, and only
equal bytes are merged.  The finished index is written below the shared
working folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.frames import join_null_safe
from cohortkit.llm.corpus import read_table, text_or_empty
from cohortkit.session import materialize

BUCKET_BYTES = 16 << 20
MAX_BUCKETS = 1 << 16
SPARE_BITS = 4          # directory cells per bucket, as bits
HELD_BYTES = 8 << 20    # repeated texts that an input task holds back


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def double_directory(cells: dict[int, int], bits: int, capacity: int) -> list[int]:
    """First cell of every bucket after all needed splits.

    ``cells`` maps a cell (the leading ``bits`` of a key) to its bytes.  A
    bucket over ``capacity`` splits in two halves of its range, which doubles
    the directory where the halves need one bit more than any bucket before.
    A bucket of a single cell stays whole.
    """
    filled = np.zeros(1 << bits, dtype=np.int64)
    for cell, size in cells.items():
        filled[cell] = size
    below = np.concatenate(([0], np.cumsum(filled)))
    starts, open_buckets = [], [(0, 1 << bits)]
    while open_buckets:
        low, high = open_buckets.pop()
        if below[high] - below[low] > capacity and high - low > 1:
            middle = (low + high) // 2
            open_buckets += [(low, middle), (middle, high)]
        else:
            starts.append(low)
    return sorted(starts)


def build_directory(texts: DataFrame, bucket_bytes: int) -> tuple[list[int], int]:
    """Bucket starts and the number of leading bits they are written in.

    Sizes count each key once, so copies never force a split.  Only one sum
    per directory cell reaches the driver, at most ``MAX_BUCKETS`` times
    ``2 ** SPARE_BITS`` of them.
    """
    sizes = materialize(texts.groupBy("key").agg(F.max(F.octet_length("text")).alias("size")), "text-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    capacity = max(bucket_bytes, total // MAX_BUCKETS)
    bits = max(1, int(total // capacity).bit_length()) + SPARE_BITS
    cell = F.shiftrightunsigned("key", 64 - bits)
    cells = {r["cell"]: r["size"] for r in
             sizes.groupBy(cell.alias("cell")).agg(F.sum("size").alias("size")).collect()}
    return double_directory(cells, bits, capacity), bits


def merge_copies(entries: pa.Table) -> pa.Table:
    """One entry per distinct text: the row with the largest id and the number
    of rows it stands for.  Keys that occur once are passed on untouched."""
    keys = entries["key"].to_numpy()
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(count[place] > 1)
    if not len(repeated):
        return entries
    rows = entries["rows"].to_numpy().copy()
    ids, texts = entries["id"], entries["text"]
    stays = np.ones(len(keys), dtype=bool)
    chains: dict[int, list[list]] = {}
    for i in repeated.tolist():
        text, row_id = texts[i].as_py(), ids[i].as_py()
        chain = chains.setdefault(int(keys[i]), [])
        same = next((c for c in chain if c[0] == text), None)
        if same is None:
            chain.append([text, row_id, i])
            continue
        best, other = same[2], i
        if row_id is not None and (same[1] is None or row_id > same[1]):
            best, other = i, same[2]
            same[1:] = [row_id, i]
        rows[best] += rows[other]
        stays[other] = False
    place = entries.schema.get_field_index("rows")
    entries = entries.set_column(place, entries.schema.field(place), pa.array(rows))
    return entries.filter(pa.array(stays))


def combine_batches(batches: Iterator[pa.RecordBatch], held_bytes: int = HELD_BYTES) -> Iterator[pa.RecordBatch]:
    """Merge the copies of an input partition in bounded memory.

    Texts found repeatedly are held back to meet their later copies, the most
    frequent ones first, up to ``held_bytes`` of text.
    """
    held = None
    for batch in batches:
        entries = pa.Table.from_batches([batch])
        entries = merge_copies(entries if held is None else pa.concat_tables([held, entries]).combine_chunks())
        rows = entries["rows"].to_numpy()
        by_rows = np.argsort(-rows, kind="stable")
        size = pc.binary_length(entries["text"]).to_numpy().astype(np.int64)
        stays = np.zeros(len(rows), dtype=bool)
        stays[by_rows] = (rows[by_rows] > 1) & (np.cumsum(size[by_rows]) <= held_bytes)
        yield from entries.filter(pa.array(~stays)).to_batches()
        held = entries.filter(pa.array(stays))
    if held is not None:
        yield from held.to_batches()


def own_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge entries that arrive sorted by key.  The last key of a batch may go
    on in the next one, so its merged chain is held back until then."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        entries = pa.Table.from_batches([batch])
        entries = merge_copies(entries if held is None else pa.concat_tables([held, entries]).combine_chunks())
        last = entries["key"].to_numpy() == entries["key"][-1].as_py()
        yield from entries.filter(pa.array(~last)).to_batches()
        held = entries.filter(pa.array(last))
    if held is not None:
        yield from held.to_batches()


def distinct_texts(docs: DataFrame, carry: list[str] | None = None, bucket_bytes: int = BUCKET_BYTES,
                   key: Callable[[Column], Column] = text_key) -> DataFrame:
    """One row per distinct text: ``id`` (largest ``doc_id`` that has it),
    ``text``, ``rows`` (how many rows have it) and ``row``, a struct of the
    ``carry`` columns of the row that stays.

    NULL text counts as empty, a NULL id is smaller than any other, and of
    rows that agree in id and text one stays.  An empty table gives none.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.struct(F.lit(0).alias("none"))
    entries = docs.select(key(text_or_empty()).alias("key"), F.col("doc_id").alias("id"),
                          text_or_empty().alias("text"), F.lit(1).cast("long").alias("rows"), carried.alias("row"))
    starts, bits = build_directory(entries.select("key", "text"), bucket_bytes)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in combine_batches(batches):
            cells = batch["key"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)
            bucket = np.searchsorted(starts, cells.astype(np.int64), side="right") - 1
            yield batch.append_column("bucket", pa.array(bucket.astype(np.int64)))

    routed = entries.mapInArrow(route, T.StructType([*entries.schema, T.StructField("bucket", T.LongType())]))
    return (routed.repartition("bucket").sortWithinPartitions("bucket", "key").drop("bucket")
            .mapInArrow(own_ranges, entries.schema))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without exact copies: of equal texts the row with
    the largest ``doc_id`` stays, unchanged and with all its columns."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    null_text = "text_was_null"
    while null_text in docs.columns:
        null_text += "_"
    kept = distinct_texts(docs.withColumn(null_text, F.col("text").isNull()), others + [null_text])
    columns = {"doc_id": F.col("id"),
               "text": F.when(~F.col(f"row.{null_text}"), F.col("text"))}
    return kept.select(*[columns.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the row that stays of its
    equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    Of rows that repeat an id together with its text, one is kept.
    """
    digest = F.sha2(F.col("text"), 256).alias("text_sha256")
    index = materialize(distinct_texts(docs).select(digest, F.col("id").alias("keep_id"),
                                                    F.col("rows").alias("group_size")), "text-index")
    repeat = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("doc_id"))
    rows = docs.select("doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256")).withColumn("repeat", repeat)
    return join_null_safe(rows, index, ["text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of a corpus folder."""
    return copy_groups(read_table(spark, folder, "documents"))
