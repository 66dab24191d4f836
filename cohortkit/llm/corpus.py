"""Reading the corpus tables and settings shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortkit.session import materialize

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_PER_BATCH = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder.

    Also keeps the batches handed to Python at ``ROWS_PER_BATCH`` rows, since
    documents can be long; a smaller setting of the session stays.
    """
    if int(spark.conf.get(ARROW_ROWS)) > ROWS_PER_BATCH:
        spark.conf.set(ARROW_ROWS, ROWS_PER_BATCH)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def id_remainder(column: str, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``: a fixed split of
    rows into folds.  A NULL id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(modulus))


def _highest_hashes(hashes: DataFrame, label: str, max_rows: int) -> DataFrame:
    """One row per label of ``hashes``, which have ``label`` and ``order``, with the highest
    ``order`` that a sample of about ``max_rows`` takes: a tenth of it is dealt evenly over
    the labels, so rare ones stay in it at any size; the rest follows their frequency."""
    counts = {r[label]: r["n"] for r in hashes.select(label, "order").distinct()
              .groupBy(label).agg(F.count("*").alias("n")).collect()}
    total, highest = sum(counts.values()), []
    for value, n in counts.items():
        share = 1.0 if total <= max_rows else min(1.0, max_rows * (0.1 / len(counts) / n + 0.9 / total))
        highest.append((value, min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))))
    return hashes.sparkSession.createDataFrame(highest, StructType([hashes.schema[label], StructField("highest", LongType())]))


def bounded_sample(rows: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Different texts of ``rows``, which have ``text`` and ``label``: all if there
    are at most ``max_rows``, else about so many, those with the lowest hashes."""
    order = F.xxhash64("text", label)
    limits = _highest_hashes(rows.select(label, order.alias("order")), label, max_rows)
    return rows.join(F.broadcast(limits), label).where(order <= F.col("highest")).select("text", label).distinct()


def bounded_sample_by_key(rows: DataFrame, labels: DataFrame, key: str, label: str, max_rows: int) -> DataFrame:
    """Like ``bounded_sample`` where the labels are in a table of their own, one for each
    ``key``.  Only hashes meet the labels; texts are read again for the sampled keys, so
    no other text is shuffled."""
    text_hash = F.xxhash64("text")
    hashes = materialize(rows.select(key, text_hash.alias("hash")).join(labels.select(key, label), key)
                         .select(key, label, "hash", F.xxhash64("hash", label).alias("order")), "text-hashes")
    limits = _highest_hashes(hashes, label, max_rows)
    # One row per sampled text, so about max_rows.
    taken = (hashes.join(F.broadcast(limits), label).where(F.col("order") <= F.col("highest"))
             .groupBy(label, "hash").agg(F.min(key).alias(key)))
    return rows.join(F.broadcast(taken), key).where(text_hash == F.col("hash")).select("text", label).distinct()
