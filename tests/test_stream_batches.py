"""What streams and their tables do in a micro-batch grows with its rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortkit.config import load_config
from cohortkit.operators.upsert import CurrentTable
from cohortkit.sources import feeds, storage
from cohortkit.streaming import jobs


@pytest.fixture
def landing(spark, tmp_path):
    """Two loads of four files each with made-up procedures, a load instant a day; in
    the second load, P5 is loaded again on another day and one row is late."""
    day = dt.datetime(2024, 1, 1)
    for load in (0, 1):
        rows = [(f"P{i}", f"A{i % 3}", "H1", f"{day + dt.timedelta(i):%Y-%m-%d}", 10, 60.0, day + dt.timedelta(i, 3600))
                for i in range(20 * load, 20 * load + 20)]
        if load:
            rows += [("P5", "A2", "H1", "2024-02-20", 10, 61.0, day + dt.timedelta(60)),
                     ("P99", "A2", "H1", "2024-01-02", 10, 61.0, day + dt.timedelta(61))]
        path = str(tmp_path / f"landing/b{load}")
        spark.createDataFrame(rows, feeds.SCHEMAS[feeds.PROCEDURES]).repartitionByRange(4, "loaded_at").write.parquet(path)
    storage.date_files(spark, [str(tmp_path / f"landing/b{load}") for load in (0, 1)])
    return str(tmp_path / "landing/*")


@pytest.fixture
def cfg(spark, data_dir):
    return load_config(spark, f"{data_dir}/sf0.001")


def test_late_rows_take_one_micro_batch_a_load(spark, landing, cfg, tmp_path):
    found = jobs.late_rows_stream(spark, landing, str(tmp_path / "out"), cfg)
    assert len(storage.list_dirs(spark, str(tmp_path / "out/maxdate"), jobs.EPOCH)) == 2
    marks = {(r["procedure_id"], r["loaded_at"].day): (r["watermark"], r["late"]) for r in found.collect()}
    assert len(marks) == 42 and [k for k, (_, late) in marks.items() if late] == [("P99", 2)]
    assert marks["P0", 1] == (None, False) and marks["P20", 21] == (dt.date(2024, 1, 13), False)


def test_daily_volume_follows_a_correction_in_a_later_load(spark, landing, cfg, tmp_path):
    counts = {r["procedure_date"]: r["n_procedures"] for r in
              jobs.daily_volume_stream(spark, landing, str(tmp_path / "out"), cfg).collect()}
    assert dt.date(2024, 1, 6) not in counts and counts[dt.date(2024, 2, 20)] == 1
    assert sum(counts.values()) == 41
    assert len(storage.list_dirs(spark, str(tmp_path / "out/deltas"), jobs.EPOCH)) == 2


def test_repeats_are_dropped_across_loads(spark, landing, cfg, tmp_path):
    first = spark.read.schema(feeds.SCHEMAS[feeds.PROCEDURES]).parquet(landing)
    first.coalesce(1).write.parquet(str(tmp_path / "landing/b2"))
    store = spark.conf.get(jobs.STATE_STORE)
    assert jobs.dedup_procedures_stream(spark, landing, str(tmp_path / "out"), cfg).count() == 42
    assert spark.conf.get(jobs.STATE_STORE) == store


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    root = str(tmp_path / "t")
    table = CurrentTable(spark, root, "k", [F.col("v").desc()], ["k", "v"])
    table.merge("all", spark.range(50_000).select(F.col("id").alias("k"), F.xxhash64("id").alias("v")))
    large = storage.size(spark, root)
    for batch in range(4):
        table.merge(f"{batch}", spark.range(batch, batch + 2).select(F.col("id").alias("k"), F.lit(2**63 - 9 + batch).alias("v")))
    assert storage.size(spark, root) < 1.5 * large and os.path.isdir(root)
    assert table.current().count() == 50_000
    newest = table.current(keys=spark.range(6).select(F.col("id").alias("k"))).orderBy("k").collect()
    assert [r["v"] - 2**63 + 9 for r in newest[:5]] == [0, 1, 2, 3, 3]


def test_batches_that_outgrow_the_table_are_folded_into_it(spark, tmp_path):
    root = str(tmp_path / "t")
    table = CurrentTable(spark, root, "k", [F.col("v").desc()], ["k", "v"])
    for batch in range(9):
        table.merge(f"{batch}", spark.range(1000).select(F.col("id").alias("k"), F.lit(batch).alias("v")))
    assert 2 < len(storage.list_dirs(spark, root, storage.VERSION_PREFIX)) < 9
    assert table.current().groupBy("v").count().collect() == [(8, 1000)]
