"""Written state survives stops, late batches and changed inputs."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit.config import Rule
from cohortkit.functions.sequences import with_previous, with_running_sum
from cohortkit.operators.contract import check_isin, check_range
from cohortkit.operators.upsert import CurrentTable
from cohortkit.plans import approx, build, cohort
from cohortkit.session import work_root
from cohortkit.sources import storage


def test_batches_merged_out_of_order_stay(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "t"), "k", [F.col("v").desc()], ["k", "v"])
    for batch in ("2022", "2023", "2021", "2020", "2024"):
        assert table.merge(batch, spark.createDataFrame([(int(batch), 1), (0, int(batch))], "k int, v int"))
    assert not table.merge("2021", spark.createDataFrame([(9, 9)], "k int, v int"))
    assert {tuple(r) for r in table.current().collect()} == {(0, 2024), *((y, 1) for y in range(2020, 2025))}


def test_sequences_with_unrelated_columns_equal_a_window(spark):
    df = spark.range(400_000).select(F.lit(1).alias("k"), F.xxhash64("id").alias("o"), (F.col("id") % 7).alias("v"),
                                     F.repeat(F.lit("x"), 20).alias("extra"), F.col("id").alias("other"))
    w = Window.partitionBy("k").orderBy("o")
    for found, plain in ((with_running_sum(df, "k", ["o"], F.col("v"), "s"), F.sum("v").over(w)),
                         (with_previous(df, "k", ["o"], ["v"], prefix="prev_").withColumnRenamed("prev_v", "s"), F.lag("v").over(w))):
        want = df.select(F.col("other").alias("id2"), plain.alias("want"))
        assert found.join(want, F.col("other") == F.col("id2")).where("not (s <=> want)").count() == 0


def test_sample_does_not_depend_on_partitions(spark):
    df = spark.range(20_000).select((F.col("id") % 5000).alias("a"), F.lit("x").alias("b"))
    samples = [sorted(map(tuple, approx.stratified_sample(df.repartition(n), 0.05, 3).collect())) for n in (2, 7)]
    assert samples[0] == samples[1] and 800 < len(samples[0]) < 1200


def test_null_in_an_allowed_list_loses_no_row(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    assert [r[0] for r in df.select(check_isin(F.col("c"), ["a", None])).collect()] == [True, False, True]


def test_fingerprint_sees_files_inside_a_folder(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).coalesce(1).write.parquet(path)
    before = storage.fingerprint(spark, [path])
    spark.range(3).coalesce(1).write.mode("append").parquet(path)
    assert storage.fingerprint(spark, [path]) != before


def test_jobs_publish_what_they_return(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job, table in ((cohort.standardize_patients_job, "patients"), (cohort.cohort_clean, "clean"),
                       (cohort.quarantine_reasons, "reasons")):
        returned = job(spark, folder)
        path = storage.latest_version(spark, f"{cohort.output_root(spark, 'tables', folder)}/{table}")
        assert path and spark.read.parquet(path).count() == returned.count()


@pytest.fixture
def growing(spark, data_dir, tmp_path):
    """A copy of the smallest extract that grows: first the loads before 2025."""
    folder = tmp_path / "feeds"
    os.makedirs(folder)
    source = f"{data_dir}/sf0.001"
    for name in ("column_mappings", "value_mappings", "contract_rules"):
        shutil.copy(f"{source}/{name}.parquet", folder)

    def land(until):
        for name in ("src_procedures", "src_readmissions", "src_patients"):
            rows = spark.read.parquet(f"{source}/{name}.parquet").where(F.col("loaded_at") < until)
            rows.coalesce(2).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    land("2025-01-01")
    return str(folder), land


def rows(df):
    return sorted(map(str, df.collect()))


def test_refresh_continues_after_any_stop(spark, growing, monkeypatch):
    folder, land = growing
    steps = {"rename": storage.rename, "count": 0}

    def stopping(limit):
        def rename(*args):
            steps["count"] += 1
            if steps["count"] > limit:
                raise InterruptedError
            steps["rename"](*args)
        return rename

    for limit in (1, 3, 2, 4, 3):                  # every run gets a little further, then stops
        steps["count"] = 0
        monkeypatch.setattr(storage, "rename", stopping(limit))
        try:
            build.cohort_incremental_refresh(spark, folder)
        except InterruptedError:
            pass
    monkeypatch.setattr(storage, "rename", steps["rename"])
    assert rows(build.cohort_incremental_refresh(spark, folder)) == rows(build.cohort_build(spark, folder))

    def batches():
        root = f"{work_root(spark)}/cohortkit/cohort_incremental_refresh"
        return {(d, b) for d in storage.list_dirs(spark, root) for b in storage.list_dirs(spark, f"{root}/{d}/feeds/src_procedures", "batch=")}

    before = batches()
    land("2100-01-01")
    assert rows(build.cohort_incremental_refresh(spark, folder)) == rows(build.cohort_build(spark, folder))
    assert before < batches()


def test_refresh_equals_a_build_after_late_rows_and_new_labels(spark, growing, data_dir):
    """Rows that land after a refresh with the same or an earlier load instant, a batch
    that ends inside one instant and a changed label all reach the refreshed tables."""
    folder, _ = growing
    # One version of each procedure, some as copies, loaded in few instants.
    once = spark.read.parquet(f"{data_dir}/sf0.001/src_procedures.parquet").dropDuplicates(["raw_proc_id"]).withColumn(
        "loaded_at", F.date_trunc("month", "loaded_at"))
    once.union(once.where(F.crc32(F.col("raw_proc_id").cast("binary")) % 9 == 0)).write.parquet(f"{folder}/made-up")
    made_up = spark.read.parquet(f"{folder}/made-up").withColumn("half", F.monotonically_increasing_id() % 2)

    def check():
        refreshed, built = build.cohort_incremental_refresh(spark, folder), build.cohort_build(spark, folder)
        assert rows(refreshed) == rows(built)
        root = f"{work_root(spark)}/cohortkit/cohort_incremental_refresh"
        newest = max((storage.latest_version(spark, f"{root}/{d}/cohort") or "" for d in storage.list_dirs(spark, root)),
                     key=lambda path: path.rsplit("=", 1)[-1])
        for table in build.BUILD_TABLES:
            assert rows(spark.read.parquet(f"{newest}/{table}")) == rows(build.read_build(spark, folder, table)), table

    made_up.where("half = 0").drop("half").write.mode("overwrite").parquet(f"{folder}/src_procedures.parquet")
    check()
    made_up.where("half = 1").drop("half").write.mode("append").parquet(f"{folder}/src_procedures.parquet")
    check()
    spark.read.parquet(f"{data_dir}/sf0.001/value_mappings.parquet").withColumn(
        "label", F.when(F.col("code") == "20", "HIP").otherwise(F.col("label"))).write.mode("overwrite").parquet(f"{folder}/relabelled")
    os.remove(f"{folder}/value_mappings.parquet")
    os.rename(f"{folder}/relabelled", f"{folder}/value_mappings.parquet")
    check()


def test_a_range_without_bounds_only_rejects_nan(spark):
    rule = Rule("x", "Float64", True, "range")
    rule.validate()
    rows = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in rows.select(check_range(rows.x, rule.range_min, rule.range_max)).collect()] == [True, True, False]
