"""Invariants of the cohort run on a real extract, and properties of its
plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.functions.quantiles import exact_quantiles
from cohortkit.operators import standardize as st
from cohortkit.plans import cohort


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedup_is_idempotent_and_ignores_partitioning(spark, folder):
    run = cohort.CohortRun.from_folder(spark, folder)
    latest = run.latest
    again = st.latest_per_key(latest, ["patient_id"], st.latest_procedure_order())
    shuffled = st.latest_per_key(run.procedures.repartition(17), ["patient_id"], st.latest_procedure_order())
    assert _same(latest, again) and _same(latest, shuffled)


def test_quantiles_ignore_partitioning(spark, folder):
    procs = cohort.CohortRun.from_folder(spark, folder).procedures
    a = exact_quantiles(procs, "surgical_duration_min", [0.25, 0.75], by=["joint_type"])
    b = exact_quantiles(procs.repartition(13, "hospital_id"), "surgical_duration_min", [0.25, 0.75],
                        by=["joint_type"])
    assert _same(a, b)


def test_clean_and_quarantine_partition_the_features(spark, folder):
    run = cohort.CohortRun.from_folder(spark, folder, materialize=True)
    assert _same(run.clean.unionByName(run.quarantine), run.features)
    ledger = {r["step"]: r for r in run.ledger.collect()}
    assert all(r["matched_both"] + r["left_only"] == r["left_rows"] for r in ledger.values())
    assert ledger[2]["output_rows"] == run.features.count()


def test_plans_have_no_python_udfs_and_building_runs_no_job(spark, folder):
    run = cohort.CohortRun.from_folder(spark, folder)      # reads configuration and schemas
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup())
    outputs = [run.summary, run.report, run.imputed, run.ledger]
    assert len(tracker.getJobIdsForGroup()) == before
    for df in outputs:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert outputs[0].where(F.col("n_count") > 0).count() > 0


def test_empty_feeds_give_empty_results(spark, data_dir, tmp_path):
    from cohortkit.plans import audits, build
    src = f"{data_dir}/sf0.001"
    empty = str(tmp_path / "empty")
    for t in ("column_mappings", "value_mappings", "contract_rules"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{empty}/{t}.parquet")
    for t in ("src_procedures", "src_readmissions", "src_patients"):
        spark.read.parquet(f"{src}/{t}.parquet").limit(0).write.parquet(f"{empty}/{t}.parquet")
    assert cohort.flagship_summary(spark, empty).count() == 0
    assert cohort.cohort_features(spark, empty).count() == 0
    ledger = cohort.cohort_ledger(spark, empty).collect()
    assert [(r["left_rows"], r["output_rows"], r["unmatched_pct"]) for r in ledger] == [(0, 0, 0.0), (0, 0, 0.0)]
    report = cohort.cohort_report(spark, empty).collect()
    assert len(report) == 5 and report[0]["total"] == "0 (100.0%)" and report[0]["hip"] == "--"
    fences = cohort.duration_fences(spark, empty).first()
    assert fences["n_values"] == 0 and fences["q1"] is None and fences["n_below"] == 0
    assert audits.column_completeness(spark, empty).where("missing_pct IS NOT NULL").count() == 0
    assert build.cohort_build(spark, empty).count() == 0
