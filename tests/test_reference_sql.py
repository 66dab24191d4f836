"""The core cohort jobs agree with the DuckDB reference SQL on a real
extract (sf0.01)."""

from __future__ import annotations

from dataclasses import replace

import pytest

from cohortkit import config
from cohortkit.plans import audits, build, cohort, models
from cohortkit.plans.audits_sql import REFERENCE_SQL as AUDIT_SQL
from cohortkit.plans.cohort_sql import REFERENCE_SQL
from tests.conftest import plain, rows_equal

JOBS = {
    "cohort_build": build.cohort_build,
    "cohort_incremental_refresh": build.cohort_incremental_refresh,
    "cohort_export": build.cohort_export,
    "cohort_report": cohort.cohort_report,
    "bmi_age_regression": models.bmi_age_regression,
    "standardize_procedures": cohort.standardize_procedures_job,
    "standardize_readmissions": cohort.standardize_readmissions_job,
    "standardize_patients": cohort.standardize_patients_job,
    "latest_procedure_per_patient": cohort.latest_procedure_per_patient,
    "dedup_audit": cohort.dedup_audit,
    "preview_latest": cohort.preview_latest,
    "cohort_features": cohort.cohort_features,
    "conform_features": cohort.conform_features,
    "cohort_clean": cohort.cohort_clean,
    "cohort_quarantine": cohort.cohort_quarantine,
    "cohort_imputed": cohort.cohort_imputed,
    "cohort_ledger": cohort.cohort_ledger,
    "validation_counts": cohort.validation_counts,
    "rule_failures": cohort.rule_failures,
    "quarantine_reasons": cohort.quarantine_reasons,
    "stratum_medians": cohort.stratum_medians,
    "global_median": cohort.global_median,
    "duration_outliers": cohort.duration_outliers,
    "duration_fences": cohort.duration_fences,
    "duration_quartiles_by_hospital": audits.duration_quartiles_by_hospital,
    "join_type_ledger": cohort.join_type_ledger,
    "procedures_without_patient": cohort.procedures_without_patient,
    "readmit_label_counts": cohort.readmit_label_counts,
    "bmi_box_stats": cohort.bmi_box_stats,
    "age_duration_density": cohort.age_duration_density,
    "bmi_box_fliers": cohort.bmi_box_fliers,
    "age_duration_points": cohort.age_duration_points,
    "hospital_cohort_summary": cohort.hospital_cohort_summary,
    "cohort_share": cohort.cohort_share,
    "stratum_summary": cohort.stratum_summary,
    "flagship_summary": cohort.flagship_summary,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, con, folder, name):
    expected = [tuple(plain(v) for v in r) for r in con.execute(REFERENCE_SQL[name]).fetchall()]
    df = JOBS[name](spark, folder)
    actual = [tuple(plain(v) for v in r) for r in df.collect()]
    rows_equal(actual, expected, tol=1e-9)


@pytest.mark.parametrize("name", ["flagship_summary", "cohort_report", "bmi_box_stats", "hospital_cohort_summary"])
def test_summaries_write_one_table_of_needed_columns(spark, con, folder, name, monkeypatch):
    monkeypatch.setattr(cohort, "_STAGE_TABLES", {})
    actual = [tuple(plain(v) for v in r) for r in JOBS[name](spark, folder).collect()]
    rows_equal(actual, [tuple(plain(v) for v in r) for r in con.execute(REFERENCE_SQL[name]).fetchall()], tol=1e-9)
    [path] = cohort._STAGE_TABLES.values()
    assert set(spark.read.parquet(path).columns) <= {"joint_type", "hospital_id", *cohort.MEASURES}


def test_large_value_mappings_are_joined_as_a_table(spark, con, folder, monkeypatch):
    loaded = config.load_config(spark, folder)
    monkeypatch.setattr(config, "MAX_CONFIG_ROWS", 1)
    tables = spark.read.parquet(f"{folder}/value_mappings.parquet")
    maps = config._value_maps(tables)
    assert maps and all(m.table is not None for m in maps)
    monkeypatch.setattr(cohort, "load_config", lambda s, f: replace(loaded, value_maps=maps))
    monkeypatch.setattr(audits, "load_config", cohort.load_config)
    monkeypatch.setattr(cohort, "_STAGE_TABLES", {})
    for job in (cohort.cohort_share, audits.unmapped_codes):
        expected = con.execute({**REFERENCE_SQL, **AUDIT_SQL}[job.__name__]).fetchall()
        rows_equal([tuple(plain(v) for v in r) for r in job(spark, folder).collect()],
                   [tuple(plain(v) for v in r) for r in expected], tol=1e-9)
