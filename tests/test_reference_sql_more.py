"""Audits, analyses and upserts agree with their DuckDB reference SQL on a
real extract (sf0.01)."""

from __future__ import annotations

import pytest

from cohortkit.plans import analytics, audits, build
from cohortkit.plans.analytics_sql import REFERENCE_SQL as ANALYTICS_SQL
from cohortkit.plans.audits_sql import REFERENCE_SQL as AUDITS_SQL
from tests.conftest import plain, rows_equal

JOBS = {
    "hospital_feed_quality": audits.hospital_feed_quality,
    "mapping_audit": audits.mapping_audit,
    "unmapped_codes": audits.unmapped_codes,
    "unparseable_dates": audits.unparseable_dates,
    "exact_duplicate_rows": audits.exact_duplicate_rows,
    "sentinel_audit": audits.sentinel_audit,
    "column_completeness": audits.column_completeness,
    "late_arrivals": audits.late_arrivals,
    "orphan_readmissions": audits.orphan_readmissions,
    "readmission_fanout": audits.readmission_fanout,
    "patient_attribute_conflicts": audits.patient_attribute_conflicts,
    "patient_bmi": audits.patient_bmi,
    "patient_upsert": build.patient_upsert,
    "patients_without_procedure": audits.patients_without_procedure,
    "procedure_upsert": build.procedure_upsert,
    "patient_procedure_counts": analytics.patient_procedure_counts,
    "procedure_gaps": analytics.procedure_gaps,
    "repeat_procedures": analytics.repeat_procedures,
    "episode_chains": analytics.episode_chains,
    "hospital_volume_monthly": analytics.hospital_volume_monthly,
    "top_patients_by_procedures": analytics.top_patients_by_procedures,
    "hospital_outlier_share": analytics.hospital_outlier_share,
    "quarantine_by_hospital": analytics.quarantine_by_hospital,
    "bmi_class_readmission": analytics.bmi_class_readmission,
    "age_band_readmission": analytics.age_band_readmission,
    "readmission_rate_by_month": analytics.readmission_rate_by_month,
    "rolling_readmission_rate": analytics.rolling_readmission_rate,
    "readmission_diagnosis_mix": analytics.readmission_diagnosis_mix,
    "days_to_readmission_histogram": analytics.days_to_readmission_histogram,
    "readmission_window_flags": analytics.readmission_window_flags,
    "patient_readmission_history": analytics.patient_readmission_history,
}
SQL = {**AUDITS_SQL, **ANALYTICS_SQL}


def test_every_statement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, con, folder, name):
    expected = [tuple(plain(v) for v in r) for r in con.execute(SQL[name]).fetchall()]
    df = JOBS[name](spark, folder)
    actual = [tuple(plain(v) for v in r) for r in df.collect()]
    rows_equal(actual, expected, tol=1e-9)
