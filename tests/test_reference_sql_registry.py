"""Registry histories, adjusted outcomes and released tables agree with their
DuckDB reference SQL on a real extract (sf0.01)."""

from __future__ import annotations

import pytest

from cohortkit.plans import outcomes, outcomes_sql, registry, registry_sql, release_sql
from tests.conftest import plain, rows_equal

SQL = {**registry_sql.REFERENCE_SQL, **outcomes_sql.REFERENCE_SQL, **release_sql.REFERENCE_SQL}
JOBS = {
    "baseline_at_surgery": registry.baseline_at_surgery,
    "annual_restatement": registry.annual_restatement,
    "cohort_changes": registry.cohort_changes,
    "record_history": registry.record_history,
    "readmission_free_survival": outcomes.readmission_free_survival,
    "hospital_standardized_readmission": outcomes.hospital_standardized_readmission,
    "readmission_nowcast": outcomes.readmission_nowcast,
}


def test_every_statement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, con, folder, name):
    expected = [tuple(plain(v) for v in r) for r in con.execute(SQL[name]).fetchall()]
    actual = [tuple(plain(v) for v in r) for r in JOBS[name](spark, folder).collect()]
    assert actual
    rows_equal(actual, expected, tol=1e-9)
