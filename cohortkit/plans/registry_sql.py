"""Reference SQL (DuckDB dialect) for the jobs that look at earlier states of the
registry; tests compare each statement with its Spark job."""

from cohortkit.plans.analytics_sql import CURRENT_PROCEDURES_SQL
from cohortkit.plans.cohort_sql import COHORT_CLEAN_SQL, STANDARDIZED_PATIENTS_SQL, STANDARDIZED_PROCEDURES_SQL

BASELINE_AT_SURGERY_SQL = rf"""
WITH ranked AS (
  SELECT c.procedure_id, c.patient_id, c.procedure_date, p.loaded_at AS baseline_loaded_at, p.height_inches, p.weight_lbs,
         p.birth_date, coalesce(CAST(p.loaded_at AS DATE) <= c.procedure_date, false) AS known
  FROM ({CURRENT_PROCEDURES_SQL}) c LEFT JOIN ({STANDARDIZED_PATIENTS_SQL}) p ON p.patient_id = c.patient_id
  QUALIFY row_number() OVER (PARTITION BY c.procedure_id ORDER BY known DESC,
          CASE WHEN known THEN p.loaded_at END DESC, p.loaded_at) = 1)
SELECT procedure_id, patient_id, procedure_date, baseline_loaded_at, height_inches, weight_lbs,
       round_even(date_diff('day', CASE WHEN regexp_full_match(birth_date, '\d{{4}}-\d{{2}}-\d{{2}}')
                                        THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END,
                            procedure_date) / 365.25 * 10, 0) / 10 AS age_at_procedure,
       round_even(weight_lbs * 703 / nullif(height_inches * height_inches, 0) * 10, 0) / 10 AS bmi,
       CASE WHEN baseline_loaded_at IS NOT NULL THEN known END AS known_at_surgery
FROM ranked
"""


def known_before(instant: str) -> str:
    """The clean cohort on the rows loaded before ``instant`` (UTC)."""
    sql = COHORT_CLEAN_SQL
    for feed in ("src_procedures", "src_readmissions", "src_patients"):
        sql = sql.replace(f"FROM {feed}", f"FROM (SELECT * FROM {feed} WHERE loaded_at < TIMESTAMPTZ '{instant} 00:00:00+00')")
        sql = sql.replace(f"JOIN {feed}", f"JOIN (SELECT * FROM {feed} WHERE loaded_at < TIMESTAMPTZ '{instant} 00:00:00+00')")
    return sql


_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT DATE '{year}-01-01' AS as_of, * FROM ({known_before(f'{year}-01-01')}) k{year}" for year in range(2023, 2031))

ANNUAL_RESTATEMENT_SQL = f"""
WITH loads AS (SELECT loaded_at FROM src_procedures UNION ALL SELECT loaded_at FROM src_readmissions
               UNION ALL SELECT loaded_at FROM src_patients),
span AS (SELECT year(min(loaded_at)) AS first_year, year(max(loaded_at)) AS last_year FROM loads),
rates AS (SELECT as_of, CAST(year(procedure_date) AS INTEGER) AS procedure_year, joint_type, count(*) AS n_count,
                 CAST(sum(readmit_90day) AS BIGINT) AS readmit_count, sum(readmit_90day) / count(*) * 100 AS readmit_pct
          FROM ({_REPORTS_SQL}) r, span
          WHERE year(procedure_date) < year(as_of) AND year(as_of) BETWEEN first_year + 1 AND last_year + 1 GROUP BY ALL)
SELECT a.*, b.readmit_pct AS first_readmit_pct
FROM rates a LEFT JOIN rates b ON b.procedure_year = a.procedure_year AND b.joint_type IS NOT DISTINCT FROM a.joint_type
                              AND year(b.as_of) = a.procedure_year + 1
"""

_COMPARED = ["age_at_procedure", "birth_date", "bmi", "height_inches", "hospital_id", "joint_type", "procedure_date",
             "procedure_id", "readmission_date", "readmit_90day", "readmit_icd10", "surgical_duration_min", "weight_lbs"]


def _values(column: str, side: str) -> str:
    return f"coalesce(list_sort(list(DISTINCT {{'v': {column}}}) FILTER (WHERE side = '{side}')), [])"


COHORT_CHANGES_SQL = f"""
WITH both_sides AS (SELECT 'before' AS side, * FROM ({known_before('2026-01-01')}) b
                    UNION ALL SELECT 'after', * FROM ({COHORT_CLEAN_SQL}) a),
compared AS (
  SELECT patient_id, count(*) FILTER (WHERE side = 'before') AS n_before, count(*) FILTER (WHERE side = 'after') AS n_after,
         {_values("struct_pack(" + ", ".join(f"{c} := {c}" for c in _COMPARED) + ")", "before")}
         <> {_values("struct_pack(" + ", ".join(f"{c} := {c}" for c in _COMPARED) + ")", "after")} AS differs,
         list_filter([{", ".join(f"CASE WHEN {_values(c, 'before')} <> {_values(c, 'after')} THEN '{c}' END" for c in _COMPARED)}],
                     lambda c: c IS NOT NULL) AS columns_changed
  FROM both_sides GROUP BY patient_id)
SELECT patient_id, CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN n_before > 0 AND n_after > 0 THEN columns_changed ELSE [] END AS changed_columns
FROM compared WHERE differs
"""


def _history_sql(source: str, key: str, records: str, columns: list[str]) -> str:
    changed = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in columns)
    return f"""
SELECT '{source}' AS source_table, {key} AS record_id,
       CAST(row_number() OVER (PARTITION BY {key} ORDER BY loaded_at) AS INTEGER) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY {key} ORDER BY loaded_at) AS valid_to,
       CASE WHEN first THEN [] ELSE changed END AS changed_columns
FROM (SELECT {key}, loaded_at, lag(loaded_at) OVER w IS NULL AS first, list_filter([{changed}], lambda c: c IS NOT NULL) AS changed
      FROM (SELECT DISTINCT ON ({key}, loaded_at) * FROM ({records}) r) d WINDOW w AS (PARTITION BY {key} ORDER BY loaded_at)) v
WHERE first OR len(changed) > 0
"""


RECORD_HISTORY_SQL = " UNION ALL ".join([
    _history_sql("src_procedures", "procedure_id", STANDARDIZED_PROCEDURES_SQL,
                 ["hospital_id", "joint_type", "patient_id", "procedure_date", "surgical_duration_min"]),
    _history_sql("src_patients", "patient_id", STANDARDIZED_PATIENTS_SQL, ["birth_date", "height_inches", "weight_lbs"])])

REFERENCE_SQL = {
    "baseline_at_surgery": BASELINE_AT_SURGERY_SQL,
    "annual_restatement": ANNUAL_RESTATEMENT_SQL,
    "cohort_changes": COHORT_CHANGES_SQL,
    "record_history": RECORD_HISTORY_SQL,
}
