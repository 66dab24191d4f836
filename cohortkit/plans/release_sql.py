"""Reference SQL (DuckDB dialect) for the tables that leave the registry; tests
compare each statement with its Spark job."""

from cohortkit.plans.cohort_sql import _VALID_SQL, COHORT_CLEAN_SQL, COHORT_FEATURES_SQL

_GOOD_BMI = "coalesce(bmi BETWEEN 12.0 AND 80.0 AND NOT isnan(bmi), false)"
_GOOD_DURATION = "coalesce(surgical_duration_min >= 0 AND surgical_duration_min <> 999.0 AND NOT isnan(surgical_duration_min), false)"

ANALYSIS_COHORT_SQL = f"""
WITH clean AS ({COHORT_CLEAN_SQL}),
medians AS (SELECT joint_type, quantile_cont(bmi, 0.5) FILTER (WHERE {_GOOD_BMI}) AS b,
                   quantile_cont(surgical_duration_min, 0.5) FILTER (WHERE {_GOOD_DURATION}) AS d FROM clean GROUP BY joint_type),
overall AS (SELECT quantile_cont(bmi, 0.5) FILTER (WHERE {_GOOD_BMI}) AS ob,
                   quantile_cont(surgical_duration_min, 0.5) FILTER (WHERE {_GOOD_DURATION}) AS od FROM clean)
SELECT * FROM (
  SELECT f.* EXCLUDE (b, d, ob, od) REPLACE (CASE WHEN {_GOOD_BMI} THEN bmi ELSE coalesce(b, ob) END AS bmi,
             CASE WHEN {_GOOD_DURATION} THEN surgical_duration_min ELSE coalesce(d, od) END AS surgical_duration_min),
         NOT {_GOOD_BMI} AS bmi_imputed, NOT {_GOOD_DURATION} AS surgical_duration_min_imputed
  FROM (SELECT f.*, b, d, ob, od FROM ({COHORT_FEATURES_SQL}) f LEFT JOIN medians m ON f.joint_type = m.joint_type CROSS JOIN overall) f) r
WHERE {_VALID_SQL}
"""


def _ids(source: str, raw: str, column: str, pattern: str) -> str:
    full = "".join(chr(0xFEE0 + c) for c in range(0x21, 0x7F))
    ascii_forms = "".join(chr(c) for c in range(0x21, 0x7F)).replace("'", "''")
    white = r"[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    return f"""
SELECT '{source}' AS source_table, '{column}' AS column_name, {raw} AS raw_id,
       regexp_replace(regexp_replace(translate({raw}, '{full}', '{ascii_forms}'), '^{white}', ''), '{white}$', '') AS trimmed,
       translate(trimmed, 'abcdefghijklmnopqrstuvwxyz-', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_') AS cleaned,
       CASE WHEN regexp_matches(cleaned, '{pattern}') THEN cleaned END AS repaired_id, count(*) AS n_rows
FROM {source} WHERE {raw} IS NOT NULL GROUP BY ALL"""


_PROCEDURE, _PATIENT = r"^PRC_\d{10}\z", r"^PAT_\d{9}\z"

ID_REPAIR_SQL = f"""
SELECT source_table, column_name, raw_id, repaired_id, n_rows FROM (
{" UNION ALL ".join(_ids(*args) for args in [
    ("src_procedures", "raw_proc_id", "procedure_id", _PROCEDURE), ("src_procedures", "raw_pt_id", "patient_id", _PATIENT),
    ("src_procedures", "hosp_code", "hospital_id", ""), ("src_readmissions", "case_ref_id", "procedure_id", _PROCEDURE),
    ("src_patients", "pt_ref_id", "patient_id", _PATIENT)])}) ids
WHERE repaired_id IS DISTINCT FROM raw_id
"""

REFERENCE_SQL = {
}
