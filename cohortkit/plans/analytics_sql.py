"""Reference SQL (DuckDB dialect) for the analyses over current procedures
and the cohort; tests compare each statement with its Spark job."""

from cohortkit.plans.cohort_sql import (COHORT_CLEAN_SQL, COHORT_FEATURES_SQL, STANDARDIZED_PROCEDURES_SQL,
                                        _VALID_SQL)

CURRENT_PROCEDURES_SQL = f"""
SELECT procedure_id, patient_id, hospital_id, procedure_date, joint_type, surgical_duration_min, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY procedure_id ORDER BY loaded_at DESC) AS rn
      FROM ({STANDARDIZED_PROCEDURES_SQL}) p) t
WHERE rn = 1
"""

PATIENT_PROCEDURE_COUNTS_SQL = f"""
SELECT patient_id, count(*) AS n_procedures, count(DISTINCT hospital_id) AS n_hospitals,
       min(procedure_date) AS first_date, max(procedure_date) AS last_date
FROM ({CURRENT_PROCEDURES_SQL}) c GROUP BY patient_id
"""

PROCEDURE_GAPS_SQL = f"""
SELECT procedure_id, patient_id, procedure_date,
       lag(procedure_id) OVER w AS prev_procedure_id,
       CAST(date_diff('day', lag(procedure_date) OVER w, procedure_date) AS INTEGER) AS gap_days
FROM ({CURRENT_PROCEDURES_SQL}) c
WHERE patient_id IS NOT NULL AND procedure_date IS NOT NULL
WINDOW w AS (PARTITION BY patient_id ORDER BY procedure_date, procedure_id)
"""

REPEAT_PROCEDURES_SQL = f"""
SELECT patient_id, count(*) AS n_procedures, count(*) FILTER (WHERE gap_days <= 365) AS n_within_365,
       CAST(min(gap_days) AS INTEGER) AS min_gap_days
FROM ({PROCEDURE_GAPS_SQL}) g GROUP BY patient_id
HAVING count(*) FILTER (WHERE gap_days <= 365) > 0
"""

EPISODE_CHAINS_SQL = f"""
WITH e AS (SELECT *, CAST(1 + sum(CASE WHEN gap_days > 90 THEN 1 ELSE 0 END)
                              OVER (PARTITION BY patient_id ORDER BY procedure_date, procedure_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS episode_no
           FROM ({PROCEDURE_GAPS_SQL}) g)
SELECT procedure_id, patient_id, procedure_date, episode_no,
       min(procedure_date) OVER (PARTITION BY patient_id, episode_no) AS episode_start,
       count(*) OVER (PARTITION BY patient_id, episode_no) AS episode_size
FROM e
"""

HOSPITAL_VOLUME_MONTHLY_SQL = f"""
SELECT hospital_id, strftime(procedure_date, '%Y-%m') AS month, count(*) AS n_procedures,
       count(DISTINCT patient_id) AS n_patients,
       count(*) FILTER (WHERE joint_type = 'HIP') AS n_hip, count(*) FILTER (WHERE joint_type = 'KNEE') AS n_knee
FROM ({CURRENT_PROCEDURES_SQL}) c WHERE procedure_date IS NOT NULL
GROUP BY hospital_id, strftime(procedure_date, '%Y-%m')
"""

TOP_PATIENTS_BY_PROCEDURES_SQL = f"""
SELECT patient_id, n_procedures, CAST(rk AS INTEGER) AS rank
FROM (SELECT patient_id, count(*) AS n_procedures, rank() OVER (ORDER BY count(*) DESC) AS rk
      FROM ({CURRENT_PROCEDURES_SQL}) c WHERE patient_id IS NOT NULL GROUP BY patient_id) t
WHERE rk <= 20
"""

HOSPITAL_OUTLIER_SHARE_SQL = f"""
SELECT hospital_id, count(*) AS n_rows,
       count(*) FILTER (WHERE surgical_duration_min_outlier_iqr) AS n_flagged,
       count(*) FILTER (WHERE surgical_duration_min_outlier_iqr IS NULL) AS n_unflaggable,
       count(*) FILTER (WHERE surgical_duration_min_outlier_iqr)
         / nullif(count(*) - count(*) FILTER (WHERE surgical_duration_min_outlier_iqr IS NULL), 0) * 100
         AS flagged_pct
FROM ({COHORT_FEATURES_SQL}) f GROUP BY hospital_id
"""

QUARANTINE_BY_HOSPITAL_SQL = f"""
SELECT hospital_id, count(*) AS n_rows, count(*) FILTER (WHERE NOT ({_VALID_SQL})) AS n_quarantined,
       count(*) FILTER (WHERE NOT ({_VALID_SQL})) / count(*) * 100 AS quarantined_pct
FROM ({COHORT_FEATURES_SQL}) f GROUP BY hospital_id
"""


def _rate_sql(key_expr: str, key_name: str, where: str = "TRUE") -> str:
    return f"""
SELECT joint_type, {key_expr} AS {key_name}, count(*) AS n_count,
       CAST(sum(readmit_90day) AS BIGINT) AS readmit_count, sum(readmit_90day) / count(*) * 100 AS readmit_pct
FROM ({COHORT_CLEAN_SQL}) c WHERE {where}
GROUP BY joint_type, {key_expr}
"""


BMI_CLASS_READMISSION_SQL = _rate_sql(
    "CASE WHEN bmi < 18.5 THEN 'under' WHEN bmi < 25 THEN 'normal' WHEN bmi < 30 THEN 'over' "
    "WHEN bmi < 35 THEN 'obese_1' WHEN bmi < 40 THEN 'obese_2' WHEN bmi >= 40 THEN 'obese_3' END", "bmi_class")

AGE_BAND_READMISSION_SQL = _rate_sql("CAST(10 * floor(age_at_procedure / 10) AS INTEGER)", "age_band")

READMISSION_RATE_BY_MONTH_SQL = f"""
SELECT month, joint_type, n_count, readmit_count, readmit_pct
FROM ({_rate_sql("strftime(procedure_date, '%Y-%m')", "month")}) t
"""

ROLLING_READMISSION_RATE_SQL = f"""
WITH m AS (SELECT hospital_id, year(procedure_date) * 12 + month(procedure_date) - 1 AS mi,
                  count(*) AS n, sum(readmit_90day) AS r
           FROM ({COHORT_CLEAN_SQL}) c WHERE procedure_date IS NOT NULL GROUP BY ALL)
SELECT a.hospital_id, printf('%04d-%02d', a.mi // 12, a.mi % 12 + 1) AS month,
       CAST(sum(b.n) AS BIGINT) AS n_count_3m, CAST(sum(b.r) AS BIGINT) AS readmit_count_3m,
       sum(b.r) / sum(b.n) * 100 AS readmit_pct_3m
FROM m a JOIN m b ON a.hospital_id IS NOT DISTINCT FROM b.hospital_id AND b.mi BETWEEN a.mi - 2 AND a.mi
GROUP BY a.hospital_id, a.mi
"""

READMISSION_DIAGNOSIS_MIX_SQL = f"""
SELECT joint_type, readmit_icd10, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY joint_type) * 100 AS pct_of_joint
FROM ({COHORT_CLEAN_SQL}) c WHERE readmit_90day = 1 GROUP BY joint_type, readmit_icd10
"""

DAYS_TO_READMISSION_HISTOGRAM_SQL = rf"""
SELECT joint_type, CAST(floor(gap / 7) AS INTEGER) AS week, count(*) AS n_rows
FROM (SELECT joint_type, date_diff('day', procedure_date,
             CAST(try_strptime(readmission_date, '%Y-%m-%d') AS DATE)) AS gap
      FROM ({COHORT_FEATURES_SQL}) f
      WHERE procedure_date IS NOT NULL AND regexp_full_match(readmission_date, '\d{{4}}-\d{{2}}-\d{{2}}')
        AND try_strptime(readmission_date, '%Y-%m-%d') IS NOT NULL) x
GROUP BY ALL
"""

READMISSION_WINDOW_FLAGS_SQL = rf"""
WITH r AS (SELECT case_ref_id,
                  CASE WHEN regexp_full_match(re_dt, '\d{{4}}-\d{{2}}-\d{{2}}')
                       THEN CAST(try_strptime(re_dt, '%Y-%m-%d') AS DATE) END AS rd
           FROM src_readmissions WHERE case_ref_id IS NOT NULL)
SELECT c.procedure_id, c.procedure_date,
       CAST(coalesce(max(CASE WHEN date_diff('day', c.procedure_date, r.rd) BETWEEN 0 AND 90 THEN 1 ELSE 0 END), 0)
            AS INTEGER) AS readmit_90day,
       CAST(min(date_diff('day', c.procedure_date, r.rd))
            FILTER (WHERE date_diff('day', c.procedure_date, r.rd) >= 0) AS INTEGER) AS days_to_readmission,
       count(r.case_ref_id) AS n_readmissions
FROM ({CURRENT_PROCEDURES_SQL}) c LEFT JOIN r ON r.case_ref_id = c.procedure_id
GROUP BY c.procedure_id, c.procedure_date
"""

PATIENT_READMISSION_HISTORY_SQL = rf"""
WITH r AS (SELECT case_ref_id, diag_cd, loaded_at,
                  CASE WHEN regexp_full_match(re_dt, '\d{{4}}-\d{{2}}-\d{{2}}')
                       THEN CAST(try_strptime(re_dt, '%Y-%m-%d') AS DATE) END AS rd
           FROM src_readmissions WHERE case_ref_id IS NOT NULL),
n AS (SELECT DISTINCT ON (case_ref_id, rd) * FROM r ORDER BY case_ref_id, rd, loaded_at DESC)
SELECT c.patient_id,
       row_number() OVER (PARTITION BY c.patient_id ORDER BY n.rd NULLS LAST, c.procedure_id) AS readmission_no,
       c.procedure_id, c.procedure_date, n.rd AS readmission_date, n.diag_cd AS readmit_icd10,
       CAST(date_diff('day', c.procedure_date, n.rd) AS INTEGER) AS days_since_procedure
FROM ({CURRENT_PROCEDURES_SQL}) c JOIN n ON n.case_ref_id = c.procedure_id
WHERE c.patient_id IS NOT NULL
"""

REFERENCE_SQL = {
    "patient_readmission_history": PATIENT_READMISSION_HISTORY_SQL,
    "procedure_upsert": CURRENT_PROCEDURES_SQL,
    "patient_procedure_counts": PATIENT_PROCEDURE_COUNTS_SQL,
    "procedure_gaps": PROCEDURE_GAPS_SQL,
    "repeat_procedures": REPEAT_PROCEDURES_SQL,
    "episode_chains": EPISODE_CHAINS_SQL,
    "hospital_volume_monthly": HOSPITAL_VOLUME_MONTHLY_SQL,
    "top_patients_by_procedures": TOP_PATIENTS_BY_PROCEDURES_SQL,
    "hospital_outlier_share": HOSPITAL_OUTLIER_SHARE_SQL,
    "quarantine_by_hospital": QUARANTINE_BY_HOSPITAL_SQL,
    "bmi_class_readmission": BMI_CLASS_READMISSION_SQL,
    "age_band_readmission": AGE_BAND_READMISSION_SQL,
    "readmission_rate_by_month": READMISSION_RATE_BY_MONTH_SQL,
    "rolling_readmission_rate": ROLLING_READMISSION_RATE_SQL,
    "readmission_diagnosis_mix": READMISSION_DIAGNOSIS_MIX_SQL,
    "days_to_readmission_histogram": DAYS_TO_READMISSION_HISTOGRAM_SQL,
    "readmission_window_flags": READMISSION_WINDOW_FLAGS_SQL,
}
