"""Reference SQL (DuckDB dialect) for the core cohort queries, over views
named after the registry tables.  Each statement restates a job's result
from its definition with the shipped configuration, as an independent check
of the Spark plans; tests compare the two.
"""

# Standardized procedures: renamed columns, joint code labels, strict ISO dates.
STANDARDIZED_PROCEDURES_SQL = r"""
SELECT raw_proc_id AS procedure_id, raw_pt_id AS patient_id, hosp_code AS hospital_id,
       CASE WHEN regexp_full_match(surg_dt, '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(surg_dt, '%Y-%m-%d') AS DATE) END AS procedure_date,
       CASE CAST(joint_cd AS VARCHAR) WHEN '10' THEN 'HIP' WHEN '20' THEN 'KNEE'
            ELSE CAST(joint_cd AS VARCHAR) END AS joint_type,
       surg_time_min AS surgical_duration_min, loaded_at
FROM src_procedures
"""

LATEST_PROCEDURE_PER_PATIENT_SQL = rf"""
SELECT procedure_id, patient_id, hospital_id, procedure_date, joint_type,
       surgical_duration_min, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id
                                   ORDER BY procedure_date DESC NULLS LAST,
                                            procedure_id DESC, loaded_at DESC) AS rn
      FROM ({STANDARDIZED_PROCEDURES_SQL}) p) t
WHERE rn = 1
"""

_JOINED_SQL = rf"""
SELECT l.procedure_id, l.patient_id, l.hospital_id, l.procedure_date, l.surgical_duration_min,
       l.joint_type, pt.dob AS birth_date, pt.ht_in AS height_inches, pt.wt_lbs AS weight_lbs,
       r.re_dt AS readmission_date, r.diag_cd AS readmit_icd10,
       round_even(date_diff('day',
                  CASE WHEN regexp_full_match(pt.dob, '\d{{4}}-\d{{2}}-\d{{2}}')
                       THEN CAST(try_strptime(pt.dob, '%Y-%m-%d') AS DATE) END,
                  l.procedure_date) / 365.25 * 10, 0) / 10 AS age_at_procedure,
       round_even(pt.wt_lbs * 703 / nullif(pt.ht_in * pt.ht_in, 0) * 10, 0) / 10 AS bmi,
       CAST(CASE WHEN date_diff('day', l.procedure_date,
                  CASE WHEN regexp_full_match(r.re_dt, '\d{{4}}-\d{{2}}-\d{{2}}')
                       THEN CAST(try_strptime(r.re_dt, '%Y-%m-%d') AS DATE) END) BETWEEN 0 AND 90
                 THEN 1 ELSE 0 END AS BIGINT) AS readmit_90day
FROM ({LATEST_PROCEDURE_PER_PATIENT_SQL}) l
LEFT JOIN src_patients pt ON l.patient_id = pt.pt_ref_id
LEFT JOIN src_readmissions r ON l.procedure_id = r.case_ref_id
"""

COHORT_FEATURES_SQL = rf"""
WITH j AS ({_JOINED_SQL}),
v AS (SELECT surgical_duration_min AS x,
             row_number() OVER (ORDER BY surgical_duration_min) - 1 AS i,
             count(*) OVER () AS n
      FROM j WHERE surgical_duration_min IS NOT NULL AND NOT isnan(surgical_duration_min)),
q AS (SELECT max(CASE WHEN i = floor((n - 1) * 0.25 + 0.5) THEN x END) AS q1,
             max(CASE WHEN i = floor((n - 1) * 0.75 + 0.5) THEN x END) AS q3 FROM v)
SELECT j.*,
       CASE WHEN surgical_duration_min IS NULL OR isnan(surgical_duration_min) THEN NULL
            ELSE surgical_duration_min < q1 - 1.5 * (q3 - q1)
                 OR surgical_duration_min > q3 + 1.5 * (q3 - q1) END
         AS surgical_duration_min_outlier_iqr
FROM j CROSS JOIN q
"""

_VALID_SQL = r"""
procedure_id IS NOT NULL AND regexp_matches(procedure_id, '^PRC_\d{10}\z')
AND patient_id IS NOT NULL AND regexp_matches(patient_id, '^PAT_\d{9}\z')
AND hospital_id IS NOT NULL
AND joint_type IS NOT NULL AND joint_type IN ('HIP', 'KNEE')
AND bmi IS NOT NULL AND NOT isnan(bmi) AND bmi BETWEEN 12.0 AND 80.0
AND age_at_procedure IS NOT NULL AND NOT isnan(age_at_procedure)
    AND age_at_procedure BETWEEN 18.0 AND 110.0
AND readmit_90day IS NOT NULL AND CAST(readmit_90day AS VARCHAR) IN ('0', '1')
"""

COHORT_CLEAN_SQL = f"SELECT * FROM ({COHORT_FEATURES_SQL}) f WHERE {_VALID_SQL}"

VALIDATION_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE {_VALID_SQL}) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE NOT ({_VALID_SQL})) AS BIGINT) AS n_invalid
FROM ({COHORT_FEATURES_SQL}) f
"""

def summary_sql(group: str) -> str:
    """The ten clean-cohort statistics grouped by ``group``."""
    return f"""
WITH c AS ({COHORT_CLEAN_SQL}),
b AS (SELECT {group} AS g, bmi,
             row_number() OVER (PARTITION BY {group} ORDER BY bmi) - 1 AS i,
             count(*) OVER (PARTITION BY {group}) AS n
      FROM c WHERE bmi IS NOT NULL AND NOT isnan(bmi)),
q AS (SELECT g,
             max(CASE WHEN i = floor((n - 1) * 0.25 + 0.5) THEN bmi END) AS q25,
             max(CASE WHEN i = floor((n - 1) * 0.75 + 0.5) THEN bmi END) AS q75,
             quantile_cont(bmi, 0.5) AS med
      FROM b GROUP BY g),
s AS (SELECT {group} AS g, count(*) AS n_count,
             avg(age_at_procedure) AS age_mean, stddev_samp(age_at_procedure) AS age_std,
             avg(surgical_duration_min) FILTER (WHERE NOT isnan(surgical_duration_min)) AS surg_mean,
             stddev_samp(surgical_duration_min) FILTER (WHERE NOT isnan(surgical_duration_min)) AS surg_std,
             sum(readmit_90day) AS readmit_count, avg(readmit_90day) * 100 AS readmit_pct
      FROM c GROUP BY {group})
SELECT s.g AS {group}, CAST(n_count AS BIGINT) AS n_count,
       round_even(age_mean * 10, 0) / 10 AS age_mean, round_even(age_std * 10, 0) / 10 AS age_std,
       round_even(med * 10, 0) / 10 AS bmi_median,
       round_even(q25 * 10, 0) / 10 AS bmi_q25, round_even(q75 * 10, 0) / 10 AS bmi_q75,
       round_even(surg_mean * 10, 0) / 10 AS surg_mean, round_even(surg_std * 10, 0) / 10 AS surg_std,
       CAST(readmit_count AS BIGINT) AS readmit_count,
       round_even(readmit_pct * 10, 0) / 10 AS readmit_pct
FROM s LEFT JOIN q ON s.g IS NOT DISTINCT FROM q.g
"""


STRATUM_SUMMARY_SQL = summary_sql("joint_type")

FLAGSHIP_SUMMARY_SQL = f"""
SELECT joint_type, n_count, age_mean, age_std, bmi_median, surg_mean, surg_std,
       readmit_count, readmit_pct
FROM ({STRATUM_SUMMARY_SQL}) t
"""

COHORT_LEDGER_SQL = f"""
WITH l AS ({LATEST_PROCEDURE_PER_PATIENT_SQL}),
s1 AS (SELECT l.*, pt.dob FROM l LEFT JOIN src_patients pt ON l.patient_id = pt.pt_ref_id)
SELECT CAST(1 AS INTEGER) AS step, 'proc_JOIN_pat' AS step_name, 'left' AS join_type,
       (SELECT count(*) FROM l) AS left_rows, (SELECT count(*) FROM src_patients) AS right_rows,
       (SELECT count(*) FROM s1) AS output_rows,
       (SELECT count(*) FROM l WHERE patient_id IN (SELECT pt_ref_id FROM src_patients
                                                    WHERE pt_ref_id IS NOT NULL)) AS matched_both,
       (SELECT count(*) FROM l WHERE patient_id IS NULL OR patient_id NOT IN
            (SELECT pt_ref_id FROM src_patients WHERE pt_ref_id IS NOT NULL)) AS left_only,
       0.0 AS unmatched_pct
UNION ALL
SELECT 2, 'procpat_JOIN_readmission', 'left',
       (SELECT count(*) FROM s1), (SELECT count(*) FROM src_readmissions),
       (SELECT count(*) FROM s1 LEFT JOIN src_readmissions r ON s1.procedure_id = r.case_ref_id),
       (SELECT count(*) FROM s1 WHERE procedure_id IN (SELECT case_ref_id FROM src_readmissions
                                                       WHERE case_ref_id IS NOT NULL)),
       (SELECT count(*) FROM s1 WHERE procedure_id IS NULL OR procedure_id NOT IN
            (SELECT case_ref_id FROM src_readmissions WHERE case_ref_id IS NOT NULL)),
       0.0
"""

COHORT_LEDGER_WITH_PCT_SQL = f"""
SELECT step, step_name, join_type, CAST(left_rows AS BIGINT) AS left_rows,
       CAST(right_rows AS BIGINT) AS right_rows, CAST(output_rows AS BIGINT) AS output_rows,
       CAST(matched_both AS BIGINT) AS matched_both, CAST(left_only AS BIGINT) AS left_only,
       CASE WHEN left_rows = 0 THEN 0.0 ELSE left_only / left_rows * 100 END AS unmatched_pct
FROM ({COHORT_LEDGER_SQL}) t
"""

UNPARSEABLE_DATES_SQL = r"""
SELECT 'src_procedures' AS source_table, 'surg_dt' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE surg_dt IS NULL) AS n_null,
       count(*) FILTER (WHERE surg_dt IS NOT NULL AND NOT (regexp_full_match(surg_dt, '\d{4}-\d{2}-\d{2}')
                        AND try_strptime(surg_dt, '%Y-%m-%d') IS NOT NULL)) AS n_invalid
FROM src_procedures
UNION ALL
SELECT 'src_readmissions', 're_dt', count(*), count(*) FILTER (WHERE re_dt IS NULL),
       count(*) FILTER (WHERE re_dt IS NOT NULL AND NOT (regexp_full_match(re_dt, '\d{4}-\d{2}-\d{2}')
                        AND try_strptime(re_dt, '%Y-%m-%d') IS NOT NULL))
FROM src_readmissions
UNION ALL
SELECT 'src_patients', 'dob', count(*), count(*) FILTER (WHERE dob IS NULL),
       count(*) FILTER (WHERE dob IS NOT NULL AND NOT (regexp_full_match(dob, '\d{4}-\d{2}-\d{2}')
                        AND try_strptime(dob, '%Y-%m-%d') IS NOT NULL))
FROM src_patients
"""


STANDARDIZED_READMISSIONS_SQL = """
SELECT case_ref_id AS procedure_id, re_dt AS readmission_date, diag_cd AS readmit_icd10, loaded_at
FROM src_readmissions
"""

STANDARDIZED_PATIENTS_SQL = """
SELECT pt_ref_id AS patient_id, dob AS birth_date, ht_in AS height_inches, wt_lbs AS weight_lbs,
       loaded_at
FROM src_patients
"""

COHORT_QUARANTINE_SQL = f"SELECT * FROM ({COHORT_FEATURES_SQL}) f WHERE NOT ({_VALID_SQL})"

_CLEAN_BMI_SQL = f"""
SELECT joint_type, bmi FROM ({COHORT_CLEAN_SQL}) c
WHERE bmi IS NOT NULL AND NOT isnan(bmi) AND bmi <> 999.0
"""

STRATUM_MEDIANS_SQL = f"""
SELECT c.joint_type, count(b.bmi) AS n_values, quantile_cont(b.bmi, 0.5) AS bmi_ref_median
FROM (SELECT DISTINCT joint_type FROM ({COHORT_CLEAN_SQL}) x) c
LEFT JOIN ({_CLEAN_BMI_SQL}) b ON c.joint_type IS NOT DISTINCT FROM b.joint_type
GROUP BY c.joint_type
"""

GLOBAL_MEDIAN_SQL = f"""
SELECT count(bmi) AS n_values, quantile_cont(bmi, 0.5) AS bmi_global_median FROM ({_CLEAN_BMI_SQL}) b
"""

COHORT_IMPUTED_SQL = f"""
WITH q AS ({COHORT_QUARANTINE_SQL}),
m AS (SELECT joint_type, quantile_cont(bmi, 0.5) AS sm FROM ({_CLEAN_BMI_SQL}) b GROUP BY joint_type),
g AS (SELECT quantile_cont(bmi, 0.5) AS gm FROM ({_CLEAN_BMI_SQL}) b)
SELECT q.procedure_id, q.patient_id, q.hospital_id, q.procedure_date, q.surgical_duration_min,
       q.joint_type, q.birth_date, q.height_inches, q.weight_lbs, q.readmission_date,
       q.readmit_icd10, q.age_at_procedure,
       CASE WHEN q.bmi IS NULL OR q.bmi = 999.0 THEN coalesce(m.sm, g.gm) ELSE q.bmi END AS bmi,
       q.readmit_90day, q.surgical_duration_min_outlier_iqr
FROM q LEFT JOIN m ON q.joint_type = m.joint_type CROSS JOIN g
"""

DEDUP_AUDIT_SQL = f"""
SELECT count(*) AS rows_before, count(DISTINCT coalesce(raw_pt_id, chr(0) || 'null')) AS rows_after,
       count(*) - count(DISTINCT coalesce(raw_pt_id, chr(0) || 'null')) AS rows_removed
FROM src_procedures
"""

PREVIEW_LATEST_SQL = f"""
SELECT * FROM ({LATEST_PROCEDURE_PER_PATIENT_SQL}) l ORDER BY patient_id NULLS LAST LIMIT 5
"""

COHORT_SHARE_SQL = f"""
SELECT joint_type, count(*) AS n_count, sum(count(*)) OVER () AS total_count,
       count(*) / sum(count(*)) OVER () * 100 AS pct_of_total
FROM ({COHORT_CLEAN_SQL}) c GROUP BY joint_type
"""

# Each shipped check as (column, check, SQL predicate that passes).
_CHECKS = [
    ("procedure_id", "regex", r"procedure_id IS NULL OR regexp_matches(procedure_id, '^PRC_\d{10}\z')"),
    ("patient_id", "regex", r"patient_id IS NULL OR regexp_matches(patient_id, '^PAT_\d{9}\z')"),
    ("joint_type", "isin", "joint_type IS NULL OR joint_type IN ('HIP', 'KNEE')"),
    ("bmi", "range", "bmi IS NULL OR (NOT isnan(bmi) AND bmi BETWEEN 12.0 AND 80.0)"),
    ("age_at_procedure", "range",
     "age_at_procedure IS NULL OR (NOT isnan(age_at_procedure) AND age_at_procedure BETWEEN 18.0 AND 110.0)"),
    ("readmit_90day", "isin", "readmit_90day IS NULL OR CAST(readmit_90day AS VARCHAR) IN ('0', '1')"),
] + [(c, "not_null", f"{c} IS NOT NULL") for c in
     ("procedure_id", "patient_id", "hospital_id", "joint_type", "bmi", "age_at_procedure", "readmit_90day")]

RULE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{k}' AS \"check\", "
    f"CAST(count(*) FILTER (WHERE NOT ({p})) AS BIGINT) AS n_failed, CAST(count(*) AS BIGINT) AS n_rows "
    f"FROM ({COHORT_FEATURES_SQL}) f" for c, k, p in _CHECKS)

QUARANTINE_REASONS_SQL = f"""
SELECT procedure_id, patient_id, joint_type, failed, CAST(len(failed) AS INTEGER) AS n_failed
FROM (SELECT procedure_id, patient_id, joint_type,
             list_sort(list_distinct(list_filter([{", ".join(
                 f"CASE WHEN NOT ({p}) THEN '{c}:{k}' END" for c, k, p in _CHECKS)}],
                 lambda x: x IS NOT NULL))) AS failed
      FROM ({COHORT_FEATURES_SQL}) f) t
WHERE len(failed) > 0
"""

DURATION_OUTLIERS_SQL = f"""
SELECT procedure_id, surgical_duration_min, surgical_duration_min_outlier_iqr
FROM ({COHORT_FEATURES_SQL}) f WHERE surgical_duration_min_outlier_iqr
"""

DURATION_FENCES_SQL = f"""
WITH v AS (SELECT surgical_duration_min AS x, row_number() OVER (ORDER BY surgical_duration_min) - 1 AS i,
                  count(*) OVER () AS n
           FROM ({STANDARDIZED_PROCEDURES_SQL}) p
           WHERE surgical_duration_min IS NOT NULL AND NOT isnan(surgical_duration_min)),
q AS (SELECT (SELECT count(*) FROM v) AS n_values,
             (SELECT max(x) FILTER (WHERE i = floor((n - 1) * 0.25 + 0.5)) FROM v) AS q1,
             (SELECT max(x) FILTER (WHERE i = floor((n - 1) * 0.75 + 0.5)) FROM v) AS q3)
SELECT n_values, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT count(*) FROM v WHERE x < q1 - 1.5 * (q3 - q1)) AS n_below,
       (SELECT count(*) FROM v WHERE x > q3 + 1.5 * (q3 - q1)) AS n_above
FROM q
"""

DURATION_QUARTILES_BY_HOSPITAL_SQL = f"""
WITH p AS ({STANDARDIZED_PROCEDURES_SQL}),
v AS (SELECT hospital_id, surgical_duration_min AS x,
             row_number() OVER (PARTITION BY hospital_id ORDER BY surgical_duration_min) - 1 AS i,
             count(*) OVER (PARTITION BY hospital_id) AS n
      FROM p WHERE surgical_duration_min IS NOT NULL AND NOT isnan(surgical_duration_min))
SELECT h.hospital_id, coalesce(max(v.n), 0) AS n_values,
       max(x) FILTER (WHERE i = floor((n - 1) * 0.25 + 0.5)) AS q1,
       max(x) FILTER (WHERE i = floor((n - 1) * 0.5 + 0.5)) AS q2,
       max(x) FILTER (WHERE i = floor((n - 1) * 0.75 + 0.5)) AS q3
FROM (SELECT DISTINCT hospital_id FROM p) h
LEFT JOIN v ON h.hospital_id IS NOT DISTINCT FROM v.hospital_id
GROUP BY h.hospital_id
"""

JOIN_TYPE_LEDGER_SQL = f"""
WITH l AS ({LATEST_PROCEDURE_PER_PATIENT_SQL}), r AS ({STANDARDIZED_PATIENTS_SQL}),
c AS (SELECT (SELECT count(*) FROM l) AS lr, (SELECT count(*) FROM r) AS rr,
             (SELECT count(*) FROM l WHERE EXISTS (SELECT 1 FROM r WHERE r.patient_id = l.patient_id)) AS mb,
             (SELECT count(*) FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.patient_id = l.patient_id)) AS lo)
SELECT j.join_type, lr AS left_rows, rr AS right_rows, j.n AS output_rows, mb AS matched_both,
       lo AS left_only, CASE WHEN lr = 0 THEN 0.0 ELSE lo / lr * 100 END AS unmatched_pct
FROM c CROSS JOIN (
  SELECT 'inner' AS join_type, (SELECT count(*) FROM l JOIN r USING (patient_id)) AS n
  UNION ALL SELECT 'left', (SELECT count(*) FROM l LEFT JOIN r USING (patient_id))
  UNION ALL SELECT 'right', (SELECT count(*) FROM l RIGHT JOIN r USING (patient_id))
  UNION ALL SELECT 'full', (SELECT count(*) FROM l FULL JOIN r USING (patient_id))
  UNION ALL SELECT 'semi', (SELECT count(*) FROM l SEMI JOIN r USING (patient_id))
  UNION ALL SELECT 'anti', (SELECT count(*) FROM l ANTI JOIN r USING (patient_id))) j
"""

PROCEDURES_WITHOUT_PATIENT_SQL = f"""
SELECT * FROM ({LATEST_PROCEDURE_PER_PATIENT_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM src_patients p WHERE p.pt_ref_id = l.patient_id)
"""

_LABELLED_CLEAN_SQL = f"""
SELECT *, CASE readmit_90day WHEN 0 THEN 'No Readmission' WHEN 1 THEN '90-Day Readmit' END AS readmit_label
FROM ({COHORT_CLEAN_SQL}) c
"""

READMIT_LABEL_COUNTS_SQL = f"""
SELECT joint_type, readmit_label, count(*) AS n_rows FROM ({_LABELLED_CLEAN_SQL}) c
GROUP BY joint_type, readmit_label
"""

BMI_BOX_STATS_SQL = f"""
WITH c AS ({_LABELLED_CLEAN_SQL}),
q AS (SELECT joint_type, readmit_label, count(bmi) FILTER (WHERE NOT isnan(bmi)) AS n_values,
             quantile_cont(bmi, 0.25) FILTER (WHERE NOT isnan(bmi)) AS q1,
             quantile_cont(bmi, 0.5) FILTER (WHERE NOT isnan(bmi)) AS median,
             quantile_cont(bmi, 0.75) FILTER (WHERE NOT isnan(bmi)) AS q3
      FROM c GROUP BY joint_type, readmit_label)
SELECT q.joint_type, q.readmit_label, n_values, q1, median, q3,
       min(c.bmi) FILTER (WHERE c.bmi >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(c.bmi) FILTER (WHERE c.bmi <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(c.bmi) FILTER (WHERE c.bmi < q1 - 1.5 * (q3 - q1) OR c.bmi > q3 + 1.5 * (q3 - q1)) AS n_fliers
FROM q LEFT JOIN c ON q.joint_type IS NOT DISTINCT FROM c.joint_type
                  AND q.readmit_label IS NOT DISTINCT FROM c.readmit_label
GROUP BY q.joint_type, q.readmit_label, n_values, q1, median, q3
"""

BMI_BOX_FLIERS_SQL = f"""
SELECT c.joint_type, c.readmit_label, c.procedure_id, c.bmi
FROM ({_LABELLED_CLEAN_SQL}) c JOIN ({BMI_BOX_STATS_SQL}) b
  ON b.joint_type IS NOT DISTINCT FROM c.joint_type AND b.readmit_label IS NOT DISTINCT FROM c.readmit_label
WHERE NOT isnan(c.bmi) AND (c.bmi < b.whisker_low OR c.bmi > b.whisker_high)
"""

AGE_DURATION_POINTS_SQL = f"""
SELECT procedure_id, joint_type, age_at_procedure, surgical_duration_min
FROM ({COHORT_CLEAN_SQL}) c
WHERE NOT isnan(age_at_procedure) AND NOT isnan(surgical_duration_min)
"""

AGE_DURATION_DENSITY_SQL = f"""
SELECT joint_type, 5 * floor(age_at_procedure / 5) AS age_bin,
       10 * floor(surgical_duration_min / 10) AS duration_bin, count(*) AS n_points
FROM ({COHORT_CLEAN_SQL}) c
WHERE age_at_procedure IS NOT NULL AND NOT isnan(age_at_procedure)
  AND surgical_duration_min IS NOT NULL AND NOT isnan(surgical_duration_min)
GROUP BY ALL
"""

HOSPITAL_COHORT_SUMMARY_SQL = summary_sql("hospital_id")

COHORT_REPORT_SQL = f"""
WITH s AS ({STRATUM_SUMMARY_SQL}),
n AS (SELECT count(*) AS big_n FROM ({COHORT_CLEAN_SQL}) c),
cells AS (
  SELECT joint_type, 0 AS i,
         printf('%d (%.1f%%)', n_count, round_even(n_count / big_n * 100 * 10, 0) / 10) AS cell
  FROM s CROSS JOIN n
  UNION ALL SELECT joint_type, 1, CASE WHEN age_mean IS NOT NULL AND age_std IS NOT NULL
                                       THEN printf('%.1f (±%.1f)', age_mean, age_std) END FROM s
  UNION ALL SELECT joint_type, 2, CASE WHEN bmi_median IS NOT NULL AND bmi_q25 IS NOT NULL AND bmi_q75 IS NOT NULL
                                       THEN printf('%.1f [%.1f–%.1f]', bmi_median, bmi_q25, bmi_q75) END FROM s
  UNION ALL SELECT joint_type, 3, CASE WHEN surg_mean IS NOT NULL AND surg_std IS NOT NULL
                                       THEN printf('%.1f (±%.1f)', surg_mean, surg_std) END FROM s
  UNION ALL SELECT joint_type, 4, CASE WHEN readmit_count IS NOT NULL AND readmit_pct IS NOT NULL
                                       THEN printf('%d (%.1f%%)', readmit_count, readmit_pct) END FROM s),
v AS (SELECT * FROM (VALUES
        (0, 'Cohort Distribution, N (%)'),
        (1, 'Age at Procedure (Years), Mean ± SD'),
        (2, 'Body Mass Index (BMI), Median [IQR]'),
        (3, 'Surgical Duration (Minutes), Mean ± SD'),
        (4, '90-Day Readmission Rate, N (%)')) t(i, variable))
SELECT v.variable,
       coalesce((SELECT cell FROM cells WHERE cells.i = v.i AND joint_type = 'HIP'), '--') AS hip,
       coalesce((SELECT cell FROM cells WHERE cells.i = v.i AND joint_type = 'KNEE'), '--') AS knee,
       CASE WHEN v.i = 0 THEN printf('%d (100.0%%)', (SELECT big_n FROM n)) ELSE '--' END AS total
FROM v
"""

BMI_AGE_REGRESSION_SQL = f"""
SELECT joint_type, count(*) AS n_rows, regr_slope(bmi, age_at_procedure) AS slope,
       coalesce(regr_intercept(bmi, age_at_procedure), avg(bmi)) AS intercept,
       CASE WHEN var_pop(bmi) > 0 THEN regr_r2(bmi, age_at_procedure) END AS r_squared
FROM ({COHORT_CLEAN_SQL}) c GROUP BY joint_type
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "bmi_box_fliers": BMI_BOX_FLIERS_SQL,
    "age_duration_points": AGE_DURATION_POINTS_SQL,
    "cohort_build": STRATUM_SUMMARY_SQL,
    "cohort_incremental_refresh": STRATUM_SUMMARY_SQL,
    "cohort_export": COHORT_CLEAN_SQL,
    "cohort_report": COHORT_REPORT_SQL,
    "bmi_age_regression": BMI_AGE_REGRESSION_SQL,
    "standardize_procedures": STANDARDIZED_PROCEDURES_SQL,
    "standardize_readmissions": STANDARDIZED_READMISSIONS_SQL,
    "standardize_patients": STANDARDIZED_PATIENTS_SQL,
    "cohort_quarantine": COHORT_QUARANTINE_SQL,
    "cohort_imputed": COHORT_IMPUTED_SQL,
    "cohort_ledger": COHORT_LEDGER_WITH_PCT_SQL,
    "stratum_medians": STRATUM_MEDIANS_SQL,
    "global_median": GLOBAL_MEDIAN_SQL,
    "dedup_audit": DEDUP_AUDIT_SQL,
    "preview_latest": PREVIEW_LATEST_SQL,
    "cohort_share": COHORT_SHARE_SQL,
    "rule_failures": RULE_FAILURES_SQL,
    "quarantine_reasons": QUARANTINE_REASONS_SQL,
    "duration_outliers": DURATION_OUTLIERS_SQL,
    "duration_fences": DURATION_FENCES_SQL,
    "duration_quartiles_by_hospital": DURATION_QUARTILES_BY_HOSPITAL_SQL,
    "join_type_ledger": JOIN_TYPE_LEDGER_SQL,
    "procedures_without_patient": PROCEDURES_WITHOUT_PATIENT_SQL,
    "readmit_label_counts": READMIT_LABEL_COUNTS_SQL,
    "bmi_box_stats": BMI_BOX_STATS_SQL,
    "age_duration_density": AGE_DURATION_DENSITY_SQL,
    "hospital_cohort_summary": HOSPITAL_COHORT_SUMMARY_SQL,
    "conform_features": COHORT_FEATURES_SQL,
    "latest_procedure_per_patient": LATEST_PROCEDURE_PER_PATIENT_SQL,
    "cohort_features": COHORT_FEATURES_SQL,
    "cohort_clean": COHORT_CLEAN_SQL,
    "validation_counts": VALIDATION_COUNTS_SQL,
    "stratum_summary": STRATUM_SUMMARY_SQL,
    "flagship_summary": FLAGSHIP_SUMMARY_SQL,
}
