"""Reference SQL (DuckDB dialect) for the feed audits, over views named after
the registry tables; tests compare each statement with its Spark job."""

_VALID_DATE = r"(regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"


def _valid_date(c: str) -> str:
    return _VALID_DATE.format(c=c)


MAPPING_AUDIT_SQL = """
WITH present AS (
  SELECT CASE table_name WHEN 'src_procedures' THEN 'procedures'
                         WHEN 'src_readmissions' THEN 'readmissions' ELSE 'patients' END AS source,
         column_name AS raw_name
  FROM information_schema.columns
  WHERE table_name IN ('src_procedures', 'src_readmissions', 'src_patients'))
SELECT m.source, m.raw_name, m.standard_name,
       EXISTS (SELECT 1 FROM present p WHERE p.source = m.source AND p.raw_name = m.raw_name) AS present,
       (SELECT count(*) FROM column_mappings m2
        WHERE m2.source = m.source AND m2.standard_name = m.standard_name) > 1 AS duplicate_target
FROM column_mappings m
"""

UNMAPPED_CODES_SQL = """
SELECT joint_cd, count(*) AS n_rows FROM src_procedures
WHERE joint_cd IS NULL
   OR CAST(joint_cd AS VARCHAR) NOT IN (SELECT code FROM value_mappings WHERE source_column = 'joint_type_raw')
GROUP BY joint_cd
"""

UNPARSEABLE_DATES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_table, '{c}' AS column_name, count(*) AS n_rows,
               count(*) FILTER (WHERE {c} IS NULL) AS n_null,
               count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_valid_date(c)}) AS n_invalid,
               count(*) FILTER (WHERE {_valid_date(c)}) AS n_valid
        FROM {t}"""
    for t, c in (("src_procedures", "surg_dt"), ("src_readmissions", "re_dt"), ("src_patients", "dob")))

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_table, (SELECT count(*) FROM {t}) AS n_rows,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows,
               (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeats,
               (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k}
                                      HAVING count(*) > 1)) AS n_keys_repeated"""
    for t, k in (("src_procedures", "raw_proc_id"), ("src_readmissions", "case_ref_id"),
                 ("src_patients", "pt_ref_id")))

SENTINEL_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_table, '{c}' AS column_name, count(*) AS n_rows,
               count(*) FILTER (WHERE {c} IS NULL) AS n_null,
               count(*) FILTER (WHERE isnan({c})) AS n_nan,
               count(*) FILTER (WHERE {c} = 999.0) AS n_sentinel,
               count(*) FILTER (WHERE {c} = 0.0) AS n_zero,
               count(*) FILTER (WHERE {c} < 0.0) AS n_negative
        FROM {t}"""
    for t, c in (("src_procedures", "surg_time_min"), ("src_patients", "ht_in"), ("src_patients", "wt_lbs")))

_FEED_COLUMNS = {
    "src_procedures": [("raw_proc_id", True), ("raw_pt_id", True), ("hosp_code", True), ("surg_dt", True),
                       ("joint_cd", False), ("surg_time_min", False), ("loaded_at", False)],
    "src_readmissions": [("case_ref_id", True), ("re_dt", True), ("diag_cd", True), ("loaded_at", False)],
    "src_patients": [("pt_ref_id", True), ("dob", True), ("ht_in", False), ("wt_lbs", False),
                     ("loaded_at", False)],
}

COLUMN_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_table, '{c}' AS column_name, count(*) AS n_rows,
               count(*) FILTER (WHERE {c} IS NULL) AS n_null,
               {f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if text else "0"} AS n_blank,
               (count(*) FILTER (WHERE {c} IS NULL)
                + {f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if text else "0"})
               / count(*) * 100 AS missing_pct
        FROM {t}"""
    for t, cols in _FEED_COLUMNS.items() for c, text in cols)

LATE_ARRIVALS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_table, count(*) AS n_checked,
               count(*) FILTER (WHERE d > 7) AS n_late, count(*) FILTER (WHERE d < 0) AS n_early,
               CAST(max(d) AS INTEGER) AS max_delay_days
        FROM (SELECT date_diff('day', CAST(try_strptime({c}, '%Y-%m-%d') AS DATE),
                               CAST(timezone('UTC', loaded_at) AS DATE)) AS d
              FROM {t} WHERE {_valid_date(c)}) x"""
    for t, c in (("src_procedures", "surg_dt"), ("src_readmissions", "re_dt")))

ORPHAN_READMISSIONS_SQL = """
SELECT case_ref_id AS procedure_id, re_dt AS readmission_date, diag_cd AS readmit_icd10, loaded_at
FROM src_readmissions r
WHERE NOT EXISTS (SELECT 1 FROM src_procedures p WHERE p.raw_proc_id = r.case_ref_id)
"""

READMISSION_FANOUT_SQL = """
WITH c AS (SELECT case_ref_id, count(*) AS n FROM src_readmissions WHERE case_ref_id IS NOT NULL
           GROUP BY case_ref_id HAVING count(*) >= 2),
d AS (SELECT DISTINCT * FROM src_readmissions WHERE case_ref_id IS NOT NULL)
SELECT c.case_ref_id AS procedure_id, c.n AS n_rows, count(*) AS n_versions,
       count(DISTINCT d.re_dt) AS n_dates
FROM c JOIN d USING (case_ref_id) GROUP BY c.case_ref_id, c.n
"""

PATIENT_ATTRIBUTE_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT pt_ref_id, dob, ht_in, wt_lbs FROM src_patients)
SELECT pt_ref_id AS patient_id,
       (SELECT count(*) FROM src_patients s WHERE s.pt_ref_id = d.pt_ref_id) AS n_rows,
       count(*) AS n_versions,
       count(DISTINCT dob) + max(CAST(dob IS NULL AS INTEGER)) AS n_dob,
       count(DISTINCT ht_in) + max(CAST(ht_in IS NULL AS INTEGER)) AS n_height,
       count(DISTINCT wt_lbs) + max(CAST(wt_lbs IS NULL AS INTEGER)) AS n_weight,
       min(wt_lbs) AS min_wt_lbs, max(wt_lbs) AS max_wt_lbs
FROM d GROUP BY pt_ref_id HAVING count(*) >= 2
"""

PATIENT_BMI_SQL = """
SELECT pt_ref_id AS patient_id, ht_in AS height_inches, wt_lbs AS weight_lbs, loaded_at,
       round_even(wt_lbs * 703 / nullif(ht_in * ht_in, 0) * 10, 0) / 10 AS bmi
FROM src_patients
"""

CURRENT_PATIENTS_SQL = """
SELECT patient_id, birth_date, height_inches, weight_lbs, loaded_at
FROM (SELECT pt_ref_id AS patient_id, dob AS birth_date, ht_in AS height_inches, wt_lbs AS weight_lbs,
             loaded_at, row_number() OVER (PARTITION BY pt_ref_id ORDER BY loaded_at DESC) AS rn
      FROM src_patients) t
WHERE rn = 1
"""

PATIENTS_WITHOUT_PROCEDURE_SQL = f"""
SELECT * FROM ({CURRENT_PATIENTS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM src_procedures p WHERE p.raw_pt_id = c.patient_id)
"""

HOSPITAL_FEED_QUALITY_SQL = rf"""
WITH f AS (
  SELECT hosp_code AS hospital_id,
         NOT (raw_proc_id IS NOT NULL AND regexp_matches(raw_proc_id, '^PRC_\d{{10}}\z')
              AND raw_pt_id IS NOT NULL AND regexp_matches(raw_pt_id, '^PAT_\d{{9}}\z')
              AND hosp_code IS NOT NULL
              AND joint_cd IS NOT NULL AND CAST(joint_cd AS VARCHAR) IN ('10', '20')) AS fails_contract,
         surg_dt IS NULL AS missing_date,
         surg_dt IS NOT NULL AND NOT {_valid_date("surg_dt")} AS bad_date,
         surg_time_min IS NULL OR isnan(surg_time_min) OR surg_time_min < 0 OR surg_time_min = 999.0
           AS bad_duration,
         coalesce(CASE WHEN {_valid_date("surg_dt")}
                       THEN date_diff('day', CAST(try_strptime(surg_dt, '%Y-%m-%d') AS DATE),
                                      CAST(timezone('UTC', loaded_at) AS DATE)) > 7 END, false) AS late_load
  FROM src_procedures)
SELECT hospital_id, count(*) AS n_rows,
       count(*) FILTER (WHERE fails_contract) AS n_fails_contract,
       count(*) FILTER (WHERE missing_date) AS n_missing_date,
       count(*) FILTER (WHERE bad_date) AS n_bad_date,
       count(*) FILTER (WHERE bad_duration) AS n_bad_duration,
       count(*) FILTER (WHERE late_load) AS n_late_load,
       count(*) FILTER (WHERE fails_contract OR missing_date OR bad_date OR bad_duration OR late_load)
         / count(*) * 100 AS issue_pct
FROM f GROUP BY hospital_id
"""

REFERENCE_SQL = {
    "hospital_feed_quality": HOSPITAL_FEED_QUALITY_SQL,
    "mapping_audit": MAPPING_AUDIT_SQL,
    "unmapped_codes": UNMAPPED_CODES_SQL,
    "unparseable_dates": UNPARSEABLE_DATES_SQL,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS_SQL,
    "sentinel_audit": SENTINEL_AUDIT_SQL,
    "column_completeness": COLUMN_COMPLETENESS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "orphan_readmissions": ORPHAN_READMISSIONS_SQL,
    "readmission_fanout": READMISSION_FANOUT_SQL,
    "patient_attribute_conflicts": PATIENT_ATTRIBUTE_CONFLICTS_SQL,
    "patient_bmi": PATIENT_BMI_SQL,
    "patient_upsert": CURRENT_PATIENTS_SQL,
    "patients_without_procedure": PATIENTS_WITHOUT_PROCEDURE_SQL,
}
