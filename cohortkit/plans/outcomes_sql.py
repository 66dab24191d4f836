"""Reference SQL (DuckDB dialect) for adjusted readmission outcomes; tests compare
each statement with its Spark job."""

from cohortkit.plans.analytics_sql import CURRENT_PROCEDURES_SQL, READMISSION_WINDOW_FLAGS_SQL
from cohortkit.plans.cohort_sql import COHORT_CLEAN_SQL

READMISSION_FREE_SURVIVAL_SQL = f"""
WITH followed AS (
  SELECT c.joint_type, f.days_to_readmission AS d,
         date_diff('day', f.procedure_date, (SELECT CAST(max(loaded_at) AS DATE) FROM src_readmissions)) AS days
  FROM ({READMISSION_WINDOW_FLAGS_SQL}) f JOIN ({CURRENT_PROCEDURES_SQL}) c USING (procedure_id)
  WHERE f.procedure_date IS NOT NULL),
times AS (SELECT joint_type, coalesce(d <= days, false) AS event, CASE WHEN d <= days THEN d ELSE days END AS day
          FROM followed WHERE days >= 0),
events AS (SELECT e.joint_type, e.day, count(*) AS n_events,
                  (SELECT count(*) FROM times t WHERE t.joint_type IS NOT DISTINCT FROM e.joint_type AND t.day >= e.day) AS n_at_risk
           FROM times e WHERE event GROUP BY e.joint_type, e.day)
SELECT joint_type, CAST(day AS INTEGER) AS day, n_at_risk, n_events,
       product(1 - n_events / n_at_risk) OVER (PARTITION BY joint_type ORDER BY day) AS survival
FROM events
"""

HOSPITAL_STANDARDIZED_READMISSION_SQL = f"""
WITH mix AS (
  SELECT hospital_id, readmit_90day,
         avg(readmit_90day) OVER (PARTITION BY joint_type, floor(age_at_procedure / 10),
             CASE WHEN bmi < 18.5 THEN 0 WHEN bmi < 25 THEN 1 WHEN bmi < 30 THEN 2 WHEN bmi < 35 THEN 3 WHEN bmi < 40 THEN 4
                  WHEN bmi >= 40 THEN 5 END) AS risk
  FROM ({COHORT_CLEAN_SQL}) c)
SELECT hospital_id, count(*) AS n_count, CAST(sum(readmit_90day) AS BIGINT) AS observed, sum(risk) AS expected,
       sum(readmit_90day) / nullif(sum(risk), 0) AS ratio
FROM mix GROUP BY hospital_id
"""

READMISSION_NOWCAST_SQL = r"""
WITH r AS (SELECT case_ref_id, CASE WHEN regexp_full_match(re_dt, '\d{4}-\d{2}-\d{2}')
                                    THEN CAST(try_strptime(re_dt, '%Y-%m-%d') AS DATE) END AS d, min(loaded_at) AS first_load
           FROM src_readmissions GROUP BY 1, 2),
delays AS (SELECT year(d) * 12 + month(d) AS m,
                  greatest(year(first_load) * 12 + month(first_load) - year(d) * 12 - month(d), 0) AS delay
           FROM r WHERE case_ref_id IS NOT NULL AND d IS NOT NULL),
months AS (SELECT m, count(*) FILTER (WHERE delay = 0) AS n_first, count(*) AS n_final FROM delays GROUP BY m),
factors AS (SELECT a.m, k, coalesce(count(*) FILTER (WHERE delay <= k + 1) / nullif(count(*) FILTER (WHERE delay <= k), 0), 1) AS f
            FROM months a, range((SELECT max(delay) FROM delays)) t(k), delays b WHERE b.m <= a.m - k - 1 GROUP BY a.m, k)
SELECT printf('%04d-%02d', (m - 1) // 12, (m - 1) % 12 + 1) AS month, n_first,
       n_first * coalesce((SELECT product(f) FROM factors x WHERE x.m = months.m), 1) AS n_expected, n_final
FROM months WHERE m < (SELECT year(max(loaded_at)) * 12 + month(max(loaded_at)) FROM src_readmissions)
"""

REFERENCE_SQL = {
    "readmission_free_survival": READMISSION_FREE_SURVIVAL_SQL,
    "hospital_standardized_readmission": HOSPITAL_STANDARDIZED_READMISSION_SQL,
    "readmission_nowcast": READMISSION_NOWCAST_SQL,
}
