"""Queries without an exact answer, checked against exact values computed
independently (DuckDB over the same extract), brute force, or round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import approx, cohort, models
from cohortkit.plans.cohort_sql import COHORT_CLEAN_SQL, STANDARDIZED_PROCEDURES_SQL


def _rank_ok(values, v, q, tol):
    """Some rank between #(< v) and #(<= v) lies within tol*n of q*n."""
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - tol * n <= q * n <= hi + tol * n and v in values


def test_approx_duration_quantiles_within_rank_error(spark, con, folder):
    rows = approx.approx_duration_quantiles(spark, folder).collect()
    vals = {}
    for jt, x in con.execute(f"SELECT joint_type, surgical_duration_min FROM ({STANDARDIZED_PROCEDURES_SQL}) p "
                             "WHERE surgical_duration_min IS NOT NULL AND NOT isnan(surgical_duration_min)").fetchall():
        vals.setdefault(jt, []).append(x)
    groups = {r[0] for r in con.execute(f"SELECT DISTINCT joint_type FROM ({STANDARDIZED_PROCEDURES_SQL}) p").fetchall()}
    assert {r["joint_type"] for r in rows} == groups
    for r in rows:
        v = vals.get(r["joint_type"], [])
        assert r["n_values"] == len(v)
        if v:
            assert _rank_ok(v, r["value"], r["q"], 0.01), r
        else:
            assert r["value"] is None


def test_approx_distinct_patients_within_five_percent(spark, con, folder):
    exact = dict(con.execute(f"SELECT hospital_id, count(DISTINCT patient_id) FROM ({STANDARDIZED_PROCEDURES_SQL}) p "
                             "GROUP BY hospital_id").fetchall())
    for r in approx.approx_distinct_patients_by_hospital(spark, folder).collect():
        want = exact[r["hospital_id"]]
        assert abs(r["approx_patients"] - want) <= 0.05 * want, r


def test_approx_bmi_median_within_rank_error(spark, con, folder):
    vals = {}
    for jt, b in con.execute(f"SELECT joint_type, bmi FROM ({COHORT_CLEAN_SQL}) c WHERE bmi IS NOT NULL").fetchall():
        vals.setdefault(jt, []).append(b)
    for r in approx.approx_bmi_median_by_joint(spark, folder).collect():
        assert r["n_values"] == len(vals[r["joint_type"]])
        assert _rank_ok(vals[r["joint_type"]], r["approx_median"], 0.5, 0.01)


def test_approx_top_diagnoses_bounds(spark, con, folder):
    counts = dict(con.execute("SELECT diag_cd, count(*) FROM src_readmissions WHERE diag_cd IS NOT NULL "
                              "GROUP BY diag_cd").fetchall())
    n = sum(counts.values())
    got = approx.approx_top_diagnoses(spark, folder).collect()
    returned = {r["diag_cd"] for r in got}
    assert {c for c, k in counts.items() if k > 0.02 * n} <= returned
    assert all(counts[c] >= 0.01 * n for c in returned)
    assert all(abs(r["approx_count"] - counts[r["diag_cd"]]) <= 0.001 * n for r in got)
    order = sorted(got, key=lambda r: r["rank"])
    assert [r["rank"] for r in order] == list(range(1, len(order) + 1))
    assert order == sorted(got, key=lambda r: (-r["approx_count"], r["diag_cd"]))


def test_stratified_sample_bounds_and_repeatability(spark, folder):
    clean = cohort.cohort_clean(spark, folder)
    sizes = {r[0]: r[1] for r in clean.groupBy("joint_type").count().collect()}
    s1 = approx.stratified_cohort_sample(spark, folder)
    got = {r[0]: r[1] for r in s1.groupBy("joint_type").count().collect()}
    for jt, n in sizes.items():
        k = got.get(jt, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert s1.exceptAll(clean).count() == 0


def test_iterated_trimming_matches_brute_force(spark, con, folder):
    vals = [r[0] for r in con.execute(f"SELECT surgical_duration_min FROM ({STANDARDIZED_PROCEDURES_SQL}) p "
                                      "WHERE surgical_duration_min IS NOT NULL AND NOT isnan(surgical_duration_min)"
                                      ).fetchall()]
    want = []
    rnd = 0
    while vals:
        rnd += 1
        v = sorted(vals)
        q1, q3 = v[math.floor((len(v) - 1) * 0.25 + 0.5)], v[math.floor((len(v) - 1) * 0.75 + 0.5)]
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        keep = [x for x in v if lo <= x <= hi]
        want.append((rnd, len(v), q1, q3, len(v) - len(keep)))
        if len(keep) == len(v):
            break
        vals = keep
    got = [(r["round"], r["n_values"], r["q1"], r["q3"], r["n_removed"])
           for r in models.iterated_iqr_trimming(spark, folder).orderBy("round").collect()]
    assert got == want


def test_risk_model_scores_every_clean_row(spark, folder):
    scored = models.readmission_risk_model(spark, folder)
    n_clean = cohort.cohort_clean(spark, folder).count()
    stats = scored.agg(F.count("*").alias("n"), F.min("readmit_probability").alias("lo"),
                       F.max("readmit_probability").alias("hi"),
                       F.avg("readmit_probability").alias("mean_p"), F.avg("readmit_90day").alias("rate")).first()
    assert stats["n"] == n_clean and 0.0 <= stats["lo"] <= stats["hi"] <= 1.0
    # A fitted logistic model with an intercept reproduces the base rate on average.
    assert stats["mean_p"] == pytest.approx(stats["rate"], abs=0.02)


def test_calibration_covers_every_clean_row(spark, con, folder):
    got = sorted(models.readmission_risk_calibration(spark, folder).collect())
    n, readmitted = con.execute(f"SELECT count(*), sum(readmit_90day) FROM ({COHORT_CLEAN_SQL}) c").fetchone()
    assert [r["decile"] for r in got] == list(range(1, 11))
    assert sum(r["n_rows"] for r in got) == n and sum(r["readmit_count"] for r in got) == readmitted
    assert max(r["n_rows"] for r in got) - min(r["n_rows"] for r in got) <= 1
    predicted = [r["predicted_rate"] for r in got]
    assert predicted == sorted(predicted) and 0 <= predicted[0] and predicted[-1] <= 1
    assert sum(r["predicted_rate"] * r["n_rows"] for r in got) / n == pytest.approx(readmitted / n, abs=0.05)


def test_calibration_groups_of_few_equal_and_no_rows(spark):
    scored = spark.createDataFrame([(i % 2, 0.1) for i in range(13)], "readmit_90day long, readmit_probability double")
    got = models.calibration_table(scored).collect()
    assert sorted(r["n_rows"] for r in got) == [1] * 7 + [2] * 3 and {r["predicted_rate"] for r in got} == {0.1}
    assert models.calibration_table(scored.limit(0)).collect() == []


def test_a_single_patient_is_never_scored_by_its_own_rows(spark):
    rows = spark.createDataFrame([("a", 1)] * 3, "patient_id string, readmit_90day long")
    assert {r["readmit_probability"] for r in models.scores_of_unseen_patients(rows).collect()} == {0.5}


def test_clusters_cover_complete_rows(spark, folder):
    out = models.patient_clusters(spark, folder)
    clean = cohort.cohort_clean(spark, folder).dropna(subset=models.NUMERIC_FEATURES)
    assert out.count() == clean.count()
    sizes = out.groupBy("cluster", "cluster_size").count().collect()
    assert all(r["cluster_size"] == r["count"] for r in sizes)
    assert {r["cluster"] for r in sizes} <= set(range(models.N_CLUSTERS))


def test_chained_imputation_fills_only_missing(spark, folder):
    out = models.chained_imputation(spark, folder)
    q = cohort.cohort_quarantine(spark, folder)
    assert out.count() == q.count()
    for c in models.NUMERIC_FEATURES:
        assert out.where(F.col(c).isNull() | F.isnan(c)).count() == 0
    # Rows repeat a procedure id after join fan-out, so compare the observed
    # values as multisets rather than by joining on the id.
    for c in models.NUMERIC_FEATURES:
        kept = out.where(~F.col(f"{c}_imputed")).select("procedure_id", c)
        seen = q.where(F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) != 999.0)).select("procedure_id", c)
        assert kept.exceptAll(seen).count() == 0 and seen.exceptAll(kept).count() == 0, c


def test_export_round_trips(spark, folder):
    from cohortkit.plans import build
    from cohortkit.plans.cohort import FEATURE_COLUMNS
    from cohortkit.sources import storage
    clean = cohort.cohort_clean(spark, folder)
    parquet = build.cohort_export(spark, folder)
    assert parquet.columns == FEATURE_COLUMNS and parquet.schema == clean.schema
    assert parquet.exceptAll(clean).count() == 0 and clean.exceptAll(parquet).count() == 0
    root = build.output_root(spark, "cohort_export", folder)
    published = storage.latest_version(spark, root)
    csv = (spark.read.option("header", True).option("multiLine", True).option("nullValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(f"{published}/csv"))
    as_text = clean.select(*[F.col(c).cast("string").alias(c) for c in clean.columns])
    assert csv.columns == clean.columns
    assert csv.exceptAll(as_text).count() == 0 and as_text.exceptAll(csv).count() == 0
