"""Approximate statistics with bounded error, and sampling.

Sketches (``percentile_approx``, HyperLogLog++ in ``approx_count_distinct``)
merge partial results from every task, so their cost stays flat per group
however large the group; exact counts are used where they are as cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import finite
from cohortkit.plans.cohort import STRATUM, CohortRun
from cohortkit.sources import feeds

# Rank error of the quantile sketch is at most n / accuracy: 0.01% here,
# well inside the 1% tolerance these reports promise.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation: 1%, so a 5% error is 5 sigma.
DISTINCT_RSD = 0.01

DURATION_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration percentiles per joint type, one row per (joint
    type, q), with the exact number of values."""
    procs = CohortRun.from_folder(spark, folder).procedures
    x = finite("surgical_duration_min")
    agg = procs.groupBy(STRATUM).agg(
        F.count(x).alias("n_values"),
        F.percentile_approx(x, F.array(*[F.lit(p) for p in DURATION_PROBS]), QUANTILE_ACCURACY).alias("_v"))
    return agg.select(
        STRATUM, F.posexplode(F.array(*[F.lit(p) for p in DURATION_PROBS])).alias("_i", "q"),
        "n_values", "_v").select(STRATUM, "q", "n_values",
                                 F.when(F.col("n_values") > 0, F.col("_v")[F.col("_i")]).alias("value"))


def approx_distinct_patients_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct patients per hospital, with exact row counts."""
    procs = CohortRun.from_folder(spark, folder).procedures
    return procs.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("patient_id", DISTINCT_RSD).cast("double").alias("approx_patients"))


def approx_bmi_median_by_joint(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median BMI of the clean cohort per joint type."""
    clean = CohortRun.from_folder(spark, folder, materialize=True).clean
    x = finite("bmi")
    return clean.groupBy(STRATUM).agg(
        F.count(x).alias("n_values"),
        F.percentile_approx(x, 0.5, QUANTILE_ACCURACY).alias("approx_median"))


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def stratified_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``; repeated
    rows are drawn separately, and every stratum is sampled at the same rate.
    The same seed and rows give the same sample, however they are partitioned:
    identical rows are numbered, and a hash of the whole row, its number and the
    seed decides."""
    row = F.xxhash64(*[F.col(c) for c in df.columns])
    number = F.row_number().over(Window.partitionBy(*df.columns).orderBy(F.lit(0)))
    draw = F.pmod(F.xxhash64(row, "_number", F.lit(seed)), F.lit(1 << 40))
    return df.withColumn("_number", number).where(draw < int(fraction * (1 << 40))).drop("_number")


def stratified_cohort_sample(spark: SparkSession, folder: str) -> DataFrame:
    """One-percent sample of the clean cohort within each joint type."""
    clean = CohortRun.from_folder(spark, folder, materialize=True).clean
    return stratified_sample(clean, SAMPLE_FRACTION, SAMPLE_SEED)


HEAVY_SHARE = 0.01


def approx_top_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis codes holding at least 1% of coded readmission rows, with
    counts and rank (exact counts: a grouped count is as cheap as a sketch)."""
    raw = feeds.read_table(spark, folder, feeds.READMISSIONS).where(F.col("diag_cd").isNotNull())
    counts = raw.groupBy("diag_cd").agg(F.count(F.lit(1)).alias("approx_count"))
    total = raw.agg(F.count(F.lit(1)).alias("_N"))
    heavy = (counts.crossJoin(F.broadcast(total))
             .where(F.col("approx_count") >= F.lit(HEAVY_SHARE) * F.col("_N")).drop("_N"))
    # At most 1 / HEAVY_SHARE codes qualify, so this window is tiny.
    w = Window.orderBy(F.col("approx_count").desc(), F.col("diag_cd").asc())
    return heavy.withColumn("rank", F.row_number().over(w).cast("int"))
