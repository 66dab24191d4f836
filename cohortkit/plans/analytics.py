"""Analyses over the current procedure table and the cohort.

The current procedure table holds the newest loaded version of each
procedure (what the procedure upsert converges to).  Per-patient sequences
use the skew-safe operators of ``cohortkit.functions.sequences``, because the
placeholder patient for unregistered cases holds a large share of rows.
Everything else is grouped aggregation, partially aggregated before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import finite, pct, strict_date
from cohortkit.functions.frames import join_null_safe, lookup_join
from cohortkit.functions.sequences import with_previous, with_running_sum
from cohortkit.operators import contract as ct
from cohortkit.operators import joins as jn
from cohortkit.operators.standardize import latest_per_key
from cohortkit.plans.cohort import STRATUM, CohortRun
from cohortkit.session import materialize


def current_procedures(run: CohortRun) -> DataFrame:
    """The newest loaded version of each procedure id (exact text)."""
    return run.current


def _month(c) -> F.Column:
    return F.date_format(c, "yyyy-MM")


def patient_procedure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient: current procedures, hospitals visited, first and last date."""
    cur = current_procedures(CohortRun.from_folder(spark, folder, materialize=True))
    return cur.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_procedures"),
        F.count_distinct("hospital_id").alias("n_hospitals"),
        F.min("procedure_date").alias("first_date"),
        F.max("procedure_date").alias("last_date"))


def procedure_gaps_of(cur: DataFrame) -> DataFrame:
    dated = cur.where(F.col("patient_id").isNotNull() & F.col("procedure_date").isNotNull()) \
        .select("procedure_id", "patient_id", "procedure_date")
    prev = with_previous(dated, "patient_id", ["procedure_date", "procedure_id"],
                         ["procedure_id", "procedure_date"])
    return prev.select("procedure_id", "patient_id", "procedure_date",
                       "prev_procedure_id",
                       F.datediff("procedure_date", "prev_procedure_date").cast("int").alias("gap_days"))


def procedure_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """For each dated current procedure: the patient's previous procedure (by
    date, then id) and the days since it."""
    return procedure_gaps_of(current_procedures(CohortRun.from_folder(spark, folder, materialize=True)))


REVISION_WINDOW_DAYS = 365


def repeat_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with a further procedure within a year of an earlier one."""
    gaps = procedure_gaps(spark, folder)
    within = F.col("gap_days") <= REVISION_WINDOW_DAYS
    return (gaps.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("n_procedures"),
                 F.count_if(within).alias("n_within_365"),
                 F.min("gap_days").cast("int").alias("min_gap_days"))
            .where(F.col("n_within_365") > 0))


EPISODE_GAP_DAYS = 90


def episode_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Number each patient's procedures into care episodes; a gap of more than
    90 days starts a new episode."""
    # Written once: the running sum samples and reads its input several times.
    gaps = materialize(procedure_gaps(spark, folder), "procedure_gaps")
    starts = F.when(F.col("gap_days") > EPISODE_GAP_DAYS, F.lit(1)).otherwise(F.lit(0))
    numbered = with_running_sum(gaps, "patient_id", ["procedure_date", "procedure_id"], starts,
                                "_episode")
    numbered = numbered.withColumn("episode_no", (F.col("_episode") + F.lit(1)).cast("int"))
    episodes = numbered.groupBy("patient_id", "episode_no").agg(
        F.min("procedure_date").alias("episode_start"),
        F.count(F.lit(1)).alias("episode_size"))
    # The episode table is nearly as large as the rows, so copying it per salt
    # would multiply the shuffle; a busy patient's long episode is instead a
    # skewed partition that adaptive execution splits (salted without it).
    return lookup_join(numbered, episodes, ["patient_id", "episode_no"]).select(
        "procedure_id", "patient_id", "procedure_date", "episode_no", "episode_start", "episode_size")


def hospital_volume_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume per hospital: procedures, distinct patients, hips, knees."""
    cur = current_procedures(CohortRun.from_folder(spark, folder, materialize=True)).where(F.col("procedure_date").isNotNull())
    return cur.groupBy("hospital_id", _month("procedure_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_procedures"),
        F.count_distinct("patient_id").alias("n_patients"),
        F.count_if(F.col("joint_type") == "HIP").alias("n_hip"),
        F.count_if(F.col("joint_type") == "KNEE").alias("n_knee"))


TOP_PATIENTS = 20


def top_by_count(counts: DataFrame, count_col: str, k: int) -> DataFrame:
    """Rows whose competition rank by ``count_col`` (1 + rows with a larger
    count) is at most ``k``, ties kept, with ``rank``.

    The k-th largest count is found with a distributed top-k; every row at
    or above it ranks within ``k``.  Ranks come from the few distinct counts
    among the chosen rows, so no window ever spans all rows.
    """
    kth = counts.orderBy(F.col(count_col).desc()).limit(k).agg(F.min(count_col).alias("_kth"))
    chosen = counts.crossJoin(F.broadcast(kth)).where(F.col(count_col) >= F.col("_kth")).drop("_kth")
    levels = chosen.groupBy(count_col).agg(F.count(F.lit(1)).alias("_m"))
    w = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(count_col, (F.coalesce(F.sum("_m").over(w), F.lit(0)) + F.lit(1))
                          .cast("int").alias("rank"))
    # At most k distinct counts qualify, so the rank table has at most k rows.
    return chosen.join(F.broadcast(ranks), count_col, "inner")


def top_patients_by_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """The patients ranked 20 or better by current procedure count, ties kept."""
    cur = current_procedures(CohortRun.from_folder(spark, folder, materialize=True)).where(F.col("patient_id").isNotNull())
    counts = cur.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_procedures"))
    return top_by_count(counts, "n_procedures", TOP_PATIENTS).select("patient_id", "n_procedures", "rank")


def hospital_outlier_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital: cohort rows, rows flagged by the cohort-wide duration
    fences, unflaggable rows and the flagged share."""
    f = CohortRun.from_folder(spark, folder, materialize=True).features
    flag = F.col("surgical_duration_min_outlier_iqr")
    agg = f.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(flag).alias("n_flagged"),
        F.count_if(flag.isNull()).alias("n_unflaggable"))
    return agg.withColumn("flagged_pct", pct(F.col("n_flagged"), F.col("n_rows") - F.col("n_unflaggable")))


def quarantine_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital: cohort rows, quarantined rows and their share."""
    run = CohortRun.from_folder(spark, folder, materialize=True)
    v = ct.all_rules_pass(run.cfg.contract)
    agg = run.features.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~v).alias("n_quarantined"))
    return agg.withColumn("quarantined_pct", pct(F.col("n_quarantined"), F.col("n_rows")))


def _rate(df: DataFrame, keys) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_count"),
                 F.sum("readmit_90day").cast("long").alias("readmit_count"))
            .withColumn("readmit_pct", pct(F.col("readmit_count"), F.col("n_count"))))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return CohortRun.from_folder(spark, folder, materialize=True).clean


def bmi_class(c) -> F.Column:
    """Standard BMI classes: under, normal, over, obese_1, obese_2, obese_3."""
    b = F.col(c) if isinstance(c, str) else c
    return (F.when(b < 18.5, "under").when(b < 25, "normal").when(b < 30, "over")
            .when(b < 35, "obese_1").when(b < 40, "obese_2").when(b >= 40, "obese_3"))


def bmi_class_readmission(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rate of the clean cohort by BMI class and joint type."""
    clean = _clean(spark, folder).withColumn("bmi_class", bmi_class("bmi"))
    return _rate(clean, [STRATUM, "bmi_class"])


def age_band_readmission(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rate of the clean cohort by ten-year age band and joint type."""
    clean = _clean(spark, folder).withColumn(
        "age_band", (F.floor(finite("age_at_procedure") / F.lit(10.0)) * F.lit(10)).cast("int"))
    return _rate(clean, [STRATUM, "age_band"])


def readmission_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly readmission rate of the clean cohort by joint type."""
    clean = _clean(spark, folder).withColumn("month", _month("procedure_date"))
    return _rate(clean, ["month", STRATUM]).select("month", STRATUM, "n_count", "readmit_count",
                                                   "readmit_pct")


def rolling_readmission_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing three-month readmission rate per hospital, month by month.

    Rows are first reduced to one per (hospital, month); the trailing window
    then runs over those monthly rows, ranged on a month index so months
    without rows count as empty."""
    clean = _clean(spark, folder).where(F.col("procedure_date").isNotNull())
    month_idx = (F.year("procedure_date") * F.lit(12) + F.month("procedure_date") - F.lit(1))
    monthly = clean.groupBy("hospital_id", month_idx.alias("_m")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("readmit_90day").alias("_r"))
    w = Window.partitionBy("hospital_id").orderBy("_m").rangeBetween(-2, 0)
    out = monthly.select(
        "hospital_id",
        F.format_string("%04d-%02d", (F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"))
        .alias("month"),
        F.sum("_n").over(w).cast("long").alias("n_count_3m"),
        F.sum("_r").over(w).cast("long").alias("readmit_count_3m"))
    return out.withColumn("readmit_pct_3m", pct(F.col("readmit_count_3m"), F.col("n_count_3m")))


def readmission_diagnosis_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis codes of 90-day readmissions per joint type with shares."""
    readm = _clean(spark, folder).where(F.col("readmit_90day") == 1)
    by_code = readm.groupBy(STRATUM, "readmit_icd10").agg(F.count(F.lit(1)).alias("n_rows"))
    per_joint = readm.groupBy(STRATUM).agg(F.count(F.lit(1)).alias("_total"))
    return (join_null_safe(by_code, per_joint, [STRATUM], "left")
            .select(STRATUM, "readmit_icd10", "n_rows", pct(F.col("n_rows"), F.col("_total")).alias("pct_of_joint")))


def days_to_readmission_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly histogram of days from procedure to readmission (before
    validation), by joint type, negative gaps included."""
    f = CohortRun.from_folder(spark, folder, materialize=True).features
    gap = F.datediff(strict_date(F.col("readmission_date")), F.col("procedure_date"))
    return (f.where(F.col("procedure_date").isNotNull() & gap.isNotNull())
            .groupBy(STRATUM, F.floor(gap / F.lit(7)).cast("int").alias("week"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def readmission_window_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per current procedure: whether a readmission followed within 90 days,
    the days to the first one and the number of readmission rows."""
    run = CohortRun.from_folder(spark, folder, materialize=True)
    return flags_for(current_procedures(run), run.readmissions)


def flags_for(cur: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Per current procedure: 90-day flag (never NULL), days to the first
    valid readmission on or after the procedure, and the number of matching
    readmission rows (valid dates or not)."""
    counted = (readmissions.where(F.col("procedure_id").isNotNull())
               .select("procedure_id", strict_date(F.col("readmission_date")).alias("_rd"),
                       F.lit(1).alias("_one")))
    j = jn.join_keyed(cur.select("procedure_id", "procedure_date"), counted, "procedure_id", "left")
    gap = F.datediff(F.col("_rd"), F.col("procedure_date"))
    return (j.groupBy("procedure_id", "procedure_date")
            .agg(F.max(F.when(gap.between(0, 90), 1).otherwise(0)).cast("int").alias("readmit_90day"),
                 F.min(F.when(gap >= 0, gap)).cast("int").alias("days_to_readmission"),
                 F.count("_one").alias("n_readmissions")))


def readmission_history_of(cur: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Readmissions of known patients' procedures, numbered per patient by date
    (undated last), then procedure id.  Records of one procedure and date are
    one readmission, described by the newest load."""
    dated = readmissions.where(F.col("procedure_id").isNotNull()).withColumn(
        "readmission_date", strict_date(F.col("readmission_date")))
    newest = latest_per_key(dated, ["procedure_id", "readmission_date"], [F.col("loaded_at").desc_nulls_last()])
    index = cur.where(F.col("patient_id").isNotNull()).select("procedure_id", "patient_id", "procedure_date")
    rows = newest.drop("loaded_at").join(index, "procedure_id").withColumn("undated", F.col("readmission_date").isNull())
    numbered = with_running_sum(rows, "patient_id", ["undated", "readmission_date", "procedure_id"], F.lit(1),
                                "readmission_no")
    return numbered.select(
        "patient_id", F.col("readmission_no").cast("long"), "procedure_id", "procedure_date", "readmission_date",
        "readmit_icd10", F.datediff("readmission_date", "procedure_date").alias("days_since_procedure"))


def patient_readmission_history(spark: SparkSession, folder: str) -> DataFrame:
    """All readmissions of each patient with the days since the procedure they
    follow, to follow patients with several episodes."""
    run = CohortRun.from_folder(spark, folder, materialize=True)
    return readmission_history_of(current_procedures(run), run.readmissions)
