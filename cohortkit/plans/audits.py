"""Data-quality audits of the raw feeds and of the cohort joins.

Each audit is one aggregation per feed that computes every count in a single
pass (partial aggregation on the map side), then reshapes the one-row result
into the report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import load_config
from cohortkit.functions.columns import pct, strict_date
from cohortkit.functions.frames import join_null_safe
from cohortkit.functions.quantiles import exact_quantiles
from cohortkit.operators import contract as ct
from cohortkit.operators import joins as jn
from cohortkit.operators import measures as ms
from cohortkit.operators import standardize as st
from cohortkit.plans.cohort import (JOINT_SOURCE_COLUMN, PATIENT_COLUMNS, READMISSION_COLUMNS,
                                    CohortRun)
from cohortkit.sources import feeds

SENTINEL = 999.0


def _stack(one_row: DataFrame, rows: list[dict], columns: list[str]) -> DataFrame:
    """Turn a one-row aggregate into several rows: each dict maps an output
    column to a Column over the aggregate."""
    structs = [F.struct(*[r[c].alias(c) for c in columns]) for r in rows]
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in columns])


def mapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check every column mapping against its raw feed's schema (metadata
    only): does the raw column exist, and does another mapping of the same
    source produce the same standard name?"""
    mappings = feeds.read_table(spark, folder, feeds.COLUMN_MAPPINGS)
    present_rows = [(feeds.SOURCE_OF_FEED[name], col)
                    for name in feeds.RAW_FEEDS
                    for col in feeds.read_schema_only(spark, folder, name).fieldNames()]
    present = spark.createDataFrame(present_rows, "source string, raw_name string") \
        .withColumn("_present", F.lit(True))
    dup = (mappings.groupBy("source", "standard_name").agg(F.count(F.lit(1)).alias("_n")))
    return (mappings.join(F.broadcast(present), ["source", "raw_name"], "left")
            .join(dup, ["source", "standard_name"], "left")
            .select("source", "raw_name", "standard_name",
                    F.coalesce(F.col("_present"), F.lit(False)).alias("present"),
                    (F.col("_n") > 1).alias("duplicate_target")))


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Joint codes of the procedure feed that no value mapping labels, with
    their row counts (NULL counts as one code)."""
    cfg = load_config(spark, folder)
    vm = cfg.value_map_for(JOINT_SOURCE_COLUMN)
    raw = feeds.read_table(spark, folder, feeds.PROCEDURES)
    if vm is not None and vm.table is not None:
        unmapped = raw.join(vm.table, F.col("joint_cd").cast("string") == F.col("code"), "left_anti")
    else:
        codes = list(vm.as_dict()) if vm else []
        unmapped = raw.where(~F.coalesce(F.col("joint_cd").cast("string").isin(codes), F.lit(False)))
    return (unmapped.groupBy("joint_cd")
            .agg(F.count(F.lit(1)).alias("n_rows")))


DATE_COLUMNS = [(feeds.PROCEDURES, "surg_dt"), (feeds.READMISSIONS, "re_dt"), (feeds.PATIENTS, "dob")]


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and unparseable date texts of each feed's date column."""
    out = None
    for table, col in DATE_COLUMNS:
        c = F.col(col)
        agg = feeds.read_table(spark, folder, table).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(c.isNull()).alias("n_null"),
            F.count_if(c.isNotNull() & strict_date(c).isNull()).alias("n_invalid"))
        row = agg.select(F.lit(table).alias("source_table"), F.lit(col).alias("column_name"),
                         "n_rows", "n_null", "n_invalid",
                         (F.col("n_rows") - F.col("n_null") - F.col("n_invalid")).alias("n_valid"))
        out = row if out is None else out.unionByName(row)
    return out


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats per feed and keys (first column) loaded in more than one
    version.  Distinct rows are found with one grouping on all columns, where
    NULL equals NULL and NaN equals NaN."""
    out = None
    for table in feeds.RAW_FEEDS:
        df = feeds.read_table(spark, folder, table)
        key = df.columns[0]
        # One chain of partially aggregated shuffles: full rows, then keys,
        # then the totals, so every row crosses the network once.
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        per_key = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_v"), F.sum("_c").alias("_r"))
        row = per_key.agg(
            F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.sum("_v"), F.lit(0)).cast("long").alias("n_distinct_rows"),
            F.count_if(F.col("_v") > 1).alias("n_keys_repeated"),
        ).select(F.lit(table).alias("source_table"), "n_rows", "n_distinct_rows",
                 (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeats"), "n_keys_repeated")
        out = row if out is None else out.unionByName(row)
    return out


SENTINEL_COLUMNS = [(feeds.PROCEDURES, "surg_time_min"), (feeds.PATIENTS, "ht_in"),
                    (feeds.PATIENTS, "wt_lbs")]


def sentinel_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, NaN, sentinel, zero and negative counts of the numeric columns."""
    out = None
    for table in (feeds.PROCEDURES, feeds.PATIENTS):
        cols = [c for t, c in SENTINEL_COLUMNS if t == table]
        df = feeds.read_table(spark, folder, table)
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in cols:
            x = F.col(c)
            aggs += [F.count_if(x.isNull()).alias(f"{c}__null"),
                     F.count_if(F.isnan(x)).alias(f"{c}__nan"),
                     F.count_if(~F.isnan(x) & (x == F.lit(SENTINEL))).alias(f"{c}__sentinel"),
                     F.count_if(~F.isnan(x) & (x == F.lit(0.0))).alias(f"{c}__zero"),
                     F.count_if(~F.isnan(x) & (x < F.lit(0.0))).alias(f"{c}__negative")]
        one = df.agg(*aggs)
        rows = [{"source_table": F.lit(table), "column_name": F.lit(c), "n_rows": F.col("n_rows"),
                 "n_null": F.col(f"{c}__null"), "n_nan": F.col(f"{c}__nan"),
                 "n_sentinel": F.col(f"{c}__sentinel"), "n_zero": F.col(f"{c}__zero"),
                 "n_negative": F.col(f"{c}__negative")} for c in cols]
        part = _stack(one, rows, ["source_table", "column_name", "n_rows", "n_null", "n_nan",
                                  "n_sentinel", "n_zero", "n_negative"])
        out = part if out is None else out.unionByName(part)
    return out


# Text that is empty or only white space.
BLANK_PATTERN = r"^\s*\z"


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of NULL and blank values in every column of the three feeds."""
    out = None
    for table in feeds.RAW_FEEDS:
        df = feeds.read_table(spark, folder, table)
        types = dict(df.dtypes)
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
            blank = F.count_if(F.col(c).rlike(BLANK_PATTERN)) if types[c] == "string" else F.lit(0).cast("long")
            aggs.append(blank.alias(f"b{i}"))
        one = df.agg(*aggs)
        rows = [{"source_table": F.lit(table), "column_name": F.lit(c), "n_rows": F.col("n_rows"),
                 "n_null": F.col(f"n{i}"), "n_blank": F.col(f"b{i}"),
                 "missing_pct": pct(F.col(f"n{i}") + F.col(f"b{i}"), F.col("n_rows"))}
                for i, c in enumerate(df.columns)]
        part = _stack(one, rows, ["source_table", "column_name", "n_rows", "n_null", "n_blank",
                                  "missing_pct"])
        out = part if out is None else out.unionByName(part)
    return out


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


LATE_FEEDS = [(feeds.PROCEDURES, "surg_dt"), (feeds.READMISSIONS, "re_dt")]
LATE_AFTER_DAYS = 7


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded more than a week after their event date, per feed."""
    out = None
    for table, col in LATE_FEEDS:
        df = feeds.read_table(spark, folder, table)
        event = strict_date(F.col(col))
        delay = F.datediff(utc_date(F.col("loaded_at")), event)
        row = (df.where(event.isNotNull()).select(delay.alias("d"))
               .agg(F.count(F.lit(1)).alias("n_checked"),
                    F.count_if(F.col("d") > LATE_AFTER_DAYS).alias("n_late"),
                    F.count_if(F.col("d") < 0).alias("n_early"),
                    F.max("d").cast("int").alias("max_delay_days"))
               .select(F.lit(table).alias("source_table"), "*"))
        out = row if out is None else out.unionByName(row)
    return out


def orphan_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rows whose procedure id matches no procedure row (exact
    text, any version); rows with a NULL id are included."""
    run = CohortRun.from_folder(spark, folder)
    proc_ids = run.raw.procedures.select(F.col("raw_proc_id").alias("procedure_id")) \
        .where(F.col("procedure_id").isNotNull())
    return jn.join_unmatched(run.readmissions, proc_ids, "procedure_id").select(*READMISSION_COLUMNS)


def readmission_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Procedures with two or more readmission rows: rows, distinct versions
    and distinct readmission dates."""
    raw = feeds.read_table(spark, folder, feeds.READMISSIONS).where(F.col("case_ref_id").isNotNull())
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (versions.groupBy("case_ref_id")
            .agg(F.sum("_c").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"),
                 F.count_distinct("re_dt").alias("n_dates"))
            .where(F.col("n_rows") >= 2)
            .withColumnRenamed("case_ref_id", "procedure_id"))


def _distinct_with_null(c: str) -> F.Column:
    """Distinct values of ``c`` with NULL counting as one more value."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def patient_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Patients whose baseline records disagree on birth date, height or
    weight."""
    return attribute_conflicts(feeds.read_table(spark, folder, feeds.PATIENTS))


def attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Patients with different values in ``raw``, with the number of each.  Distinct values
    take a copy of a row for each column to count, so only these patients' rows are counted."""
    values = F.struct("dob", "ht_in", "wt_lbs")
    differing = raw.groupBy("pt_ref_id").agg(F.min(values).alias("_least"), F.max(values).alias("_most")) \
        .where("_least != _most").select("pt_ref_id")
    combos = join_null_safe(raw, differing, ["pt_ref_id"], "left_semi").groupBy("pt_ref_id", "dob", "ht_in", "wt_lbs").agg(F.count(F.lit(1)).alias("_c"))
    return (combos.groupBy("pt_ref_id")
            .agg(F.sum("_c").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"),
                 _distinct_with_null("dob").cast("long").alias("n_dob"),
                 _distinct_with_null("ht_in").cast("long").alias("n_height"),
                 _distinct_with_null("wt_lbs").cast("long").alias("n_weight"),
                 F.min("wt_lbs").alias("min_wt_lbs"),
                 F.max("wt_lbs").alias("max_wt_lbs"))
            .where(F.col("n_versions") >= 2)
            .withColumnRenamed("pt_ref_id", "patient_id"))


def duration_quartiles_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank quartiles and median of duration per hospital."""
    procs = CohortRun.from_folder(spark, folder).procedures
    return exact_quantiles(procs, "surgical_duration_min", [0.25, 0.5, 0.75], by=["hospital_id"],
                           method="nearest", names=["q1", "q2", "q3"])


def patient_bmi(spark: SparkSession, folder: str) -> DataFrame:
    """BMI of every patient baseline record as given (sentinels and unit
    mistakes produce implausible values on purpose)."""
    pats = CohortRun.from_folder(spark, folder).patients
    return pats.select("patient_id", "height_inches", "weight_lbs", "loaded_at",
                       ms.bmi("weight_lbs", "height_inches").alias("bmi"))


def current_patients(run: CohortRun) -> DataFrame:
    """The newest record of each patient (what the patient upsert converges to)."""
    return st.latest_load_per_key(run.patients, "patient_id").select(*PATIENT_COLUMNS)


def patients_without_procedure(spark: SparkSession, folder: str) -> DataFrame:
    """Current patient records whose id appears on no procedure row."""
    run = CohortRun.from_folder(spark, folder)
    ids = run.raw.procedures.select(F.col("raw_pt_id").alias("patient_id")) \
        .where(F.col("patient_id").isNotNull())
    return jn.join_unmatched(current_patients(run), ids, "patient_id").select(*PATIENT_COLUMNS)


PROCEDURE_RULE_COLUMNS = ("procedure_id", "patient_id", "hospital_id", "joint_type")


def hospital_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital (exact text, NULL as one group): procedure rows, rows
    failing a contract rule on procedure columns, missing and unparseable
    dates, unusable durations (NULL, NaN, negative or the sentinel), loads
    more than a week after the procedure date, and the share of rows with
    any of these issues.  One aggregation over the raw feed."""
    run = CohortRun.from_folder(spark, folder)
    renamed = st.rename_columns(run.raw.procedures, run.cfg.mapping("procedures"))
    vm = run.cfg.value_map_for(JOINT_SOURCE_COLUMN)
    if vm is not None:
        renamed = st.map_values(renamed, vm.source_column, vm.target_column, vm.mapping)
    contract = run.cfg.contract.restricted_to(PROCEDURE_RULE_COLUMNS)
    text = F.col("procedure_date")
    date = strict_date(text)
    d = F.col("surgical_duration_min")
    issues = {
        "fails_contract": ~ct.all_rules_pass(contract),
        "missing_date": text.isNull(),
        "bad_date": text.isNotNull() & date.isNull(),
        "bad_duration": d.isNull() | F.isnan(d) | (d < 0) | (d == F.lit(SENTINEL)),
        "late_load": F.coalesce(F.datediff(utc_date(F.col("loaded_at")), date) > LATE_AFTER_DAYS, F.lit(False)),
    }
    flagged = renamed.select("hospital_id", *[c.alias(n) for n, c in issues.items()])
    any_issue = F.lit(False)
    for n in issues:
        any_issue = any_issue | F.col(n)
    return (flagged.groupBy("hospital_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count_if(F.col(n)).alias(f"n_{n}") for n in issues],
                 F.count_if(any_issue).alias("_any"))
            .withColumn("issue_pct", pct(F.col("_any"), F.col("n_rows")))
            .drop("_any"))
