"""The registry as it was known at earlier times: baselines in force at surgery,
restated yearly reports, changes between releases and record histories."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import pct
from cohortkit.functions.sequences import with_previous, with_running_sum
from cohortkit.operators import contract as ct
from cohortkit.operators import measures as ms
from cohortkit.operators.asof import first_seen, join_last_known, latest_at_each
from cohortkit.operators.standardize import latest_per_key
from cohortkit.plans.cohort import FEATURE_COLUMNS, STRATUM, CohortRun, _published

OUTLIER_FLAG = "surgical_duration_min_outlier_iqr"


def baselines_of(procedures: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per procedure with the patient record in force at surgery."""
    joined = join_last_known(procedures.select("procedure_id", "patient_id", "procedure_date"), patients,
                             "patient_id", "procedure_date", "loaded_at", "baseline", "known_at_surgery")
    return joined.select(
        "procedure_id", "patient_id", "procedure_date", F.col("baseline.loaded_at").alias("baseline_loaded_at"),
        "baseline.height_inches", "baseline.weight_lbs",
        ms.age_at_event(F.col("baseline.birth_date"), "procedure_date").alias("age_at_procedure"),
        ms.bmi(F.col("baseline.weight_lbs"), F.col("baseline.height_inches")).alias("bmi"), "known_at_surgery")


def baseline_at_surgery(spark: SparkSession, folder: str) -> DataFrame:
    """Every current procedure with the patient record known at surgery, so that a
    corrected weight neither doubles a patient nor leaks back in time."""
    run = CohortRun.from_folder(spark, folder, materialize=True)
    return baselines_of(run.current, run.patients)


def clean_cohorts_at(run: CohortRun, instants: Sequence[dt.datetime]) -> DataFrame:
    """The clean cohort as known just before each of ``instants`` (ascending, UTC),
    told apart by ``state``.  It has all feature columns but the outlier flag."""
    procedures, patients, readmissions = (df.withColumn("seen", first_seen("loaded_at", instants)) for df in
                                          (run.procedures, run.patients, run.readmissions))
    latest = latest_at_each(procedures, "patient_id", ["procedure_date", "procedure_id", "loaded_at"], "seen", len(instants))
    rows = latest.drop("loaded_at")
    for other, key in ((patients, "patient_id"), (readmissions, "procedure_id")):
        known = other.drop("loaded_at").withColumnRenamed(key, "_key")
        rows = rows.join(known, (F.col(key) == F.col("_key")) & (F.col("seen") <= F.col("state")), "left").drop("_key", "seen")
    features = ms.clinical_metrics(rows).select("state", *[c for c in FEATURE_COLUMNS if c != OUTLIER_FLAG])
    return ct.validate_clean(features, run.cfg.contract)


def year_ends(run: CohortRun) -> list[dt.datetime]:
    """Every 1 January after the first load of any feed, up to the first one after the last."""
    spans = [df.agg(F.year(F.min("loaded_at")).alias("first"), F.year(F.max("loaded_at")).alias("last"))
             for df in (run.procedures, run.readmissions, run.patients)]
    first, last = spans[0].union(spans[1]).union(spans[2]).agg(F.min("first"), F.max("last")).first()
    return [] if first is None else [dt.datetime(y + 1, 1, 1) for y in range(first, last + 1)]


def restated_rates(run: CohortRun, instants: Sequence[dt.datetime]) -> DataFrame:
    """Readmission rates by procedure year as known at each 1 January of ``instants``."""
    if not instants:        # no rows were ever loaded
        instants = [dt.datetime(1970, 1, 1)]
    as_of = F.element_at(F.array(*[F.lit(i.date()) for i in instants]), F.col("state") + 1)
    rates = (clean_cohorts_at(run, instants).select(as_of.alias("as_of"), F.year("procedure_date").alias("procedure_year"),
                                                    STRATUM, "readmit_90day")
             .where(F.col("procedure_year") < F.year("as_of")).groupBy("as_of", "procedure_year", STRATUM)
             .agg(F.count("*").alias("n_count"), F.sum("readmit_90day").alias("readmit_count")))
    rates = rates.withColumn("readmit_pct", pct("readmit_count", "n_count"))
    at_first = F.when(F.year("as_of") == F.col("procedure_year") + 1, F.col("readmit_pct"))
    return rates.withColumn("first_readmit_pct", F.max(at_first).over(Window.partitionBy("procedure_year", STRATUM)))


def annual_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's readmission rates as known at every later year end, next to the
    rate first published, to see how late and corrected rows change them."""
    run = CohortRun.from_folder(spark, folder)
    return restated_rates(run, year_ends(run))


LAST_RELEASE = dt.datetime(2026, 1, 1)


def cohort_changes(spark: SparkSession, folder: str, release: dt.datetime = LAST_RELEASE) -> DataFrame:
    """Patients whose clean cohort rows differ from those known before ``release``
    (UTC): ``added``, ``removed`` or ``changed``, and in which columns."""
    cohorts = clean_cohorts_at(CohortRun.from_folder(spark, folder), [release, dt.datetime(9999, 1, 1)])
    columns = [c for c in cohorts.columns if c != "state"]
    rows = cohorts.groupBy(*columns).agg(F.max(F.col("state") == 0).alias("before"), F.max(F.col("state") == 1).alias("after"))
    # A patient has one latest procedure, so the sets hold a few values each.
    compared = [c for c in columns if c != "patient_id"]

    def values(c: str, when: str):
        return F.array_sort(F.collect_set(F.when(F.col(when), F.struct(c))))

    patients = rows.groupBy("patient_id").agg(
        F.bool_or("before").alias("before"), F.bool_or("after").alias("after"),
        F.bool_or(F.col("before") != F.col("after")).alias("differs"),
        *[(~values(c, "before").eqNullSafe(values(c, "after"))).alias(f"_{c}") for c in compared]).where("differs")
    change = F.when(~F.col("before"), "added").when(~F.col("after"), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in sorted(compared)]))
    return patients.select("patient_id", change.alias("change"), F.when(change == "changed", differing).otherwise(
        F.array().cast("array<string>")).alias("changed_columns"))


def versions_of(records: DataFrame, key: str) -> DataFrame:
    """All versions of each record with ``version``, ``valid_from``, ``valid_to``
    and ``changed_columns``.  A reload of equal values is no version."""
    columns = [c for c in records.columns if c not in (key, "loaded_at")]
    loads = latest_per_key(records, [key, "loaded_at"], [F.lit(0)])
    loads = with_previous(loads.select(key, "loaded_at", *columns), key, ["loaded_at"], [*columns, "loaded_at"])
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in sorted(columns)]))
    starts = loads.withColumn("changed_columns", F.when(F.col("prev_loaded_at").isNull(), F.array().cast("array<string>"))
                              .otherwise(changed)).where(F.col("prev_loaded_at").isNull() | (F.size("changed_columns") > 0)) \
        .select(key, "loaded_at", "changed_columns", *columns)
    # Read twice from the copy that numbering writes; the second time without the values.
    numbered = with_running_sum(starts, key, ["loaded_at"], F.lit(1), "version")
    following = numbered.select(F.col(key).alias("_key"), (F.col("version") - 1).alias("_version"), F.col("loaded_at").alias("valid_to"))
    joined = numbered.join(following, F.col(key).eqNullSafe(F.col("_key")) & (F.col("version") == F.col("_version")), "left")
    return joined.select(key, F.col("version").cast("int"), F.col("loaded_at").alias("valid_from"), "valid_to",
                         "changed_columns", *columns)


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each procedure and patient record with the time it was in
    force.  The history tables, with all values, are written and published."""
    run = CohortRun.from_folder(spark, folder)
    histories = []
    for source, name, records, key in (("src_procedures", "procedure-history", run.procedures, "procedure_id"),
                                       ("src_patients", "patient-history", run.patients, "patient_id")):
        history = _published(spark, folder, name, versions_of(records, key))
        histories.append(history.select(F.lit(source).alias("source_table"), F.col(key).alias("record_id"), "version",
                                        "valid_from", "valid_to", "changed_columns"))
    return histories[0].union(histories[1])
