"""Readmission outcomes adjusted for follow-up, case mix and reporting delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import finite, strict_date
from cohortkit.functions.frames import lookup_join
from cohortkit.plans.analytics import bmi_class, flags_for
from cohortkit.plans.cohort import STRATUM, CohortRun


def survival_curve(times: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier curve of each ``group`` from ``day`` and ``event`` (true, or
    false where follow-up ended that day): one row per day with an event.

    Rows are counted by day first, so the windows see days, not rows.
    """
    days = times.groupBy(group, "day").agg(F.count("*").alias("n_leaving"), F.count_if("event").alias("n_events"))
    later = Window.partitionBy(group).orderBy(F.desc("day"))
    at_risk = days.withColumn("n_at_risk", F.sum("n_leaving").over(later)).where("n_events > 0")
    # A product of the factors, since a sum of logarithms fails where nobody is left.
    survival = F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(Window.partitionBy(group).orderBy("day"))
    return at_risk.select(group, "day", "n_at_risk", "n_events", survival.alias("survival"))


def follow_up(run: CohortRun) -> DataFrame:
    """Dated current procedures with ``day`` and ``event``: the first readmission
    within follow-up, else the last day of it.  Follow-up ends with the last load
    of the readmission feed."""
    flags = flags_for(run.current, run.readmissions).where("procedure_date is not null")
    end = run.readmissions.agg(F.to_date(F.max("loaded_at")).alias("_end"))
    followed = flags.crossJoin(F.broadcast(end)).withColumn("_days", F.datediff("_end", "procedure_date")).where("_days >= 0")
    event = F.coalesce(F.col("days_to_readmission") <= F.col("_days"), F.lit(False))
    times = followed.select("procedure_id", event.alias("event"),
                            F.when(event, F.col("days_to_readmission")).otherwise(F.col("_days")).alias("day"))
    strata = run.current.select(F.col("procedure_id").alias("_id"), STRATUM)
    return times.join(strata, F.col("procedure_id").eqNullSafe(F.col("_id"))).drop("_id")


def readmission_free_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of procedures without a readmission by days since surgery and joint
    type.  Recent procedures count only for as long as they were followed."""
    return survival_curve(follow_up(CohortRun.from_folder(spark, folder, materialize=True)), STRATUM)


def standardized_ratio(rows: DataFrame, unit: str, outcome: str, case_mix: dict) -> DataFrame:
    """Observed outcomes of each ``unit`` against those expected if its rows had
    the mean outcome of all rows of equal ``case_mix`` (columns by name).

    Rows are counted by unit and case mix first; the rest works on those counts.
    """
    counts = rows.select(unit, outcome, *[c.alias(name) for name, c in case_mix.items()]).groupBy(unit, *case_mix).agg(
        F.count("*").alias("n"), F.sum(outcome).alias("observed"))
    risk = counts.groupBy(*case_mix).agg((F.sum("observed") / F.sum("n")).alias("risk"))
    units = lookup_join(counts, risk, list(case_mix)).groupBy(unit).agg(
        F.sum("n").alias("n_count"), F.sum("observed").cast("long").alias("observed"), F.sum(F.col("n") * F.col("risk")).alias("expected"))
    return units.withColumn("ratio", F.try_divide(F.col("observed").cast("double"), F.col("expected")))


def hospital_standardized_readmission(spark: SparkSession, folder: str) -> DataFrame:
    """90-day readmissions of each hospital against those expected from its mix of
    joint type, ten-year age band and BMI class."""
    clean = CohortRun.from_folder(spark, folder, materialize=True).clean
    age_band = F.floor(finite("age_at_procedure") / 10) * 10
    return standardized_ratio(clean, "hospital_id", "readmit_90day",
                              {STRATUM: F.col(STRATUM), "age_band": age_band, "bmi_class": bmi_class("bmi")})


def reporting_delays(readmissions: DataFrame) -> DataFrame:
    """Number of readmissions by month (counted from year 0) and months until their first report."""
    def month(c: str):
        return F.year(c) * 12 + F.month(c) - 1

    first = (readmissions.select("procedure_id", strict_date("readmission_date").alias("date"), "loaded_at")
             .where("procedure_id is not null and date is not null").groupBy("procedure_id", "date").agg(F.min("loaded_at").alias("loaded_at")))
    return first.groupBy(month("date").alias("m"), F.greatest(month("loaded_at") - month("date"), F.lit(0)).alias("delay")).agg(
        F.count("*").alias("n"))


def nowcast(delays: DataFrame, now: DataFrame) -> DataFrame:
    """Readmissions of each complete month known at its end, expected in the end
    and counted by now.

    The expected number grows the known one by the factors at which earlier months
    grew from one delay to the next, as far as they were seen at that month's end.
    Works on counts by month and delay, so its size is that of the calendar.
    """
    months = delays.select("m").distinct()
    steps = delays.agg(F.max("delay").alias("k")).select(F.explode(F.sequence(F.lit(0), F.coalesce("k", F.lit(0)))).alias("k"))
    # C(j, k): readmissions of month j reported with a delay of at most k.
    known = months.crossJoin(F.broadcast(steps)).join(delays, "m").groupBy("m", "k").agg(
        F.sum(F.when(F.col("delay") <= F.col("k"), F.col("n")).otherwise(0)).alias("c"))
    pairs = known.withColumn("next", F.lead("c").over(Window.partitionBy("m").orderBy("k"))).where("next is not null")
    # Growth from k to k + 1 is seen at the end of month m for all months up to m - k - 1.
    seen = months.select(F.col("m").alias("at")).join(pairs, F.col("m") <= F.col("at") - F.col("k") - 1)
    factor = F.coalesce(F.try_divide(F.sum("next").cast("double"), F.sum("c")), F.lit(1.0))
    growth = seen.groupBy("at", "k").agg(factor.alias("f")).groupBy("at").agg(F.product("f").alias("growth"))
    totals = delays.groupBy("m").agg(F.sum(F.when(F.col("delay") == 0, F.col("n")).otherwise(0)).alias("n_first"), F.sum("n").alias("n_final"))
    joined = totals.join(growth, F.col("m") == F.col("at"), "left").join(F.broadcast(now), F.col("m") < F.col("now"))
    return joined.select(
        F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1).alias("month"), "n_first",
        (F.col("n_first") * F.coalesce("growth", F.lit(1.0))).alias("n_expected"), "n_final")


def readmission_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """For each month, the readmissions known at its end, the number expected once
    late reports are in, and the number known now."""
    readmissions = CohortRun.from_folder(spark, folder).readmissions
    last = F.max("loaded_at")
    return nowcast(reporting_delays(readmissions), readmissions.agg((F.year(last) * 12 + F.month(last) - 1).alias("now")))
