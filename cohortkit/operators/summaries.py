"""Cohort summary tables: per-stratum statistics, shares, the formatted
descriptive report, box-plot numbers and a density grid.

All statistics are computed with distributed aggregations; only the final,
per-stratum rows (a handful) are ever small enough to look at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import finite, pct, round_half_even
from cohortkit.functions.frames import join_null_safe, lookup_join
from cohortkit.functions.quantiles import exact_quantiles

SUMMARY_COLUMNS = ["n_count", "age_mean", "age_std", "bmi_median", "bmi_q25", "bmi_q75",
                   "surg_mean", "surg_std", "readmit_count", "readmit_pct"]


def stratum_summary(clean: DataFrame, stratum: str = "joint_type", age: str = "age_at_procedure",
                    bmi: str = "bmi", duration: str = "surgical_duration_min",
                    outcome: str = "readmit_90day", with_quartiles: bool = True) -> DataFrame:
    """Ten statistics per stratum, sorted by stratum.

    ``n_count`` counts rows; means and sample standard deviations of age and
    duration; the interpolated median and nearest-rank quartiles of BMI; the
    outcome count and its mean times 100.  NULL and NaN are skipped; doubles
    are rounded half to even to one decimal.
    """
    a, d = finite(age), finite(duration)
    base = clean.groupBy(stratum).agg(
        F.count(F.lit(1)).alias("n_count"),
        F.avg(a).alias("age_mean"), F.stddev_samp(a).alias("age_std"),
        F.avg(d).alias("surg_mean"), F.stddev_samp(d).alias("surg_std"),
        F.sum(outcome).cast("long").alias("readmit_count"),
        (F.avg(F.col(outcome).cast("double")) * F.lit(100.0)).alias("readmit_pct"),
    )
    specs = [("bmi_median", 0.5, "median")]
    if with_quartiles:
        specs += [("bmi_q25", 0.25, "nearest"), ("bmi_q75", 0.75, "nearest")]
    qs = exact_quantiles(clean, bmi, by=[stratum], specs=specs)
    parts = join_null_safe(base, qs.drop("n_values"), [stratum], "left")
    cols = [c for c in SUMMARY_COLUMNS if with_quartiles or c not in ("bmi_q25", "bmi_q75")]
    out = parts.select(
        stratum,
        *[F.col(c) if c in ("n_count", "readmit_count") else round_half_even(c).alias(c) for c in cols])
    return out.orderBy(F.col(stratum).asc_nulls_last())


def cohort_share(clean: DataFrame, stratum: str = "joint_type") -> DataFrame:
    """Each stratum's row count, the total and its percentage of the total."""
    counts = clean.groupBy(stratum).agg(F.count(F.lit(1)).alias("n_count"))
    total = clean.agg(F.count(F.lit(1)).alias("total_count"))
    return (counts.crossJoin(F.broadcast(total))
            .select(stratum, "n_count", "total_count",
                    pct(F.col("n_count"), F.col("total_count")).alias("pct_of_total")))


# Row labels of the descriptive report, in order.
REPORT_VARIABLES = [
    "Cohort Distribution, N (%)",
    "Age at Procedure (Years), Mean ± SD",
    "Body Mass Index (BMI), Median [IQR]",
    "Surgical Duration (Minutes), Mean ± SD",
    "90-Day Readmission Rate, N (%)",
]
MISSING_CELL = "--"


def _fmt1(c):
    return F.format_string("%.1f", F.col(c))


def _all_present(*cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def summary_table(summary: DataFrame, clean: DataFrame, strata: Sequence[tuple[str, str]] = (
        ("HIP", "hip"), ("KNEE", "knee")), stratum: str = "joint_type") -> DataFrame:
    """Five variables as rows and the listed strata plus a total as columns.

    Cells read ``n (p%)``, ``mean (±sd)`` or ``median [q25–q75]``; an absent
    stratum or a NULL statistic prints ``--``; the total column holds the
    clean row count on the first row and ``--`` below.
    """
    total = clean.agg(F.count(F.lit(1)).alias("_N"))
    s = summary.crossJoin(F.broadcast(total))
    share = round_half_even(F.col("n_count").cast("double") / F.col("_N").cast("double") * F.lit(100.0))
    cells = F.array(
        F.when(_all_present("n_count"), F.format_string("%d (%.1f%%)", F.col("n_count"), share)),
        F.when(_all_present("age_mean", "age_std"),
               F.format_string("%s (±%s)", _fmt1("age_mean"), _fmt1("age_std"))),
        F.when(_all_present("bmi_median", "bmi_q25", "bmi_q75"),
               F.format_string("%s [%s–%s]", _fmt1("bmi_median"), _fmt1("bmi_q25"), _fmt1("bmi_q75"))),
        F.when(_all_present("surg_mean", "surg_std"),
               F.format_string("%s (±%s)", _fmt1("surg_mean"), _fmt1("surg_std"))),
        F.when(_all_present("readmit_count", "readmit_pct"),
               F.format_string("%d (%s%%)", F.col("readmit_count"), _fmt1("readmit_pct"))),
    )
    long = (s.where(F.col(stratum).isin([k for k, _ in strata]))
            .select(stratum, F.posexplode(cells).alias("_i", "_cell")))
    wide = long.groupBy("_i").pivot(stratum, [k for k, _ in strata]).agg(F.first("_cell"))
    spine = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(v).alias("variable"))
                      for i, v in enumerate(REPORT_VARIABLES)])
    rows = total.select(F.explode(spine).alias("r"), "_N").select("r._i", "r.variable", "_N")
    out = rows.join(wide, "_i", "left")
    return out.orderBy("_i").select(
        "variable",
        *[F.coalesce(F.col(k), F.lit(MISSING_CELL)).alias(name) for k, name in strata],
        F.when(F.col("_i") == 0, F.format_string("%d (100.0%%)", F.col("_N")))
         .otherwise(F.lit(MISSING_CELL)).alias("total"))


def _box_fences(df: DataFrame, value: str, by: Sequence[str], whisker: float) -> DataFrame:
    """Linear quartiles per group and the bounds ``whisker`` IQRs off the box."""
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by=by, method="linear",
                        names=["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(*by, "n_values", "q1", "median", "q3",
                    (F.col("q1") - F.lit(whisker) * iqr).alias("_lo"),
                    (F.col("q3") + F.lit(whisker) * iqr).alias("_hi"))


def box_fliers(df: DataFrame, value: str, by: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """The rows of ``df`` whose value lies beyond the whiskers of its group's
    box plot; ``box_stats`` counts them.  NULL and NaN lie nowhere."""
    x = finite(value)
    fences = _box_fences(df, value, by, whisker).select(*by, "_lo", "_hi")
    return (lookup_join(df.where(x.isNotNull()), fences, by, how="inner")
            .where((x < F.col("_lo")) | (x > F.col("_hi"))).select(*df.columns))


def box_stats(df: DataFrame, value: str, by: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Box-plot numbers per group: linear quartiles, whiskers at the furthest
    values within ``whisker`` IQRs of the box, and the count beyond them."""
    fences = _box_fences(df, value, by, whisker)
    x = finite(value)
    vals = df.select(*by, x.alias("_x")).where(F.col("_x").isNotNull())
    j = lookup_join(vals, fences.select(*by, "_lo", "_hi"), by, how="inner")
    # The smallest value not below the low fence is the low whisker, so the
    # values beyond the whiskers are exactly those beyond the fences.
    whiskers = j.groupBy(*by).agg(
        F.min(F.when(F.col("_x") >= F.col("_lo"), F.col("_x"))).alias("whisker_low"),
        F.max(F.when(F.col("_x") <= F.col("_hi"), F.col("_x"))).alias("whisker_high"),
        F.count_if((F.col("_x") < F.col("_lo")) | (F.col("_x") > F.col("_hi"))).alias("n_fliers"),
    )
    out = join_null_safe(fences, whiskers, by, "left")
    return out.select(*by, "n_values", "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.coalesce(F.col("n_fliers"), F.lit(0)).cast("long").alias("n_fliers"))


def density_grid(df: DataFrame, x: str, y: str, x_width: float, y_width: float,
                 by: Sequence[str] = (), x_name: str = "x_bin", y_name: str = "y_bin",
                 count_name: str = "n_points") -> DataFrame:
    """Row counts per grid cell ``(w * floor(v / w))`` of two measures, skipping
    rows where either is NULL or NaN."""
    fx, fy = finite(x), finite(y)
    return (df.where(fx.isNotNull() & fy.isNotNull())
            .groupBy(*by,
                     (F.lit(float(x_width)) * F.floor(fx / F.lit(float(x_width)))).cast("double").alias(x_name),
                     (F.lit(float(y_width)) * F.floor(fy / F.lit(float(y_width)))).cast("double").alias(y_name))
            .agg(F.count(F.lit(1)).alias(count_name)))
