"""Derived clinical measures and IQR outlier flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_col, days_between, finite, round_half_even, strict_date
from cohortkit.functions.quantiles import exact_quantiles

DAYS_PER_YEAR = 365.25
# Pounds and inches to kg/m^2.
BMI_FACTOR = 703.0


def _as_date(c) -> Column:
    """A date column as is, or text parsed strictly as an ISO date."""
    return strict_date(as_col(c))


def age_at_event(birth, event, digits: int = 1) -> Column:
    """Days from birth to the event divided by 365.25, rounded half to even
    (not calendar age).  NULL unless both dates are valid."""
    days = days_between(as_col(event), _as_date(birth))
    return round_half_even(days.cast("double") / F.lit(DAYS_PER_YEAR), digits)


def bmi(weight_lbs, height_inches, digits: int = 1) -> Column:
    """``weight * 703 / height**2`` rounded half to even; NULL for a zero
    height or a NULL input."""
    h = as_col(height_inches).cast("double")
    raw = F.try_divide(as_col(weight_lbs).cast("double") * F.lit(BMI_FACTOR), h * h)
    return round_half_even(raw, digits)


def event_within_window(index_date, later_text, low: int = 0, high: int = 90) -> Column:
    """1 if the later date is valid and ``low`` to ``high`` days (inclusive)
    after the index date, else 0; never NULL."""
    gap = days_between(_as_date(later_text), as_col(index_date))
    return F.when(gap.between(low, high), F.lit(1)).otherwise(F.lit(0)).cast("long")


def clinical_metrics(df: DataFrame, procedure_date: str = "procedure_date",
                     birth_date: str = "birth_date", readmission_date: str = "readmission_date",
                     weight: str = "weight_lbs", height: str = "height_inches",
                     window_days: int = 90) -> DataFrame:
    """Append ``age_at_procedure``, ``bmi`` and ``readmit_90day`` in one
    projection."""
    return df.withColumns({
        "age_at_procedure": age_at_event(birth_date, procedure_date),
        "bmi": bmi(weight, height),
        "readmit_90day": event_within_window(procedure_date, readmission_date, 0, window_days),
    })


def iqr_fences(df: DataFrame, column: str, k: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """Exact nearest-rank quartiles of ``column`` (NULL and NaN skipped) and
    the fences ``q1 - k*iqr`` and ``q3 + k*iqr``; one row per group, or one
    row over the table."""
    q = exact_quantiles(df, column, [0.25, 0.75], by=by, method="nearest", names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(*by, "n_values", "q1", "q3",
                    (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
                    (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"))


def iqr_flag(df: DataFrame, column: str, k: float = 1.5,
             flag_name: str | None = None) -> DataFrame:
    """Add boolean ``{column}_outlier_iqr`` from table-wide fences: true
    strictly outside them, false inside, NULL for a NULL or NaN value.  No
    row is removed."""
    return flag_beyond(df, iqr_fences(df, column, k).select("lower_fence", "upper_fence"), column, flag_name)


def flag_beyond(df: DataFrame, fences: DataFrame, column: str, flag_name: str | None = None) -> DataFrame:
    """``iqr_flag`` by given ``fences``: one row with ``lower_fence`` and ``upper_fence``."""
    flag_name = flag_name or f"{column}_outlier_iqr"
    x = finite(column)
    # The fences are one global aggregate row.
    flagged = df.crossJoin(F.broadcast(fences)).withColumn(
        flag_name,
        F.when(x.isNotNull(), (x < F.col("lower_fence")) | (x > F.col("upper_fence"))))
    return flagged.drop("lower_fence", "upper_fence")


def fence_counts(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Fences over the whole table with the number of values beyond each."""
    fences = iqr_fences(df, column, k)
    x = finite(column)
    beyond = (df.crossJoin(F.broadcast(fences.select("lower_fence", "upper_fence")))
              .agg(F.count_if(x < F.col("lower_fence")).alias("n_below"),
                   F.count_if(x > F.col("upper_fence")).alias("n_above")))
    return fences.crossJoin(F.broadcast(beyond))


def outlier_rows(df: DataFrame, column: str, flag: str | None = None) -> DataFrame:
    """Rows whose outlier flag is true, projected to the flag and the value
    (rows with a NULL flag are not listed)."""
    flag = flag or f"{column}_outlier_iqr"
    return df.where(F.col(flag)).select(*[c for c in ("procedure_id",) if c in df.columns], column, flag)
