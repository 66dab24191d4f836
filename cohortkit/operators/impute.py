"""Tiered median imputation of quarantined rows.

Missing values (NULL or the sentinel) of quarantined rows are filled with the
median of clean rows of the same stratum, else with the median of all clean
rows.  Medians are exact and computed distributed (see
``cohortkit.functions.quantiles``); the per-stratum lookup has one row per
stratum and is written first.  So its size is known when the join is planned, and a
small one joins without gathering the rows of a stratum in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.frames import lookup_join
from cohortkit.functions.quantiles import exact_quantiles
from cohortkit.session import materialize

SENTINEL = 999.0


def sentinel_to_null(df: DataFrame, columns: Sequence[str], sentinel: float = SENTINEL) -> DataFrame:
    """Turn the sentinel into NULL in each target column."""
    return df.withColumns({c: F.when(F.col(c) != F.lit(sentinel), F.col(c)) for c in columns})


def stratum_medians(clean: DataFrame, column: str, stratum: str,
                    sentinel: float = SENTINEL, name: str | None = None) -> DataFrame:
    """Per-stratum median of ``column`` over clean rows, ignoring NULL, NaN and
    the sentinel.  Columns: stratum, ``n_values``, ``{column}_ref_median``."""
    return exact_quantiles(clean, column, [0.5], by=[stratum], method="median",
                           names=[name or f"{column}_ref_median"], skip_values=[sentinel])


def global_median(clean: DataFrame, column: str, sentinel: float = SENTINEL,
                  name: str | None = None) -> DataFrame:
    """One row: ``n_values`` and the median over all rows (NULL if none)."""
    return exact_quantiles(clean, column, [0.5], method="median",
                           names=[name or f"{column}_global_median"], skip_values=[sentinel])


def join_medians(rows: DataFrame, medians: DataFrame, stratum: str, written: bool = True) -> DataFrame:
    """Join ``rows`` to their stratum's row of ``medians``; NULL strata have none.
    With ``written=False`` the medians are not written first, so that no job runs yet."""
    medians = medians.where(F.col(stratum).isNotNull())
    return lookup_join(rows, materialize(medians, "medians") if written else medians, [stratum])


def impute_tiered(clean: DataFrame, quarantine: DataFrame, target_cols: Sequence[str],
                  stratum: str, sentinel: float = SENTINEL, fallback: str = "clean",
                  written: bool = True) -> DataFrame:
    """Fill NULL or sentinel values of ``target_cols`` in ``quarantine``.

    The fill is the clean median of the row's stratum, else (unknown or NULL
    stratum, or a stratum without usable clean values) the overall median of
    the ``fallback`` table: ``"clean"`` (default) or ``"quarantine"``.  Other
    values, NaN and out-of-range ones included, stay.  The output has the
    quarantine rows and columns; imputed columns are doubles.  ``written`` is
    that of ``join_medians``.
    """
    if fallback not in ("clean", "quarantine"):
        raise ValueError("fallback must be 'clean' or 'quarantine'")
    fallback_df = clean if fallback == "clean" else quarantine
    out = quarantine
    for c in target_cols:
        med = stratum_medians(clean, c, stratum, sentinel, name="__stratum_med").drop("n_values")
        glob = global_median(fallback_df, c, sentinel, name="__global_med").drop("n_values")
        joined = join_medians(out, med, stratum, written).crossJoin(F.broadcast(glob))
        missing = F.col(c).isNull() | (F.col(c) == F.lit(sentinel))
        filled = F.when(missing, F.coalesce(F.col("__stratum_med"), F.col("__global_med"))) \
            .otherwise(F.col(c)).cast("double")
        out = joined.withColumn(c, filled).drop("__stratum_med", "__global_med")
        out = out.select(*quarantine.columns)
    return out
