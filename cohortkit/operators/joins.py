"""Equi-joins with an audit ledger.

The ledger describes each join (input sizes, output size, left rows with and
without a partner) without running the join a second time: it is computed
from per-key row counts of both inputs.  Per-key counting is a partial
aggregation, so a hot key collapses to one row per map task before any
shuffle, and the count tables have at most one row per distinct key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_TYPES = ("inner", "left", "right", "full", "semi", "anti")
_SPARK_HOW = {"inner": "inner", "left": "left", "right": "right", "full": "full",
              "semi": "left_semi", "anti": "left_anti"}

LEDGER_COLUMNS = ["step", "step_name", "join_type", "left_rows", "right_rows", "output_rows",
                  "matched_both", "left_only", "unmatched_pct"]


def join_keyed(left: DataFrame, right: DataFrame, on: str, how: str = "left",
               suffix: str = "_right", bypass_null_keys: bool | None = None) -> DataFrame:
    """Join on the shared column ``on``; NULL keys never match.

    Right columns whose names clash with left ones get ``suffix``.  A full
    join returns one key column (the left key, else the right one).  Spark
    chooses broadcast-hash or sort-merge from measured sizes.

    Rows with a NULL key cannot match, and a shuffle would send all of them
    to one task.  Non-preserved sides drop them before the shuffle.  With
    ``bypass_null_keys`` the preserved sides keep them out of the shuffle
    too and add them back with NULL partner columns; this is the default for
    anti joins, where it costs one filter.  For outer joins it reads the
    preserved input twice, so it is left to the caller; otherwise adaptive
    execution splits an oversized NULL-key partition like any skewed one.
    """
    if how not in _SPARK_HOW:
        raise ValueError(f"unknown join type {how!r}")
    if bypass_null_keys is None:
        bypass_null_keys = how == "anti"
    r = right
    for c in right.columns:
        if c != on and c in left.columns:
            r = r.withColumnRenamed(c, c + suffix)
    key = F.col(on)
    keep_left_nulls = how in ("left", "full", "anti")
    keep_right_nulls = how in ("right", "full")
    lhs = left.where(key.isNotNull()) if (bypass_null_keys or not keep_left_nulls) else left
    rhs = r.where(key.isNotNull()) if (bypass_null_keys or not keep_right_nulls) else r
    joined = lhs.join(rhs, on=on, how=_SPARK_HOW[how])
    if bypass_null_keys and keep_left_nulls:
        joined = joined.unionByName(left.where(key.isNull()), allowMissingColumns=True)
    if bypass_null_keys and keep_right_nulls:
        joined = joined.unionByName(r.where(key.isNull()), allowMissingColumns=True)
    return joined


def join_unmatched(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Left rows whose key equals no right key (NULL keys included, without
    shuffling them).  Only the right keys' existence matters, so they are
    deduplicated first; partial aggregation collapses a hot key on the map
    side instead of shuffling all its rows to one task."""
    return join_keyed(left, right.select(on).where(F.col(on).isNotNull()).distinct(), on, "anti")


def _key_counts(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """One aggregate row with the counts every join type's ledger needs."""
    lk = left.groupBy(F.col(on).alias("_k")).agg(F.count(F.lit(1)).alias("_l"))
    rk = right.groupBy(F.col(on).alias("_k")).agg(F.count(F.lit(1)).alias("_r"))
    # Keys are unique on both sides here, so this join cannot be skewed.
    both = lk.where(F.col("_k").isNotNull()).join(rk.where(F.col("_k").isNotNull()), "_k", "full")
    nulls_l = lk.where(F.col("_k").isNull()).agg(F.coalesce(F.sum("_l"), F.lit(0)).alias("_nl"))
    nulls_r = rk.where(F.col("_k").isNull()).agg(F.coalesce(F.sum("_r"), F.lit(0)).alias("_nr"))
    l, r = F.coalesce(F.col("_l"), F.lit(0)), F.coalesce(F.col("_r"), F.lit(0))
    sums = both.agg(
        F.coalesce(F.sum(l * r), F.lit(0)).alias("pairs"),
        F.coalesce(F.sum(F.when(r > 0, l)), F.lit(0)).alias("left_matched"),
        F.coalesce(F.sum(F.when(r == 0, l)), F.lit(0)).alias("left_unmatched_keyed"),
        F.coalesce(F.sum(F.when(l == 0, r)), F.lit(0)).alias("right_unmatched_keyed"),
        F.coalesce(F.sum(l), F.lit(0)).alias("left_keyed"),
        F.coalesce(F.sum(r), F.lit(0)).alias("right_keyed"),
    )
    # Three global aggregates: one row each, so the cross joins are one row.
    return (sums.crossJoin(F.broadcast(nulls_l)).crossJoin(F.broadcast(nulls_r))
            .select(
                F.col("pairs").cast("long").alias("pairs"),
                F.col("left_matched").cast("long").alias("matched_both"),
                (F.col("left_unmatched_keyed") + F.col("_nl")).cast("long").alias("left_only"),
                (F.col("right_unmatched_keyed") + F.col("_nr")).cast("long").alias("right_only"),
                (F.col("left_keyed") + F.col("_nl")).cast("long").alias("left_rows"),
                (F.col("right_keyed") + F.col("_nr")).cast("long").alias("right_rows"),
            ))


def _output_rows(how: str):
    pairs, lo, ro, mb = F.col("pairs"), F.col("left_only"), F.col("right_only"), F.col("matched_both")
    return {"inner": pairs, "left": pairs + lo, "right": pairs + ro, "full": pairs + lo + ro,
            "semi": mb, "anti": lo}[how]


def _ledger_row(counts: DataFrame, how: str) -> DataFrame:
    return counts.select(
        F.lit(how).alias("join_type"),
        "left_rows", "right_rows",
        _output_rows(how).cast("long").alias("output_rows"),
        "matched_both", "left_only",
        F.when(F.col("left_rows") == 0, F.lit(0.0))
         .otherwise(F.col("left_only").cast("double") / F.col("left_rows").cast("double") * F.lit(100.0))
         .alias("unmatched_pct"))


def join_ledger_row(left: DataFrame, right: DataFrame, on: str, how: str = "left") -> DataFrame:
    """One ledger row for ``left`` joined to ``right`` on ``on`` with ``how``.

    ``matched_both`` counts left rows with a partner (not output rows) and
    ``left_only`` the others, NULL keys included; ``unmatched_pct`` is
    ``left_only / left_rows * 100`` (0 for an empty left side).
    """
    return _ledger_row(_key_counts(left, right, on), how)


def join_type_ledger(left: DataFrame, right: DataFrame, on: str,
                     types: Sequence[str] = JOIN_TYPES) -> DataFrame:
    """Ledger rows of one key pair for several join types, from one count."""
    counts = _key_counts(left, right, on)
    rows = None
    for how in types:
        row = _ledger_row(counts, how)
        rows = row if rows is None else rows.unionByName(row)
    return rows


@dataclass(frozen=True)
class JoinStep:
    """One audited join of a chain: right table, key, name and join type."""

    right: DataFrame
    on: str
    name: str
    how: str = "left"


def harmonize(left: DataFrame, steps: Sequence[JoinStep]) -> tuple[DataFrame, DataFrame]:
    """Fold audited joins over ``steps``; return the joined table and the
    ledger (one row per step, in call order, with a 1-based ``step``)."""
    current = left
    ledger = None
    for i, st in enumerate(steps, start=1):
        row = join_ledger_row(current, st.right, st.on, st.how).select(
            F.lit(i).cast("int").alias("step"), F.lit(st.name).alias("step_name"), "*")
        ledger = row if ledger is None else ledger.unionByName(row)
        current = join_keyed(current, st.right, st.on, st.how)
    return current, ledger.select(*LEDGER_COLUMNS)
