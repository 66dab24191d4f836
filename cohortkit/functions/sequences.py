"""Ordered-sequence operations per key (previous row, running sums and
maxima) that stay distributed when one key holds a large share of the rows.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task; the registry's placeholder patient alone holds about a tenth of all
procedures.  Here the rows are range-partitioned on ``(key, order)``
instead, so a hot key is spread over many consecutive partitions, and each
partition computes its part locally.

Only the first key of a partition can continue from earlier partitions, so
what crosses partition boundaries fits in one row per partition: its first
and last key and the last key's final value.  A window over that table
(bounded by the number of partitions, not by the data) carries values across
boundaries, and the table is broadcast back, so the rows are never shuffled
a third time.

Rows are written once together with the number of their range partition, and
every later step reads that copy.  Planning the range shuffle again could
sample other bounds and number the rows differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import materialize

_PID = "__pid"


def _ranged(df: DataFrame, key: str, order: Sequence[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    return materialize(df.repartitionByRange(n, *sort_cols).withColumn(_PID, F.spark_partition_id()), "ranged")


def _position(key: str, order: Sequence[str]) -> Column:
    """A struct ordered like the range partitioning (NULLs first)."""
    return F.struct(F.col(key).isNotNull().alias("_nn"), F.col(key).alias("_k"),
                    *[F.col(c).isNotNull().alias(f"_nn{i}") for i, c in enumerate(order)],
                    *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])


def _boundaries(local: DataFrame, key: str, order: Sequence[str], last_values: Column) -> DataFrame:
    """One row per partition: first key, last key and ``last_values`` on the
    partition's last row, plus the previous partition's last key and values.
    At most one row per partition, so it is safe to broadcast."""
    pos = _position(key, order)
    per_part = local.groupBy(_PID).agg(
        F.min(pos).alias("_first"), F.max(pos).alias("_last"),
        F.max_by(last_values, pos).alias("_vals"))
    w = Window.orderBy(_PID)
    return per_part.select(
        _PID, F.col("_first._k").alias("_first_key"), F.col("_last._k").alias("_last_key"), "_vals",
        F.lag(F.col("_last._k")).over(w).alias("_prev_key"), F.lag("_vals").over(w).alias("_prev_vals"))


def with_previous(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                  prefix: str = "prev_", partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: the value on the previous row
    of the same key in ``order`` (NULL on a key's first row).  ``order``
    should make rows unique within a key."""
    r = _ranged(df, key, order, partitions)
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    local_w = Window.partitionBy(_PID, key).orderBy(*order_cols)
    local = r.withColumns({f"{prefix}{c}": F.lag(F.col(c)).over(local_w) for c in columns}) \
        .withColumn("__pos", F.row_number().over(local_w))
    bounds = _boundaries(local, key, order, F.struct(*[F.col(c) for c in columns]))
    joined = local.join(F.broadcast(bounds), _PID, "left")
    # The first row of a partition's first key continues the previous
    # partition when that partition ended with the same key.
    continues = ((F.col("__pos") == 1) & F.col(key).eqNullSafe(F.col("_first_key"))
                 & F.col("_prev_key").eqNullSafe(F.col(key)) & F.col("_prev_vals").isNotNull())
    out = [F.col(c) for c in df.columns]
    out += [F.when(continues, F.col(f"_prev_vals.{c}")).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
            for c in columns]
    return joined.select(*out)


def with_running_sum(df: DataFrame, key: str, order: Sequence[str], value: Column,
                     name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the running sum of ``value`` over the key's rows up to and
    including this one, in ``order``."""
    return with_running_agg(df, key, order, value, name, "sum", True, partitions)


def with_running_agg(df: DataFrame, key: str, order: Sequence[str], value: Column, name: str,
                     how: str = "sum", include_current: bool = True,
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: the running ``sum`` or ``max`` of ``value`` over the key's
    rows before this one in ``order`` (and this one if ``include_current``).
    NULL where no row contributes to a ``max``; 0 for an empty ``sum``."""
    agg = {"sum": F.sum, "max": F.max}[how]
    r = _ranged(df.withColumn("__v", value), key, order, partitions)
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    upto = (Window.partitionBy(_PID, key).orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = r.withColumn("__incl", agg("__v").over(upto))
    if not include_current:
        before = upto.rowsBetween(Window.unboundedPreceding, -1)
        local = local.withColumn("__local", agg("__v").over(before))
    else:
        local = local.withColumn("__local", F.col("__incl"))
    # The last row's inclusive value is the key's total within the partition;
    # a key running on across partitions collects them in order.
    bounds = _boundaries(local, key, order, F.col("__incl"))
    block = Window.partitionBy("_last_key").orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)
    bounds = bounds.withColumn("_carry", agg("_vals").over(block))
    by_pid = Window.orderBy(_PID)
    bounds = bounds.withColumn("_prev_carry", F.lag("_carry").over(by_pid)).select(
        _PID, "_first_key", "_prev_key", "_prev_carry")
    joined = local.join(F.broadcast(bounds), _PID, "left")
    continues = F.col(key).eqNullSafe(F.col("_first_key")) & F.col("_prev_key").eqNullSafe(F.col(key))
    offset = F.when(continues, F.col("_prev_carry"))
    if how == "sum":
        total = F.coalesce(F.col("__local"), F.lit(0)) + F.coalesce(offset, F.lit(0))
    else:
        total = F.greatest(F.col("__local"), offset)
    return joined.select(*[F.col(c) for c in df.columns], total.alias(name))
