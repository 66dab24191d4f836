"""Small DataFrame helpers used across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL (a NULL group is a group).

    Spark plans ``<=>`` keys as ordinary hash/sort-merge join keys, so this
    costs the same as an equi-join.  The key columns appear once, from the
    left side (or the right side's value where the left has no row).
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how in ("inner", "cross") else left.join(right, how=how)
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, rk in renamed.items():
        r = r.withColumnRenamed(k, rk)
    cond = None
    for k, rk in renamed.items():
        c = left[k].eqNullSafe(r[rk])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    key_cols = [F.coalesce(left[k], r[rk]).alias(k) if how in ("right", "full", "outer", "full_outer")
                else left[k] for k, rk in renamed.items()]
    rest_left = [left[c] for c in left.columns if c not in keys]
    rest_right = [r[c] for c in r.columns if c not in renamed.values()]
    return joined.select(*key_cols, *rest_left, *rest_right)


DEFAULT_SALTS = 32


def salted_lookup_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str],
                       salt_from: Sequence[str] | None = None, salts: int = DEFAULT_SALTS,
                       how: str = "left") -> DataFrame:
    """Join ``rows`` to a small-per-key ``lookup`` without a hot key landing
    in one task (NULL keys match NULL keys).

    Each row gets one of ``salts`` salts and every lookup row is copied once
    per salt, so a key holding a large share of ``rows`` is spread over
    ``salts`` tasks while the lookup side grows only by a factor of
    ``salts``.  The salt is a hash of ``salt_from`` (columns that differ
    between rows of a key) or, without them, the row's position in its
    partition.  Which salt a row takes never changes the result, so a
    retried task may salt differently.
    """
    keys = list(keys)
    if salt_from:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(salts))
    else:
        salt = F.pmod(F.monotonically_increasing_id(), F.lit(salts))
    salted = rows.withColumn("__salt", salt)
    copies = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    return join_null_safe(salted, copies, keys + ["__salt"], how).drop("__salt")


def lookup_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``rows`` to a per-key ``lookup`` whose size is only known at run
    time (one or a few rows per group).

    With adaptive execution on, Spark measures the finished lookup and
    broadcasts it when it is small, so the rows are never shuffled; a large
    lookup keeps the shuffle join, whose oversized partitions adaptive
    execution splits.  Without adaptive execution the join is salted, so a
    hot key is still spread over many tasks.  NULL keys match NULL keys.
    """
    adaptive = rows.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    if adaptive:
        return join_null_safe(rows, lookup, keys, how)
    return salted_lookup_join(rows, lookup, keys, how=how)
