"""Exact quantiles that scale to groups of any size.

Three conventions are used by the cohort reports:

* ``nearest`` - the sorted value at zero-based index ``floor((n-1)q + 0.5)``
  (for 1, 2, 3, 4 the quartiles are 2 and 3);
* ``linear``  - position ``(n-1)q`` of the sorted values, interpolating between
  neighbours (1.75 and 3.25 for the same values);
* ``median``  - ``linear`` at 0.5: the middle value, or the mean of the two
  middle values.

Spark's exact ``percentile``/``median`` keep every distinct value of a group
in one task's memory, and a window ordered by the value sends a whole group to
one task.  Neither survives a group holding a third of a very large table.
Instead the selection runs in two passes, both distributed:

1. per group: the exact count ``n`` and an approximate quantile sketch
   (``percentile_approx``, mergeable, partial aggregation on the map side)
   giving, for each wanted rank, a bracket ``[lo, hi]`` of values that is
   guaranteed to contain it (the sketch's rank error is at most
   ``n / accuracy``; the bracket is three times wider);
2. per group and wanted rank: the exact number of values below ``lo`` and the
   distinct values inside the bracket with their counts (again partially
   aggregated, so hot values collapse on the map side).  A running sum over
   the few bracket values locates the exact rank.

Groups of at most ``accuracy`` values skip the bracket and rank all their
distinct values, which is cheap at that size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_col, finite
from cohortkit.functions.frames import join_null_safe, lookup_join

DEFAULT_ACCURACY = 10_000
_MARGIN = 3.0


def _targets(n: Column, probs: Sequence[float], method: str) -> list[tuple[str, Column]]:
    """Zero-based ranks to select, named ``t{i}_{j}``."""
    out = []
    nm1 = (n - F.lit(1)).cast("double")
    for i, p in enumerate(probs):
        if method == "nearest":
            out.append((f"t{i}_0", F.floor(nm1 * F.lit(float(p)) + F.lit(0.5))))
        else:
            pos = nm1 * F.lit(float(p))
            out.append((f"t{i}_0", F.floor(pos)))
            out.append((f"t{i}_1", F.ceil(pos)))
    return out


def exact_quantiles(df: DataFrame, value, probs: Sequence[float] = (), by: Sequence[str] = (),
                    method: str = "nearest", names: Sequence[str] | None = None,
                    count_name: str = "n_values", accuracy: int = DEFAULT_ACCURACY,
                    skip_values: Sequence[float] = (),
                    specs: Sequence[tuple[str, float, str]] | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``by`` (or over the table).

    Either ``probs`` with one ``method`` (columns named by ``names``), or
    ``specs``: ``(name, prob, method)`` triples mixing conventions, all
    computed in the same two passes.  NULL and NaN values are skipped, as
    are values in ``skip_values`` (e.g. a sentinel).  Returns one row per
    group present in ``df`` with the group columns, ``count_name`` (the
    number of values used) and one double column per quantile, NULL for a
    group without values.
    """
    if specs is None:
        probs = [float(p) for p in probs]
        names = list(names) if names is not None else [f"q{str(p).replace('.', '_')}" for p in probs]
        specs = [(n, p, method) for n, p in zip(names, probs)]
    specs = [(n, 0.5 if m == "median" else float(p), m) for n, p, m in specs]
    for _, _, m in specs:
        if m not in ("nearest", "linear", "median"):
            raise ValueError(f"unknown quantile method {m!r}")
    by = list(by)

    x = finite(as_col(value) if not isinstance(value, str) else F.col(value))
    for s in skip_values:
        x = F.when(x != F.lit(float(s)), x)
    vals = df.select(*[F.col(c) for c in by], x.alias("_x"))

    eps = _MARGIN / accuracy
    bracket_probs = sorted({min(max(p + d, 0.0), 1.0) for _, p, _ in specs for d in (-eps, eps)})
    stats = vals.groupBy(*by).agg(
        F.count("_x").alias("_n"),
        F.percentile_approx("_x", F.array(*[F.lit(b) for b in bracket_probs]), accuracy).alias("_approx"),
    )

    def bracket(p: float, d: float) -> Column:
        b = min(max(p + d, 0.0), 1.0)
        if b in (0.0, 1.0):
            return F.lit(None).cast("double")
        exact_mode = F.col("_n") <= F.lit(accuracy)
        return F.when(~exact_mode, F.col("_approx")[bracket_probs.index(b)])

    target_structs, tids = [], []
    for i, (_, p, m) in enumerate(specs):
        for tname, rank in _targets(F.col("_n"), [p], "nearest" if m == "nearest" else "linear"):
            tid = tname.replace("t0_", f"t{i}_")
            tids.append(tid)
            target_structs.append(F.struct(
                F.lit(tid).alias("tid"), rank.cast("long").alias("k"),
                bracket(p, -eps).alias("lo"), bracket(p, eps).alias("hi")))
    # Groups without values keep one row with a NULL target, so the result
    # and the ranks derive from the same aggregate and share its shuffle.
    all_targets = (stats.select(*by, "_n", F.explode_outer(
        F.when(F.col("_n") > 0, F.array(*target_structs))).alias("_t"))
        .select(*by, "_n", "_t.*"))
    targets = all_targets.where(F.col("tid").isNotNull()).drop("_n")

    # Equal values are counted before anything is joined: the shuffle spreads a
    # large group by value, and only distinct values meet the wanted ranks.
    counted = vals.where(F.col("_x").isNotNull()).groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_w"))
    if by:
        # A few rows per group: broadcast once measured small, else salted.
        joined = lookup_join(counted, targets, by, how="inner")
    else:
        # One row per wanted rank: a proven bound, so broadcasting is safe.
        joined = counted.crossJoin(F.broadcast(targets))

    below = F.col("lo").isNotNull() & (F.col("_x") < F.col("lo"))
    in_range = F.col("hi").isNull() | (F.col("_x") <= F.col("hi"))
    hist = (joined.where(in_range)
            .groupBy(*by, "tid", "k", F.when(~below, F.col("_x")).alias("_v"))
            .agg(F.sum("_w").alias("_c")))
    w = (Window.partitionBy(*by, "tid").orderBy(F.col("_v").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    located = (hist.withColumn("_cum", F.sum("_c").over(w))
               .where(F.col("_v").isNotNull()
                      & (F.col("_cum") - F.col("_c") <= F.col("k"))
                      & (F.col("k") < F.col("_cum")))
               .select(*by, "tid", "_v"))
    picked = located.groupBy(*by).pivot("tid", tids).agg(F.first("_v"))

    out_cols = [F.col(c) for c in by] + [F.col("_n").alias(count_name)]
    for i, (name, p, m) in enumerate(specs):
        if m == "nearest":
            v = F.col(f"t{i}_0")
        elif m == "median":
            # The middle value, or the mean of the two middle values.
            v = (F.col(f"t{i}_0") + F.col(f"t{i}_1")) / F.lit(2.0)
        else:
            pos = (F.col("_n") - F.lit(1)).cast("double") * F.lit(p)
            t = pos - F.floor(pos)
            a, b = F.col(f"t{i}_0"), F.col(f"t{i}_1")
            # Interpolate from the nearer neighbour, which keeps the result
            # exact at both ends of the interval.
            v = F.when(t >= F.lit(0.5), b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t)
        missed = F.raise_error(F.lit(f"no value found at the rank of {name}")).cast("double")
        out_cols.append(F.when(F.col("_n") > 0, F.coalesce(v.cast("double"), missed)).alias(name))
    counts = all_targets.select(*by, "_n").distinct()
    if by:
        result = join_null_safe(counts, picked, by, "left")
    else:
        # Both sides are global aggregates: exactly one row each.
        result = counts.crossJoin(F.broadcast(picked))
    return result.select(*out_cols)
