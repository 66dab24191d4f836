"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node
    other than the root itself; ``edges`` has the long columns ``node`` and
    ``other`` in any direction.

    Each pass hangs the larger neighbours of a node on its smallest one, then
    the smaller ones.  Both keep components intact, and the passes end when
    every component is a star around its smallest node.  Grouping on a node
    is partially aggregated, and the joins leave hot nodes to adaptive
    execution, which splits them.
    """
    def distinct(df: DataFrame) -> DataFrame:
        return materialize(df.where("node > other").distinct(), "component-edges")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())

    edges = distinct(edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")))
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("other", "node"))
        low = _lowest(both).withColumn("low", F.least("node", "low"))
        larger = both.join(low, "node").where("other > node").select(F.col("other").alias("node"),
                                                                     F.col("low").alias("other")).distinct()
        low = _lowest(larger)
        smaller = larger.join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        edges = distinct(smaller.union(low.select("node", F.col("low").alias("other"))))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("other").alias("root"))
