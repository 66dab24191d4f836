"""Mixing documents to target weights over a tree of domains, languages and
sources.

The token budget flows from the root down.  Siblings share it by weight, and
what a child cannot use, because its documents would have to be repeated too
often, goes to its siblings.  Only when a whole subtree is used up does the rest
reach the siblings of its parent.  A leaf reads its documents in a seeded order,
new for every epoch, until its share is spent.

Only whole documents are read, so a leaf can have tokens left.  They are pooled
with those of its siblings and spent on further documents of all of them, then
what is left with the siblings of the parent, and so on up to the root.  No pool
waits for a document longer than itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.frames import lookup_join
from cohortkit.llm.corpus import read_table, text_or_empty
from cohortkit.session import materialize

LEVELS = ["domain", "language", "origin"]
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}
BUDGET_SHARE = 0.5          # of the tokens of all documents
MAX_EPOCHS = 4
SEED = 17
SLICE_BITS = 12             # slices of an epoch's order, summed before rows are ranked


def tree_columns() -> dict[str, Column]:
    """Levels of a document: the family of its source (the name up to the first
    digit), its language and its source.  NULLs are leaves of their own."""
    return {"domain": F.regexp_extract("source", r"^\D*", 0), "language": F.col("lang"), "origin": F.col("source")}


def share_budget(children: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``share``: the parent's ``budget`` split by ``weight``, none above
    its ``capacity``, with the rest going to the siblings by weight again."""
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    ordered = siblings.orderBy(F.col("capacity") / F.col("weight"), *LEVELS[:len(parent) + 1])
    before = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = F.col("capacity") * weights <= (F.col("budget") - before) * F.col("weight")
    children = children.where("weight > 0").withColumn("full", full)
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    return children.withColumn("share", F.when(F.col("full"), F.col("capacity")).otherwise(
        left * F.col("weight") / open_weight)).drop("full")


def leaf_shares(leaves: DataFrame, budget: float, weights: dict[str, dict[str, float]], max_epochs: int) -> DataFrame:
    """Tokens to take from every leaf.  ``leaves`` has the levels and
    ``tokens``; ``weights`` maps a level to weights by value (1 if missing)."""
    shares = None
    for depth, level in enumerate(LEVELS):
        nodes = leaves.groupBy(*LEVELS[:depth + 1]).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
        nodes = nodes.withColumn("weight", weight)
        if shares is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = lookup_join(nodes, shares, LEVELS[:depth], "inner")
        shares = share_budget(nodes, LEVELS[:depth]).select(*LEVELS[:depth + 1], F.col("share").alias("budget"))
    return lookup_join(leaves, shares, LEVELS, "inner").withColumnRenamed("budget", "share")


def pool_cuts(placed: DataFrame, levels: list[str]) -> DataFrame:
    """For every node of ``levels`` with ``placed`` rows, ``cut``, the last place
    in their order that still fits its ``pool`` (NULL if nothing does), and
    ``used``, the tokens up to there.

    Tokens are summed by slices of the order first.  Only the slice in which the
    pool ends is ranked row by row, so a node of any size spreads over tasks.
    """
    placed = placed.withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    slices = placed.groupBy(*levels, "slice").agg(F.sum("tokens").alias("n"), F.first("pool").alias("pool"),
                                                  F.max("place").alias("last"))
    ordered = Window.partitionBy(*levels).orderBy("slice")
    earlier = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.withColumns({"before": F.sum("n").over(ordered) - F.col("n"), "earlier": earlier})
    ends = slices.where("before <= pool and before + n > pool").select(*levels, "slice", "before", "earlier")
    inside = F.sum("tokens").over(Window.partitionBy(*levels, "slice").orderBy("place")
                                  .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    fits = F.col("after") <= F.col("pool")
    ended = (lookup_join(placed, ends, [*levels, "slice"], "inner").withColumn("after", F.col("before") + inside)
             .groupBy(*levels).agg(
                 F.coalesce(F.max(F.when(fits, F.col("place"))), F.first("earlier")).alias("cut"),
                 F.coalesce(F.max(F.when(fits, F.col("after"))), F.first("before")).alias("used")))
    whole = slices.groupBy(*levels).agg(F.max("last").alias("cut"), F.sum("n").alias("used"), F.first("pool").alias("pool"))
    return ended.where("used is not null").union(whole.where("used <= pool").drop("pool"))


def by_node(rows: DataFrame, nodes: DataFrame, levels: list[str]) -> DataFrame:
    """``rows`` with the columns of their node; the root is a single row."""
    return lookup_join(rows, nodes, levels) if levels else rows.join(F.broadcast(nodes), how="left")


def place(seed: int, depth: int, prefix: str = "") -> Column:
    """Place of a document in the order of a pool."""
    return F.xxhash64(F.lit(seed + len(LEVELS) - depth), f"{prefix}full_epochs", "doc_id", f"{prefix}text_hash")


def in_next_epoch(seed: int, depths: range, prefix: str = "") -> Column:
    """Whether a pool of ``depths`` takes a document in the epoch after the full
    ones of its leaf."""
    taken = F.lit(False)
    for d in depths:
        fits = (F.col(f"{prefix}tokens") <= F.col(f"{prefix}pool_{d}")) & (place(seed, d, prefix) <= F.col(f"{prefix}cut_{d}"))
        taken = taken | F.coalesce(fits, F.lit(False))
    return taken


def epoch_cuts(rows: DataFrame, leaves: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """For every leaf, ``full_epochs``, and for the pool of each of its nodes,
    from the leaf (the deepest) up to the root (0), ``pool_N`` and ``cut_N``:
    its tokens and the last place in its order that they reach.  Leaves that are
    used up have no pools."""
    cuts = leaves.withColumn("full_epochs", F.floor(F.col("share") / F.col("tokens")))
    nodes = cuts.select(*LEVELS, (F.col("share") - F.col("full_epochs") * F.col("tokens")).alias("pool"))
    cuts = cuts.select(*LEVELS, "full_epochs")
    for depth in range(len(LEVELS), -1, -1):
        levels = LEVELS[:depth]
        placed = (lookup_join(rows, by_node(cuts, nodes, levels), LEVELS, "inner")
                  .where((F.col("full_epochs") < max_epochs) & (F.col("tokens") <= F.col("pool")))
                  .where(~in_next_epoch(seed, range(depth + 1, len(LEVELS) + 1))).withColumn("place", place(seed, depth)))
        spent = materialize(by_node(nodes, pool_cuts(placed, levels), levels), f"mixture-pools-{depth}")
        cuts = by_node(cuts, spent.select(*levels, F.col("pool").alias(f"pool_{depth}"), F.col("cut").alias(f"cut_{depth}")), levels)
        cuts = cuts.withColumn(f"pool_{depth}", F.when(F.col("full_epochs") < max_epochs, F.col(f"pool_{depth}")))
        nodes = spent.groupBy(*levels[:-1]).agg(F.sum(F.col("pool") - F.coalesce("used", F.lit(0))).alias("pool"))
    return cuts


def mix(docs: DataFrame, budget_share: float = BUDGET_SHARE, weights: dict[str, dict[str, float]] | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` to train on, once for every epoch they are read in,
    with ``mix_epoch`` (from 0) and ``mix_tokens`` after their columns; columns of
    these names are replaced.

    Tokens are runs of non-blanks.  The budget is ``budget_share`` of all of
    them; NULL and empty texts have none and are not selected.  Rows alike in id
    and text are taken together.  The budget is never exceeded; what stays unspent
    is less than the longest document, unless all are read ``max_epochs`` times.
    """
    weights = weights or {"language": LANGUAGE_WEIGHTS}
    text_hash = F.xxhash64(text_or_empty())
    rows = materialize(docs.select(
        "doc_id", text_hash.alias("text_hash"), F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long").alias("tokens"),
        *[c.alias(name) for name, c in tree_columns().items()]).where("tokens > 0"), "mixture-rows")
    leaves = materialize(rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), "mixture-leaves")
    budget = budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    shares = materialize(leaf_shares(leaves, budget, weights, max_epochs), "mixture-shares")
    cuts = materialize(epoch_cuts(rows, shares, max_epochs, seed), "mixture-cuts")
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("mix_epoch", "mix_tokens")]
    marked = docs.select(
        "doc_id", F.struct(*own).alias("mix_row"), *[c.alias(f"mix_{name}") for name, c in tree_columns().items()],
        text_hash.alias("mix_text_hash"),
        F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long").alias("mix_tokens")).where("mix_tokens > 0")
    found = lookup_join(marked, cuts.select(*[F.col(c).alias(f"mix_{c}") for c in cuts.columns]),
                        [f"mix_{name}" for name in LEVELS], "inner")
    last = F.col("mix_full_epochs") - F.when(in_next_epoch(seed, range(len(LEVELS) + 1), "mix_"), 0).otherwise(1)
    found = found.withColumn("mix_last", last).where("mix_last >= 0").withColumn(
        "mix_epoch", F.explode(F.sequence(F.lit(0).cast("long"), "mix_last")))
    return found.select("mix_row.*", "mix_epoch", "mix_tokens")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of a corpus folder to train on, and in which epochs."""
    docs = read_table(spark, folder, "documents")
    return mix(docs).select("doc_id", "lang", "source", "mix_epoch", "mix_tokens")
