"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature has ``CHUNKS`` chunks of ``SLOTS`` minima, each cut to 16 bits.
Two signatures that differ in fewer than ``2 * CHUNKS`` slots agree in some
chunk but for one slot at most.  So every chunk is indexed once for each slot
that may be wrong, under the values of the other slots, and all such pairs
share a key.  Texts of 75 % common shingles miss every key with a chance of
0.05 %.

Documents that share keys form candidate clusters.  Each cluster is joined
exactly on full shingle sets, next to each other in one task, with a prefix
filter.  A cluster too large for one task is cut into blocks that are joined
on their own, each with the same few members of the cluster in it, which ties
the blocks of a large group of near copies together.  What that leaves open
are index keys whose documents are not all connected yet: only those meet
again, and within a key the largest connected part never meets itself.  Only
links that connect something new leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.frames import join_null_safe
from cohortkit.llm.components import connected_components
from cohortkit.llm.corpus import read_table, text_or_empty
from cohortkit.llm.shingles import scramble, shingle_set
from cohortkit.session import materialize

PERCENT = 75
CHUNKS = 10
SLOTS = 6
BLOCK_SHINGLES = 2_000_000
ANCHORS = 64            # members of a large cluster that every block of it has

_rng = np.random.default_rng(7)
_FLIPS = _rng.integers(1, 1 << 63, CHUNKS * SLOTS, dtype=np.uint64)
_FACTORS = _rng.integers(1, 1 << 63, CHUNKS * SLOTS, dtype=np.uint64) | np.uint64(1)
_KEY_FACTORS = _rng.integers(1, 1 << 63, (CHUNKS, SLOTS), dtype=np.uint64) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest 16 bits of one minimum per slot."""
    low = [((shingles ^ flip) * factor).min() for flip, factor in zip(_FLIPS, _FACTORS)]
    return scramble(np.array(low, dtype=np.uint64)).reshape(CHUNKS, SLOTS) & np.uint64(0xFFFF)


def index_keys(slots: np.ndarray) -> np.ndarray:
    """A key for every chunk and every slot of it that may be wrong."""
    terms = scramble((slots + np.uint64(1)) * _KEY_FACTORS)
    return (terms.sum(axis=1, dtype=np.uint64)[:, None] - terms + np.arange(SLOTS, dtype=np.uint64)).ravel()


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit id of a whole shingle set; equal sets have equal ids."""
    mixed = scramble(shingles ^ _FLIPS[0])
    return int(scramble(mixed.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def _profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text in batch["text"]:
            shingles = shingle_set(text)
            out.append((len(shingles), set_id(shingles), index_keys(signature(shingles)).view(np.int64))
                       if len(shingles) else (0, None, None))
        size, node, keys = zip(*out) if out else ((), (), ())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": size,
                            "node": pd.array(node, dtype="Int64"), "keys": pd.Series(keys, dtype=object)})


class Forest:
    """Disjoint sets over 0..n-1."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        up = self.parent[nodes]
        while not np.array_equal(up, higher := self.parent[up]):
            up = higher
        return up


def linking_pairs(sets: list[np.ndarray], percent: int = PERCENT,
                  roots: list[int] | None = None) -> list[tuple[int, int]]:
    """Pairs of positions whose links connect all sets that links of at least
    ``percent`` similarity connect.  Sets with equal ``roots`` are connected
    from the start.

    Two such sets share a shingle among the rarest ``100 - percent`` per cent
    (and one more) of either.  A set is compared in full only with sets found
    that way and not yet connected to it.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), dtype=np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    token = rank[token]
    order = np.lexsort((token, owner))
    token = token[order]                                    # per set, rarest first
    begin = np.concatenate(([0], np.cumsum(sizes)))
    place = np.arange(len(token)) - begin[owner]
    prefix = place <= sizes[owner] - -(-percent * sizes[owner] // 100)
    shared = np.sort(count)[token] > 1

    def postings(keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chosen = np.flatnonzero(keep)
        chosen = chosen[np.argsort(token[chosen], kind="stable")]
        return owner[chosen], np.searchsorted(token[chosen], np.arange(len(count) + 1))

    rare, rare_at = postings(prefix & shared)
    every, every_at = postings(shared)
    forest, links = Forest(len(sets)), []
    if roots is not None:
        _, first, part = np.unique(np.array(roots, dtype=np.int64), return_index=True, return_inverse=True)
        forest.parent = first[part]
    for i in np.flatnonzero(np.bincount(owner[prefix & shared], minlength=len(sets))):
        own = slice(begin[i], begin[i + 1])
        probes = token[own][(prefix & shared)[own]]
        near = np.unique(np.concatenate([rare[rare_at[t]:rare_at[t + 1]] for t in probes]))
        near = near[(near < i) & (100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i]))]
        near = near[forest.roots(near) != forest.root(i)]
        if not len(near):
            continue
        if len(near) > 8:
            full = token[own][shared[own]]
            common = np.bincount(np.concatenate([every[every_at[t]:every_at[t + 1]] for t in full]),
                                 minlength=len(sets))[near]
        else:
            common = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for j in near])
        for j in near[100 * common >= percent * (sizes[near] + sizes[i] - common)]:
            a, b = forest.root(i), forest.root(j)
            if a != b:
                forest.parent[max(a, b)] = min(a, b)
                links.append((int(i), int(j)))
    return links


def _join_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link the documents of every meeting; rows arrive sorted by it.  Whole
    small meetings are joined together until they fill a task's share."""
    nodes, roots, sets, last, filled = [], [], [], None, 0

    def links() -> pd.DataFrame:
        pairs = linking_pairs(sets, roots=roots) if len(sets) > 1 else []
        return pd.DataFrame({"node": [nodes[i] for i, _ in pairs], "other": [nodes[j] for _, j in pairs]},
                            dtype="int64")

    for batch in batches:
        for meeting, root, text in zip(batch["meeting"], batch["root"], batch["text"]):
            if meeting != last and filled > BLOCK_SHINGLES:
                yield links()
                nodes, roots, sets, filled = [], [], [], 0
            shingles = shingle_set(text)
            nodes.append(set_id(shingles))
            roots.append(root)
            sets.append(shingles)
            filled += len(shingles)
            last = meeting
    yield links()


def candidate_clusters(nodes: DataFrame) -> DataFrame:
    """``node`` and ``cluster`` for all nodes that share an index key with another."""
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    first = keyed.groupBy("key").agg(F.min("node").alias("other"), F.count("*").alias("n")).where("n > 1")
    edges = keyed.join(first.drop("n"), "key").select("node", "other")
    stars = connected_components(edges)
    return stars.select("node", F.col("root").alias("cluster")).union(
        stars.select(F.col("root").alias("node"), F.col("root").alias("cluster")).distinct())


def cluster_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add ``blocks``, the number of blocks of each member's cluster, and
    ``own_blocks``, those the member belongs to: all for an anchor, else one."""
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"),
                                           F.count("*").alias("n"))
    is_anchor = F.pmod(F.xxhash64(F.lit(1), "node"), "n") < ANCHORS
    return members.join(sizes, "cluster").withColumn(
        "own_blocks", F.when(is_anchor, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("node"), "blocks")))).drop("n")


def open_meetings(members: DataFrame, block_shingles: int) -> DataFrame:
    """The meetings still needed among ``members`` (``node``, ``root``,
    ``n_shingles``, ``keys``): for each index key whose documents have several
    roots, all pairs of different roots come together in some ``meeting``.

    Keys with the same documents count once.  The heaviest root of a key is
    cut into blocks that meet only the rest, so the rows grow in proportion to
    the group while the rest fits one block.
    """
    keyed = members.withColumn("key", F.explode("keys")).drop("keys")
    groups = (keyed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"),
                                       F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("content"))
              .where("low < high").groupBy("n", "content").agg(F.min("key").alias("key")).select("key"))
    keyed = materialize(keyed.join(groups, "key"), "open-keys")
    parts = keyed.groupBy("key", "root").agg(F.sum("n_shingles").alias("weight")).groupBy("key").agg(
        F.max_by("root", F.struct("weight", "root")).alias("main"), F.max("weight").alias("main_weight"),
        F.sum("weight").alias("weight"))
    parts = parts.select("key", "main", F.ceil((F.col("weight") - F.col("main_weight")) / block_shingles).alias("rest"),
                         F.ceil(F.col("main_weight") / block_shingles).alias("mains"))
    in_main = F.col("root") == F.col("main")
    own = F.when(in_main, F.col("rest") + F.pmod(F.xxhash64("node"), "mains")).otherwise(
        F.pmod(F.xxhash64("node"), "rest"))
    last = F.when(in_main, F.col("rest") - 1).otherwise(F.col("rest") + F.col("mains") - 1)
    return (keyed.join(parts, "key").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last))).where("own != other")
            .select("node", "root", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("meeting")))


def meet(rows: DataFrame, nodes: DataFrame, meetings: DataFrame) -> DataFrame:
    """Links (``node``, ``other``) found where the texts of ``meetings`` come together."""
    placed = meetings.join(nodes.select("node", "first"), "node").select("first.*", "meeting", "root")
    texts = join_null_safe(rows, placed, ["doc_id", "text_hash"]).select("meeting", "root", "text")
    return (texts.repartition("meeting").sortWithinPartitions("meeting")
            .mapInPandas(_join_blocks, "node long, other long"))


def near_duplicates(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` that links lead to) and ``kept``.

    Texts without words, NULL ones too, have no shingles and link to nothing.
    Rows that repeat an id and its text are one document and marked alike.  A
    NULL id is never the smallest, except among NULL ids only.
    """
    rows = docs.select("doc_id", "text", F.xxhash64(text_or_empty()).alias("text_hash"))
    profiles = materialize(rows.mapInPandas(
        _profile, "doc_id long, text_hash long, n_shingles long, node long, keys array<long>"), "shingle-profiles")
    nodes = materialize(profiles.where("node is not null").groupBy("node").agg(
        F.min_by(F.struct("doc_id", "text_hash"), F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"),
        F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")), "shingle-sets")
    clusters = candidate_clusters(nodes).join(nodes.select("node", "n_shingles"), "node")
    blocks = materialize(cluster_blocks(clusters, block_shingles), "near-blocks")
    found = connected_components(meet(rows, nodes, blocks.withColumn("block", F.explode("own_blocks")).select(
        "node", F.col("node").alias("root"), F.xxhash64("cluster", "block").alias("meeting"))))
    crowded = blocks.where("blocks > 1").select("node")
    if not crowded.isEmpty():
        unsure = (nodes.join(crowded, "node", "left_semi").join(found, "node", "left")
                  .select("node", F.coalesce("root", "node").alias("root"), "n_shingles", "keys"))
        found = connected_components(meet(rows, nodes, open_meetings(unsure, block_shingles))
                                     .union(found.select("node", F.col("root").alias("other"))))
    roots = join_null_safe(nodes.select("node", "first.doc_id"), found, ["node"], "left")
    roots = roots.withColumn("root", F.coalesce("root", "node"))
    lowest = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = join_null_safe(profiles.drop("keys"), roots.join(lowest, "root").select("node", "component_id"),
                           ["node"], "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group."""
    dropped = near_duplicates(docs).where("not kept").select(
        F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"))
    same = docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == dropped["dropped_hash"])
    return docs.join(dropped, same, "left_anti")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents of a corpus folder."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_hash")
