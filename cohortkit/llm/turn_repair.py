"""Repair of damaged conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn.  A turn can be kept, given another role or deleted, and an empty
turn can be inserted.  All ways to edit form a lattice of turns read so far by
role written last.  Two Dijkstra searches, from its start and from its end, meet
at the cheapest way through.  They go on until all crossings of that cost are
known, and the one whose edits spell the least text is taken.

Long conversations are cut into blocks of turns that any task can search.  Each
block tells its cheapest way from every role to every other, and the blocks of a
conversation are then chained over those few numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.frames import join_null_safe
from cohortkit.functions.sequences import with_running_sum
from cohortkit.session import materialize

BLOCK = 256                     # turns
ROWS_AT_ONCE = 10_000
CHANGE_ROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# Role written last ("" at the start) and the roles that may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMES_AFTER = {last: [before for before in FOLLOWS if last and last in FOLLOWS[before]] for last in FOLLOWS}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
BLANKS = r"[\x20\x09-\x0D]"

Node = tuple[int, str]


def steps_from(node: Node, turns: list[tuple[str, str]]) -> Iterator[tuple[int, str, Node]]:
    """Cost, edit and next node of every edit after ``node``.  A turn is the
    initial of its role and its fault, if any (also an initial)."""
    at, last = node
    written = FOLLOWS[last][-1]         # the one role that may be inserted
    yield INSERT, "I", (at, written)
    if at < len(turns):
        role, fault = turns[at]
        yield DELETE, "D", (at + 1, last)
        if fault not in ("b", "d"):
            kept = TRUNCATED if fault == "t" else 0
            yield CHANGE_ROLE + kept, "R", (at + 1, written)
            if role and role in FOLLOWS[last]:
                yield kept, "K", (at + 1, role)


def steps_to(node: Node, turns: list[tuple[str, str]]) -> Iterator[tuple[int, str, Node]]:
    """Cost, edit and previous node of every edit that ends in ``node``."""
    at, last = node
    for before in COMES_AFTER[last]:
        if last == FOLLOWS[before][-1]:
            yield INSERT, "I", (at, before)
    if at:
        role, fault = turns[at - 1]
        yield DELETE, "D", (at - 1, last)
        if fault not in ("b", "d"):
            kept = TRUNCATED if fault == "t" else 0
            for before in COMES_AFTER[last]:
                if last == FOLLOWS[before][-1]:
                    yield CHANGE_ROLE + kept, "R", (at - 1, before)
                if role == last:
                    yield kept, "K", (at - 1, before)


def cheapest_edits(turns: list[tuple[str, str]], start: str, ends: tuple[str, ...]) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way from role ``start`` before the first of
    ``turns`` to one of the roles ``ends`` after the last; of equal ones the
    least text.  None if there is no way."""
    # Edits that cost nothing always read a turn, so nodes of equal cost are
    # settled in reading order, and each with its least text.
    ahead: list = [(0, 0, "", start)]
    behind: list = [(0, -len(turns), "", end) for end in ends]
    from_start: dict[Node, tuple[int, str]] = {}
    from_end: dict[Node, tuple[int, str]] = {}
    best = None
    while ahead and behind and (best is None or ahead[0][0] + behind[0][0] <= best[0]):
        forward = (ahead[0][0], len(from_start)) <= (behind[0][0], len(from_end))
        cost, place, edits, last = heappop(ahead if forward else behind)
        node, settled, other = (abs(place), last), *((from_start, from_end) if forward else (from_end, from_start))
        if node in settled:
            continue
        settled[node] = cost, edits
        for step, edit, reached in (steps_from if forward else steps_to)(node, turns):
            if reached in other:
                rest, text = other[reached]
                way = cost + step + rest, edits + edit + text if forward else text + edit + edits
                best = way if best is None else min(best, way)
            if reached not in settled:
                if forward:
                    heappush(ahead, (cost + step, reached[0], edits + edit, reached[1]))
                else:
                    heappush(behind, (cost + step, -reached[0], edit + edits, reached[1]))
    return best


def sorted_groups(batches: Iterator[pd.DataFrame], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Groups of rows that agree in their first ``keys`` columns, from batches that
    are sorted by them.  Only one group is held at a time."""
    rows = (row for batch in batches for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None))
    for key, group in groupby(rows, key=itemgetter(*range(keys))):
        yield key if keys > 1 else (key,), list(group)


def in_batches(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    while some := list(islice(rows, ROWS_AT_ONCE)):
        yield pd.DataFrame(some, columns=columns)


def search_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All cheapest ways through each block of turns."""
    def blocks() -> Iterator[tuple]:
        for (conversation, block), rows in sorted_groups(batches, 2):
            turns, last, ways = [(row[3], row[4]) for row in rows], rows[-1][2] == rows[-1][5], []
            for start in FOLLOWS if block else [""]:
                for ends in [COMPLETE] if last else [(end,) for end in FOLLOWS]:
                    if way := cheapest_edits(turns, start, ends):
                        ways.append({"start": start, "end": "" if last else ends[0], "cost": way[0], "edits": way[1]})
            yield conversation, block, ways, "".join(role or "-" for role, _ in turns)

    yield from in_batches(blocks(), ["conversation", "block", "ways", "roles"])


def chain_ways(blocks: list[list[dict]]) -> Iterator[tuple[str, str]]:
    """The role before each block and its edits, on the cheapest way through all."""
    after: dict[str, tuple] = {"": (0,)}
    chosen = []
    for ways in reversed(blocks):
        # At equal cost the edits of this block decide: one way's can only begin
        # another's where what follows is no greater.
        best: dict[str, tuple] = {}
        for way in ways:
            if way["end"] in after:
                total = way["cost"] + after[way["end"]][0], way["edits"], way["end"]
                best[way["start"]] = min(best.get(way["start"], total), total)
        chosen.append(best)
        after = best
    start = ""
    for best in reversed(chosen):
        _, edits, end = best[start]
        yield start, edits
        start = end


def edits_by_turn(start: str, edits: str, roles: str) -> Iterator[tuple[str, str]]:
    """Edits of a block cut after each turn, with the initials they write.  What
    is inserted after the last turn counts to it."""
    own, written, turn, last = "", "", 0, start
    for edit in edits:
        if own.strip("I") and turn + 1 < len(roles):
            yield own, written
            own, written, turn = "", "", turn + 1
        if edit != "D":
            last = roles[turn] if edit == "K" else FOLLOWS[last][-1]
        own, written = own + edit, written + ("-" if edit == "D" else last)
    yield own, written


def chain_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of every turn, with the initials of the roles they write (``-`` for none)."""
    def turns() -> Iterator[tuple]:
        for (conversation,), blocks in sorted_groups(batches, 1):
            for (_, block, _, roles), (start, edits) in zip(blocks, chain_ways([ways for _, _, ways, _ in blocks])):
                for i, (own, written) in enumerate(edits_by_turn(start, edits, roles), 1):
                    yield conversation, block * BLOCK + i, own, written

    yield from in_batches(turns(), ["conversation", "position", "edits", "written"])


def find_faults(turns: DataFrame) -> DataFrame:
    """``conversation``, ``position`` (from 1), ``turn``, ``role``, ``text`` and
    ``fault`` of all turns: ``blank``, ``duplicate`` (role and text came earlier in
    the conversation), ``truncated`` (does not end in ``.``, ``!`` or ``?``) or NULL.

    Turns are ordered by ``turn`` (NULL first), then role and text.  NULL roles and
    texts count as empty, and NULL ids as one conversation.
    """
    rows = turns.select(F.col("conv_id").alias("conversation"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    placed = with_running_sum(rows, "conversation", ["turn", "role", "text"], F.lit(1), "position").withColumn(
        "content", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    first = placed.groupBy("conversation", "content").agg(F.min("position").alias("first"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("position") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?]{BLANKS}*\z"), "truncated"))
    return join_null_safe(placed, first, ["conversation", "content"]).select(
        "conversation", F.col("position").cast("long"), "turn", "role", "text", fault.alias("fault"))


def plan_edits(faults: DataFrame) -> DataFrame:
    """``conversation``, ``position``, ``edits`` and ``written`` for every turn of
    ``find_faults``.  Edits are K (keep), R (other role), D (delete) and I (insert),
    in order; ``written`` has the initial of the role after each."""
    length = faults.groupBy("conversation").agg(F.max("position").alias("length"))
    turns = join_null_safe(faults, length, ["conversation"]).select(
        "conversation", F.floor((F.col("position") - 1) / BLOCK).alias("block"), "position",
        F.substring("role", 1, 1).alias("role"), F.substring("fault", 1, 1).alias("fault"), "length")
    of = turns.schema["conversation"].dataType.simpleString()
    blocks = turns.repartition("conversation", "block").sortWithinPartitions("conversation", "block", "position").mapInPandas(
        search_blocks, f"conversation {of}, block long, ways array<struct<start:string,end:string,cost:long,edits:string>>, roles string")
    return blocks.repartition("conversation").sortWithinPartitions("conversation", "block").mapInPandas(
        chain_blocks, f"conversation {of}, position long, edits string, written string")


def edited(turns: DataFrame) -> DataFrame:
    """The turns of ``find_faults`` with their edits, written once."""
    faults = materialize(find_faults(turns), "turn-faults")
    return materialize(join_null_safe(faults, plan_edits(faults), ["conversation", "position"]), "turn-edits")


def written_turns(edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conversation``, ``position``, ``part`` (counts
    what is written at one position), ``role`` and ``text``."""
    each = F.posexplode(F.split("edits", "")).alias("part", "edit")
    initial = F.substring("written", F.col("part") + 1, F.lit(1))
    return edits.select("conversation", "position", "role", "text", "written", each).where("edit != 'D'").select(
        "conversation", "position", "part",
        F.when(F.col("edit") == "K", F.col("role")).when(initial == "u", ROLES["u"]).otherwise(ROLES["a"]).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def repair(turns: DataFrame) -> DataFrame:
    """The repaired turns of ``conv_id``, ``turn``, ``role`` and ``text``, see
    ``written_turns``.  Conversations that lose all turns have no rows."""
    return written_turns(edited(turns))


def digests(written: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``.  Texts pass through the
    hash in order, so a conversation is never held whole."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sha = None, None
        for batch in batches:
            done = []
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if sha is None or row.conversation != current:
                    if sha:
                        done.append((current, sha.hexdigest()))
                    current, sha = row.conversation, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{row.role}:{row.text}".encode())
            yield pd.DataFrame(done, columns=["conversation", "repaired_sha256"])
        if sha:
            yield pd.DataFrame([(current, sha.hexdigest())], columns=["conversation", "repaired_sha256"])

    of = written.schema["conversation"].dataType.simpleString()
    return written.repartition("conversation").sortWithinPartitions("conversation", "position", "part").mapInPandas(
        digest, f"conversation {of}, repaired_sha256 string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps`` in its turn numbers, turns that are
    ``blank``, ``duplicate`` or ``truncated``, ``illegal`` neighbours, ``cost`` and
    ``audit`` (all edits in order) of its repair and ``repaired_sha256``."""
    edits = edited(turns)
    initial = F.substring("role", 1, 1)
    before = edits.select("conversation", (F.col("position") + 1).alias("position"), initial.alias("before"))
    pairs = join_null_safe(edits.select("conversation", "position", initial.alias("after")), before, ["conversation", "position"])
    illegal = pairs.groupBy("conversation").agg(
        F.count_if(~F.concat("before", "after").isin("su", "ua", "au")).alias("illegal"))
    price = (INSERT * F.length(F.regexp_replace("edits", "[^I]", "")) + F.when(F.col("edits").contains("D"), DELETE)
             .otherwise(F.when(F.col("edits").contains("R"), CHANGE_ROLE).otherwise(0)
                        + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)))
    in_order = F.array_sort(F.collect_list(F.struct("position", "edits")))
    reports = edits.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.sum(price).cast("long").alias("cost"), F.array_join(F.transform(in_order, lambda e: e["edits"]), "").alias("audit"))
    empty = hashlib.sha256().hexdigest()
    return join_null_safe(join_null_safe(reports, illegal, ["conversation"], "left"), digests(written_turns(edits)),
                          ["conversation"], "left").select(
        F.col("conversation").alias("conv_id"), "gaps", "blank", "duplicate", "truncated",
        F.coalesce("illegal", F.lit(0)).cast("long").alias("illegal"), "cost", "audit",
        F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"))
