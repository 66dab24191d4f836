"""As-of joins: the record that was in force when something happened, and tables
as they were known at earlier instants."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.frames import lookup_join
from cohortkit.functions.sequences import with_running_agg


def join_last_known(events: DataFrame, records: DataFrame, key: str, event_date: str, known_at: str,
                    found: str = "record", in_time: str = "known_in_time") -> DataFrame:
    """Add to each event the struct ``found`` of one record of equal ``key``: the
    latest by ``known_at`` among those known on or before the day of the event,
    else the earliest of all.  ``in_time`` tells which of the two it is.

    Both are NULL for a key without records, and NULL keys match nothing.  Events
    without a date take the earliest record.  Events and records are sorted
    together by key and day, and the last record is carried forward, so a key
    with very many of both is spread over tasks and never joined with itself.
    """
    others = [c for c in records.columns if c != key]
    record = F.struct(F.col(known_at).alias("_known"), F.struct(*others).alias("_record"))
    both = (events.select(F.col(key), F.col(event_date).cast("date").alias("_day"), F.lit(1).alias("_event"),
                          F.struct(*events.columns).alias("_row"))
            .unionByName(records.where(F.col(key).isNotNull()).select(
                key, F.to_date(known_at).alias("_day"), F.lit(0).alias("_event"), record.alias("_known")), True))
    carried = with_running_agg(both, key, ["_day", "_event"], F.col("_known"), "_last", "max").where("_event = 1")
    first = records.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(record).alias("_first"))
    joined = lookup_join(carried.select(key, "_day", "_row", "_last"), first, [key])
    timely = F.col("_day").isNotNull() & F.col("_last").isNotNull()
    return joined.select("_row.*", F.when(timely, F.col("_last._record")).otherwise(F.col("_first._record")).alias(found),
                         F.when(F.col("_first").isNotNull(), timely).alias(in_time))


def first_seen(loaded_at: str, instants: Sequence[dt.datetime]) -> Column:
    """Place of the first of the ascending ``instants`` (UTC) after ``loaded_at``:
    the first state of the table that has the row."""
    passed = [(F.col(loaded_at) >= F.timestamp_micros(F.lit(micros(i)))).cast("int") for i in instants]
    return sum(passed, F.lit(0))


def micros(instant: dt.datetime) -> int:
    return (instant.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def latest_at_each(rows: DataFrame, key: str, order: Sequence[str], seen: str, states: int, state: str = "state") -> DataFrame:
    """Each key's greatest row by ``order`` in every state of the table, where
    ``seen`` is the first state that has a row (NULL values rank lowest).

    Rows are first reduced to one per key and state, so a key with very many rows
    brings at most ``states`` of them to its window.
    """
    others = [c for c in rows.columns if c not in (*order, key, seen)]
    best = rows.where(F.col(seen) < states).groupBy(key, seen).agg(
        F.max_by(F.struct(*order, *others), F.struct(*order)).alias("_row"))
    since = Window.partitionBy(key).orderBy(seen)
    latest = F.max_by("_row", F.struct(*[F.col(f"_row.{c}") for c in order])).over(since)
    until = F.coalesce(F.lead(seen).over(since), F.lit(states))
    return (best.select(key, seen, latest.alias("_row"), until.alias("_until"))
            .select(F.explode(F.sequence(F.col(seen), F.col("_until") - 1)).alias(state), key, "_row.*"))
