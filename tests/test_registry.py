"""As-of joins, restated cohorts, survival and pseudonyms on small rows made up here."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random

import pytest

from cohortkit.operators.asof import join_last_known, latest_at_each
from cohortkit.plans import outcomes, registry
from cohortkit.plans.cohort import CohortRun, output_root
from cohortkit.sources import storage
from cohortkit.sources.feeds import read_feeds

DAY = dt.date(2024, 1, 1)


def test_last_known_record(spark):
    rng = random.Random(1)
    keys = ["hot"] * 8 + ["a", "b", "c", None]
    events = [(i, rng.choice(keys), None if rng.random() < 0.1 else DAY + dt.timedelta(rng.randrange(40))) for i in range(400)]
    records = [(rng.choice(keys + ["unused"]), dt.datetime(2024, 1, 1, rng.randrange(24)) + dt.timedelta(rng.randrange(40), 0, i), i)
               for i in range(60)]
    found = join_last_known(spark.createDataFrame(events, "id int, key string, day date").repartition(5),
                            spark.createDataFrame(records, "key string, at timestamp, value int"), "key", "day", "at").collect()
    assert len(found) == len(events)
    for r in found:
        own = sorted((at, v) for k, at, v in records if k == r["key"] and k is not None)
        before = [v for at, v in own if r["day"] and at.date() <= r["day"]]
        want = before[-1] if before else own[0][1] if own else None
        assert (r["record"] and r["record"]["value"], r["known_in_time"]) == (want, bool(before) if own else None)


def test_latest_row_in_each_state(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, *range(5)]), i, rng.randrange(5)) for i in range(40)]
    found = latest_at_each(spark.createDataFrame(rows, "key string, day int, id int, seen int"), "key", ["day", "id"], "seen", 4).collect()
    want = set()
    for state in range(4):
        for key in {r[0] for r in rows if r[3] <= state}:
            best = max((r for r in rows if r[0] == key and r[3] <= state), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
            want.add((state, key, best[1], best[2]))
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_earlier_cohorts_equal_builds_on_earlier_rows(spark, data_dir):
    """Each restated cohort equals one built on the rows loaded before its instant."""
    run = CohortRun.from_folder(spark, f"{data_dir}/sf0.001")
    instants = [dt.datetime(2024, 7, 1), dt.datetime(2026, 1, 1), dt.datetime(9999, 1, 1)]
    states = registry.clean_cohorts_at(run, instants)
    columns = [c for c in states.columns if c != "state"]
    for state, instant in enumerate(instants):
        raw = read_feeds(spark, f"{data_dir}/sf0.001")
        before = type(raw)(*[df.where(f"loaded_at < timestamp '{instant:%Y-%m-%d}'") for df in (raw.procedures, raw.readmissions, raw.patients)])
        built, known = CohortRun(before, run.cfg).clean.select(columns), states.where(f"state = {state}").select(columns)
        assert built.count() == known.count() > 0
        assert built.exceptAll(known).count() == 0


def test_survival_reaches_zero_and_counts_ties(spark):
    times = [("a", 1, True), ("a", 1, False), ("a", 3, True), ("a", 3, True), ("b", 2, False), (None, 0, True), (None, 5, False)]
    found = {tuple(r)[:4]: r["survival"] for r in
             outcomes.survival_curve(spark.createDataFrame(times, "g string, day int, event boolean"), "g").collect()}
    assert found == {("a", 1, 4, 1): 0.75, ("a", 3, 2, 2): 0.0, (None, 0, 2, 1): 0.5}
