"""Repairs against all edits tried one by one.  All turns are made up."""

import hashlib
import random
import re
from functools import lru_cache

from cohortkit.llm import turn_repair as tr


def plain_repair(turns):
    """Least (cost, edits) by trying every edit, and the repaired lines."""
    faults, seen = [], set()
    for role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def rest(i, last, inserted):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        new = {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]

        def add(cost, edit, lines, *state):
            ways.extend((cost + w[0], edit + w[1], lines + w[2]) for w in [rest(*state)] if w)

        if inserted < 2:
            add(2, "I", (new + ":",), i, new[0], inserted + 1)
        if i < len(turns):
            (role, text), extra = turns[i], faults[i] == "truncated"
            add(3, "D", (), i + 1, last, 0)
            if faults[i] not in ("blank", "duplicate"):
                add(2 + extra, "R", (f"{new}:{text}",), i + 1, new[0], 0)
                if role[:1] and role[0] in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
                    add(extra, "K", (f"{role}:{text}",), i + 1, role[0], 0)
        return min(ways, default=None)

    for i in range(len(turns), 0, -50):         # fill the cache from the end, so that calls nest little
        for last in ("", "s", "u", "a"):
            rest(i, last, 0)
    return faults, *rest(0, "", 0)


def made_up(rng, n):
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "", "umpire", None]),
             rng.choice(["Yes.", "No", " \n", "", None, "a?", "b! ", "\xa0"]) if rng.random() < 0.4 else f"{rng.random()}.") for _ in range(n)]


def test_search_finds_the_least_of_the_cheapest(monkeypatch):
    rng = random.Random(2)
    for _ in range(3000):
        turns = [(r or "", t or "") for r, t in made_up(rng, rng.randrange(1, 8))]
        faults, cost, edits, _ = plain_repair(tuple(turns))
        assert tr.cheapest_edits([(r[:1], f[:1]) for (r, _), f in zip(turns, faults)], "", tr.COMPLETE) == (cost, edits)


def test_reports(spark):
    rng = random.Random(5)
    talks = {c: made_up(rng, rng.randrange(1, 12)) for c in range(60)} | {None: made_up(rng, 4), 99: made_up(rng, 3 * tr.BLOCK + 7)}
    rows = [(c, i * (2 if c == 3 else 1) if c != 4 else None, *t, "x") for c, talk in talks.items() for i, t in enumerate(talk)]
    talks[4] = sorted(((r or "", t or "") for r, t in talks[4]))
    found = tr.repair_reports(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string").repartition(5)).collect()
    assert len(found) == len(talks)
    for r in found:
        turns = tuple((role or "", text or "") for role, text in talks[r["conv_id"]])
        faults, cost, edits, lines = plain_repair(turns)
        initials = [role[:1] for role, _ in turns]
        assert (r["cost"], r["audit"]) == (cost, edits), r
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (r["blank"], r["duplicate"], r["truncated"]) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r["gaps"] == (len(turns) - 1 if r["conv_id"] == 3 else 0)
        written = "".join(line[0] for line in lines)
        assert re.fullmatch("(s?(ua)+)?", written)


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert tr.repair_reports(empty).count() == 0 and tr.repair(empty).count() == 0
