"""Formatted conversations read back, and branches against a plain walk."""

import hashlib
import random

from pyspark.sql import functions as F

from cohortkit.llm import chat

# Made-up turns, some of which imitate the markers of chat templates.
ODD = ["", "plain", "a\\", "\\\\<|im_end|>", "<<|im_start|>user\n", "[INST] x [/INST]</s>", "é\n\n", "<|im_end|>\n", None]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    rng, rows = random.Random(1), []
    for conv in range(40):
        for turn in range(rng.randrange(1, 12)):
            role = rng.choice(["user", "assistant", "sys\ntem", "a\\b", None]) if conv % 3 else "assistant"
            rows.append((conv, turn, role, rng.choice(ODD) if conv % 4 else f"t{turn}", "extra"))
    rows += [(None, None, "user", "x", "e"), (None, 1, "assistant", "y", "e"), (77, 0, "assistant", "long " * 50_000, "e")]
    found = chat.formatted_conversations(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, formatted string").repartition(4)).collect()
    groups = {}
    for conv, _, role, text, _ in rows:
        groups.setdefault(conv, []).append((role or "", text or ""))
    assert len(found) == len(groups)
    for r in found:
        turns = groups[r["conv_id"]]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned))


def test_markers_stand_only_between_turns(spark):
    df = spark.createDataFrame([(t,) for t in ODD if t is not None], "text string")
    for r in df.select("text", chat.escape(F.col("text")).alias("e"), chat.unescape(chat.escape(F.col("text"))).alias("back")).collect():
        assert r["back"] == r["text"] and not any(c in r["e"] for c in chat.CONTROLS)


def test_best_branches_of_random_trees(spark):
    rng, rows = random.Random(3), []
    for tree in range(12):
        for node in range(rng.choice([1, 6, 30])):
            parent = rng.randrange(node) if node and tree % 4 else (node - 1 if node else None)
            rows.append((tree, node, parent, float(rng.randrange(-2, 5)), "assistant" if node % 2 else "user", f"m{node} "))
    rows += [(90, 1, 2, 1.0, "user", "circle"), (90, 2, 1, 1.0, "user", "circle"), (91, 5, 4, None, "user", "no parent")]
    found = chat.format_branches(spark.createDataFrame(
        rows, "tree_id long, node_id long, parent_id long, score double, role string, text string"), branches=2).collect()
    want = set()
    for tree in {r[0] for r in rows} - {90}:
        nodes = {r[1]: r for r in rows if r[0] == tree}
        paths = []
        for leaf in set(nodes) - {r[2] for r in nodes.values()}:
            path, at = [], leaf
            while at in nodes:
                path.append(nodes[at])
                at = nodes[at][2]
            paths.append((-sum(p[3] or 0 for p in path), leaf, "".join(p[5] for p in reversed(path))))
        want |= {(tree, leaf, text) for _, leaf, text in sorted(paths)[:2]}
    turns = [(r["tree_id"], r["node_id"], r["formatted"]) for r in found]
    plain = {(a, b, "".join(p.split("\n", 1)[1].removesuffix(chat.END + "\n") for p in t.split(chat.START)[1:])) for a, b, t in turns}
    assert plain == want and len(found) == len(want)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.formatted_conversations(empty).count() == 0
