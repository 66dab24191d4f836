"""Chat training text from reply trees.

Every message finds its path to the root in a few self-joins, each of which
doubles the distance covered.  Branches of a tree are ranked by the sum of
their scores, and each chosen one is formatted as a conversation, together with
the spans a model is trained on.

Control strings inside messages are escaped: a backslash is doubled, and one is
put after the first character of a control string.  Dropping a backslash and
keeping what follows it restores the message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.frames import join_null_safe
from cohortkit.session import materialize

START, END = "<|im_start|>", "<|im_end|>"
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    controls = "|".join(rf"\Q{c}\E" for c in CONTROLS)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"(?=(?:{controls}))(.)", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def branch_paths(messages: DataFrame) -> DataFrame:
    """``tree_id``, ``node_id``, ``path`` (ids from the message up to its root)
    and ``total`` score for the last message of every branch.

    A message whose parent is missing is a root, and a NULL score counts as 0.
    Messages that reply to each other in a circle have no root and no path.
    """
    known = messages.select("tree_id", "node_id")
    parents = messages.select("tree_id", F.col("parent_id").alias("node_id")).where("node_id is not null").distinct()
    roots = join_null_safe(parents, known, ["tree_id", "node_id"], "left_anti").withColumn("gone", F.lit(True))
    paths = join_null_safe(
        messages.select("tree_id", F.col("parent_id").alias("node_id"), F.col("node_id").alias("own"), "score"),
        roots, ["tree_id", "node_id"], "left").select(
        "tree_id", F.col("own").alias("node_id"), F.when(F.col("gone").isNull(), F.col("node_id")).alias("up"),
        F.array("own").alias("path"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    paths = materialize(paths, "reply-paths")
    largest = paths.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    covered = 1
    while covered < largest and paths.where("up is not null").take(1):
        above = paths.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"),
                             F.col("path").alias("rest"), F.col("total").alias("more"))
        further = join_null_safe(paths.where("up is not null"), above, ["tree_id", "up"]).select(
            "tree_id", "node_id", F.col("next").alias("up"), F.concat("path", "rest").alias("path"),
            (F.col("total") + F.col("more")).alias("total"))
        paths = materialize(further.union(paths.where("up is null")), "reply-paths")
        covered *= 2
    return join_null_safe(paths.where("up is null").drop("up"), parents, ["tree_id", "node_id"], "left_anti")


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best-scored branches of every tree as conversations.

    ``messages`` has ``tree_id``, ``node_id`` (unique and not NULL in its tree),
    ``parent_id``, ``score``, ``role`` and ``text``.  Of equal scores, the branch
    with the smaller last id ranks first.  NULL roles and texts are empty.  The
    result has ``tree_id``, ``node_id`` (last message), ``formatted`` and
    ``loss_spans``, offsets of the assistant's words in ``formatted``.
    """
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("total"), "node_id"))
    chosen = materialize(branch_paths(messages).withColumn("rank", rank).where(F.col("rank") <= branches), "branches")
    steps = chosen.select("tree_id", F.col("node_id").alias("leaf"), F.posexplode(F.reverse("path")).alias("place", "node_id"))
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", "\\\\\n")
    turns = join_null_safe(steps, messages.select("tree_id", "node_id", "role", "text"), ["tree_id", "node_id"]).select(
        "tree_id", "leaf", "place", F.col("role").eqNullSafe(TRAINED_ROLE).alias("trained"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(f"{END}\n")))
    so_far = F.sum(F.length("turn")).over(Window.partitionBy("tree_id", "leaf").orderBy("place"))
    start = (so_far - F.length("turn") + F.length("head")).alias("start")
    turns = turns.withColumn("span", F.struct(start, (start + F.length("body")).alias("end")))
    listed = F.sort_array(F.collect_list(F.struct("place", "turn", "trained", "span")))
    return turns.groupBy("tree_id", "leaf").agg(listed.alias("turns")).select(
        "tree_id", F.col("leaf").alias("node_id"), F.array_join("turns.turn", "").alias("formatted"),
        F.filter("turns", lambda t: t["trained"])["span"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made from."""
    parts = F.split(formatted, rf"\Q{START}\E")
    parts = F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, r"(?s)^((?:[^\\\n]+|\\.)*+)", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(f"\n{END}\n"))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Plain conversations as reply trees of one branch.  Rows follow each
    other by turn (NULL first), then role and text; repeated rows all stay."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select(F.col("conv_id").alias("tree_id"), place.alias("node_id"), "role", "text").select(
        "*", F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"), F.lit(0.0).alias("score"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from the
    formatted text: its turns, and the words under the loss mask."""
    chats = format_branches(thread_messages(conversations)).withColumn("turns", read_turns(F.col("formatted")))
    learned = unescape(F.array_join(F.transform("loss_spans", lambda s: F.substring(
        "formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))), ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.withColumn("learned", learned).select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
