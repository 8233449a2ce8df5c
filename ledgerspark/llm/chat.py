"""Conversations from reply trees, formatted for chat training.

Messages answer other messages, so a discussion is a tree and every path from
its root to a leaf is one possible conversation. Self-joins that double their
reach follow each message up to its root and add up the scores on the way, in
as many rounds as the logarithm of the longest path. The branches of a tree
are ranked by their mean score, and the messages of the chosen ones are found
by walking back down the same doubled steps. A chosen path becomes one
formatted conversation.

Turns are marked by ``<|im_start|>role`` and ``<|im_end|>``. Control strings
inside roles and texts get a backslash after their first character, which
``unescape`` takes out again. Each segment of a conversation says whether it
counts towards the training loss, as the assistant's texts do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import materialize

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
# What chat templates use as control strings: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>.
_TAIL = r"(\||/?s>|/?INST\]|/?SYS>>|nl>)"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and one more where some stand already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAIL, "$1$2$3")


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """A table of plain conversations as reply trees without branches.

    ``turns`` has ``conv_id, turn, role, text``. Every row answers the one
    before it in order of turn, then role and text, so repeated rows stay.
    Rows without a conv_id are one conversation together.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return (turns.select("conv_id", "role", "text", node.alias("node"))
            .select(F.col("conv_id").alias("tree"), "node",
                    F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, branch, node, position`` of the messages on each tree's best paths.

    ``messages`` has ``tree, node, parent, score``, with the node unique in its
    tree. A null score counts as 0. A message whose parent is missing is a
    root. Branches are ranked by mean score, then length, then the leaf's node.
    Messages on a cycle belong to no root and are left out. Messages without a
    tree form a tree of their own.
    """
    # Structs are equal if their fields are both null, so joins find the null tree as well.
    links = materialize(messages.select(F.struct("tree").alias("tree"), "node", "parent",
                                        F.coalesce("score", F.lit(0.0)).alias("score")), "replies")
    present = links.select("tree", F.col("node").alias("parent"), F.lit(True).alias("present"))
    # up: the message 2^k steps above, if there is one; steps and total cover those between.
    hops = [materialize(
        links.join(present, ["tree", "parent"], "left")
        .select("tree", "node", F.when(F.col("present"), F.col("parent")).alias("up"),
                F.lit(1).cast("long").alias("steps"), F.col("score").alias("total")), "hops")]
    size = links.count()
    rooted = hops[0].where("up IS NULL")
    while 2 ** (len(hops) - 1) <= size and not hops[-1].where("up IS NOT NULL").isEmpty():
        # Only messages still on their way up take part in the next round.
        below = hops[-1].where("up IS NOT NULL")
        met = (F.col("b.tree") == F.col("a.tree")) & (F.col("b.up") == F.col("a.node"))
        hops.append(materialize(
            below.alias("b").join(below.unionByName(rooted).alias("a"), met).select(
                "b.tree", "b.node", "a.up", (F.col("b.steps") + F.col("a.steps")).alias("steps"),
                (F.col("b.total") + F.col("a.total")).alias("total")), "hops"))
        rooted = rooted.unionByName(hops[-1].where("up IS NULL"))
    answered = links.select("tree", F.col("parent").alias("node")).where("node IS NOT NULL")
    leaves = rooted.join(answered, ["tree", "node"], "left_anti")
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")),
                                              F.desc("steps"), "node")
    chosen = (leaves.withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= branches)
              .select("tree", "branch", "node", F.col("steps").alias("position")))
    for k in range(len(hops) - 1, -1, -1):
        step = hops[k].where("up IS NOT NULL").select("tree", "node", "up")
        higher = (chosen.join(step, ["tree", "node"])
                  .select("tree", "branch", F.col("up").alias("node"),
                          (F.col("position") - 2 ** k).alias("position")))
        chosen = materialize(chosen.unionByName(higher), "branches")
    return chosen.withColumn("tree", F.col("tree.tree"))


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation per chosen branch: ``tree, branch, segments, formatted``.

    ``messages`` has ``tree, node, parent, role, text, score``; null roles and
    texts count as empty. ``segments`` are texts with a flag ``loss``; joined,
    they are ``formatted``.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", "<nl>")
    body = escape(F.coalesce("text", F.lit("")))
    learned = F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False))
    turn = F.array(
        F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(body.alias("text"), learned.alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    same = F.col("b.tree").eqNullSafe(F.col("m.tree")) & (F.col("b.node") == F.col("m.node"))
    return (best_branches(messages, branches).alias("b")
            .join(messages.select("tree", "node", turn.alias("turn")).alias("m"), same)
            .select("b.tree", "branch", "position", "turn").groupBy("tree", "branch")
            .agg(F.sort_array(F.collect_list(F.struct("position", "turn"))).alias("turns"))
            .select("tree", "branch", F.flatten("turns.turn").alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs ``role, text``."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    turns = F.filter(parts, lambda t: t.startswith(START))
    head = F.lit(len(START) + 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.regexp_replace(F.substring(F.substring_index(t, "\n", 1), head, F.char_length(t)),
                                  "<nl>", "\n")).alias("role"),
        unescape(F.substring(t, F.char_length(F.substring_index(t, "\n", 1)) + 2,
                             F.char_length(t))).alias("text")))


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from what can be read back from them."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: unescape(s["text"])), "")
    return (conversations.withColumn("turns", read_back(F.col("formatted")))
            .withColumn("learned", learned)
            .select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns, 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
