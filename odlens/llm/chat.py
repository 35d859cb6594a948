"""Turn reply trees into training conversations.

Messages point at the message they answer. Self-joins enumerate the paths from a
leaf to its root: each round joins the table of jumps with itself, so jumps double
in length and a thread of n messages takes log2(n) rounds. Branches are ranked by
the mean score of their messages, and every chosen path becomes one conversation
in a template that escapes its own control strings.

Defined cases: a null role or text is empty; a message whose parent is missing
starts a thread; messages in a reply cycle have no root and take no part; equal
branches rank by their leaf's id; an empty table gives no conversations.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odlens.llm.storage import stored

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Markers of this and other common chat templates; none of them may occur in an escaped text.
CONTROL = (TURN, SAYS, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_MARKED = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROL))


def escape(text: str) -> str:
    """Put one more backslash after the first character of every control string."""
    return _MARKED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def format_conversation(turns: list[tuple[str, str]], trained_role: str = "assistant") -> tuple[str, list[int]]:
    """The formatted conversation and the loss mask as flat [start, end) character offsets."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        if role == trained_role:
            mask += (at + len(head), at + len(head) + len(body))
        parts += (head, body, END)
        at += len(head) + len(body) + len(END)
    return "".join(parts), mask


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were before formatting."""
    turns = (t.removeprefix(TURN).split(SAYS, 1) for t in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def _doubled_jumps(messages: DataFrame) -> list[DataFrame]:
    """Jump tables of length 1, 2, 4, ...: (tree, node, up, steps, total).

    ``total`` adds the scores of the ``steps`` messages from ``node`` to just before ``up``.
    Messages whose root is reached are carried along without another join.
    """
    parents = messages.select(F.col("tree").alias("of"), F.col("node").alias("there"))
    known = (F.col("tree") == F.col("of")) & (F.col("parent") == F.col("there"))
    jumps = [stored(messages.join(parents, known, "left").select(
        "tree", "node", F.col("there").alias("up"), F.lit(1).alias("steps"), F.col("score").alias("total")), "thread-jumps")]
    most = messages.count()
    while (1 << (len(jumps) - 1)) <= most and not jumps[-1].where("up is not null").isEmpty():
        last = jumps[-1]
        onward = last.select(F.col("tree").alias("of"), F.col("node").alias("there"), F.col("up").alias("next"),
                             F.col("steps").alias("more"), F.col("total").alias("rest"))
        longer = last.where("up is not null").join(onward, (F.col("tree") == F.col("of")) & (F.col("up") == F.col("there"))).select(
            "tree", "node", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"),
            (F.col("total") + F.col("rest")).alias("total"))
        jumps.append(stored(last.where("up is null").unionByName(longer), "thread-jumps"))
    return jumps


def thread_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` threads of every tree, each as one formatted conversation.

    ``messages``: tree, node (unique in its tree), parent (null for a root), role,
    text, score. Returns tree, leaf, rank, n_turns, formatted, loss_mask.
    """
    links = messages.select("tree", "node", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    jumps = _doubled_jumps(links)
    answered = links.select("tree", F.col("parent").alias("node")).distinct()
    best = Window.partitionBy("tree").orderBy((F.col("total") / F.col("steps")).desc(), "node")
    leaves = (jumps[-1].where("up is null").join(answered, ["tree", "node"], "left_anti")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches))
    path = leaves.select("tree", F.col("node").alias("leaf"), "rank", "node", F.lit(0).alias("height"))
    for k, jump in enumerate(jumps[:-1]):
        higher = path.join(jump.where("up is not null").select("tree", "node", "up"), ["tree", "node"])
        path = stored(path.unionByName(higher.select("tree", "leaf", "rank", F.col("up").alias("node"),
                                                     (F.col("height") + (1 << k)).alias("height"))), "thread-paths")
    said = path.join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    turn = F.struct((-F.col("height")).alias("at"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    formatted = F.pandas_udf(_formatted, "formatted string, loss_mask array<int>")
    turns = said.groupBy("tree", "leaf", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("tree", "leaf", "rank", F.size("turns").cast("long").alias("n_turns"),
                        formatted("turns.role", "turns.text").alias("f")).select("tree", "leaf", "rank", "n_turns", "f.*")


def _formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([format_conversation(list(zip(r, t))) for r, t in zip(roles, texts)],
                        columns=["formatted", "loss_mask"])
