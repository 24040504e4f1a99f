"""Turns trees of replies into training conversations.

Self-joins with doubled steps follow every reply up to its root, the branches of a tree are ranked by
their mean score, and each chosen path becomes one text with marks around its turns. Joins take as many
rounds as the depth has binary digits. Only the chosen paths are written out.
"""

from __future__ import annotations

import re
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import lookup, saved

#: Turns look like ``<turn user>``, line feed, text, ``</turn>``, line feed.
MARK = re.compile(r"<(\\*)(/?turn)")
ESCAPED_MARK = re.compile(r"<\\(\\*)(/?turn)")
TURN = re.compile(r"<turn ([^\n]*)>\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """A backslash goes into everything that looks like a mark, escaped or not; other text stays as it is."""
    return MARK.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return ESCAPED_MARK.sub(r"<\1\2", text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as text, and where its assistant texts begin and end (in code points)."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        shown = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        head, body = f"<turn {shown}>\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</turn>\n"]
        at += len(head) + len(body) + len("</turn>\n")
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`write_turns` wrote."""
    def role(shown: str) -> str:
        return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(shown))
    return [(role(shown), unescape(body)) for shown, body in TURN.findall(formatted)]


def as_replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as trees in which each turn replies to the one before.

    Rows without a turn come last; equal turns follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return conversations.withColumn("message_id", F.row_number().over(order).cast("long")).select(
        F.col("conv_id").alias("tree_id"), "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), "role", "text",
        F.lit(0.0).alias("score"))


def choose_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages on the best paths: ``tree_id, leaf_id, message_id`` and ``back``, the steps from the leaf."""
    known = messages.groupBy("tree_id", "message_id").agg(
        F.min(F.struct("parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))).alias("of")).select(
        "tree_id", "message_id", "of.parent_id", "of.score")
    # No path is longer than its tree has messages: small trees are done after a few steps.
    sizes = known.groupBy("tree_id").agg(F.count(F.lit(1)).alias("size"))
    known = saved(known.join(lookup(sizes, "sizes"), "tree_id"), "messages")
    largest = known.agg(F.max("size")).first()[0] or 0

    parents = known.select("tree_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    steps = [saved(known.join(parents, ["tree_id", "parent_id"], "left").select(
        "tree_id", "size", "message_id", "up", F.lit(1).cast("long").alias("length"), F.col("score").alias("total")), "step0")]
    while 2 ** (len(steps) - 1) < largest:
        last = steps[-1].where(F.col("size") > 2 ** (len(steps) - 1))
        above = last.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("further"),
                            F.col("length").alias("more"), F.col("total").alias("plus"))
        steps.append(saved(last.join(above, ["tree_id", "up"], "left").select(
            "tree_id", "size", "message_id", F.col("further").alias("up"),
            (F.col("length") + F.coalesce("more", F.lit(0))).alias("length"),
            (F.col("total") + F.coalesce("plus", F.lit(0.0))).alias("total")), f"step{len(steps)}"))

    # What still has something above it then is on a cycle.
    ended = reduce(DataFrame.unionByName, (
        step.where((F.col("size") <= 2 ** k) & F.col("up").isNull()) for k, step in enumerate(steps)))
    leaves = ended.join(known.select("tree_id", F.col("parent_id").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    best = [F.desc(F.col("total") / F.col("length")), F.col("message_id")]
    leaves = leaves.withColumn("part", F.pmod(F.xxhash64("message_id"), F.lit(64)))
    for group in (["tree_id", "part"], ["tree_id"]):  # a tree may have very many leaves
        leaves = leaves.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(
            F.col("rank") <= per_tree)
    paths = saved(leaves.select("tree_id", "size", F.col("message_id").alias("leaf_id"), "message_id",
                                F.lit(0).cast("long").alias("back")), "leaves")
    done = []
    for k, step in enumerate(steps):
        done.append(paths.where(F.col("size") <= 2 ** k))
        # With each step the paths are known for twice as many messages from the leaf.
        paths = paths.where(F.col("size") > 2 ** k)
        further = paths.join(step.where("up is not null").drop("size"), ["tree_id", "message_id"]).select(
            "tree_id", "size", "leaf_id", F.col("up").alias("message_id"), (F.col("back") + F.col("length")).alias("back"))
        paths = saved(paths.unionByName(further), f"paths{k}") if 2 ** k < largest else paths
    return reduce(DataFrame.unionByName, done).drop("size")


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best paths of each tree as training texts: ``tree_id, leaf_id, formatted`` and ``loss``.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``. ``loss`` lists the spans of
    assistant text in ``formatted``, in code points from 0. Null roles and texts count as empty, null
    scores as 0. A message whose parent is missing is a root. Messages on a cycle have no root, and rows
    without a tree or message id no place; neither is on a path. Of rows that repeat a message, one counts.
    """
    texts = messages.groupBy("tree_id", "message_id").agg(
        F.min(F.struct("parent_id", F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))).alias("of"))
    turns = choose_paths(messages, per_tree).join(texts, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "of.role", "of.text"))).alias("turns"))

    @F.pandas_udf("formatted string, loss array<struct<start: long, end: long>>")
    def write(rows: pd.Series) -> pd.DataFrame:
        done = [write_turns([(turn["role"], turn["text"]) for turn in row]) for row in rows]
        return pd.DataFrame({"formatted": [text for text, _ in done],
                             "loss": [[{"start": a, "end": b} for a, b in spans] for _, spans in done]})

    return turns.withColumn("done", write("turns")).select("tree_id", "leaf_id", "done.formatted", "done.loss")
