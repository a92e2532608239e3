"""Format reply trees as conversations, one for each chosen root-to-leaf path.

The template marks turns as::

    ### user ###
    text
    </turn>

Control strings inside roles and texts are escaped with a backslash, so the
formatted conversation reads back exactly.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacework.llm.tables import written

_CONTROL = re.compile(r"(\\*)(###|</turn>)")
_TURN = re.compile(r"### (.*?) ###\n(.*?)\n</turn>\n", re.S)


def escape(text: str) -> str:
    """Put a backslash before control strings; backslashes right before them double."""
    return _CONTROL.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def format_turns(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the character spans to compute the loss on."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"### {escape(role)} ###\n", escape(text)
        if role == learned:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "\n</turn>\n"]
        at += len(head) + len(body) + 9
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation.

    An escaped control string never ends a part: the marks outside texts are
    preceded by a blank or line break, those inside by a backslash.
    """
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _root_scores(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Sum and number of the scores from every node up to its root, and the jumps up the tree that led there.

    Each round joins the table to itself and doubles the length of the jumps,
    so the number of rounds is the logarithm of the longest path.
    """
    sums, jumps = written(nodes.select("conv", "node", F.col("parent").alias("above"), "score", F.lit(1).cast("long").alias("n"))), []
    while not (climbing := sums.filter("above IS NOT NULL")).isEmpty():
        jumps.append(climbing.select("conv", "node", "above"))
        rest = sums.select("conv", F.col("node").alias("above"), F.col("above").alias("top"), F.col("score").alias("more"), F.col("n").alias("steps"))
        sums = written(climbing.join(rest, ["conv", "above"])
                       .select("conv", "node", F.col("top").alias("above"), (F.col("score") + F.col("more")).alias("score"), (F.col("n") + F.col("steps")).alias("n"))
                       .unionAll(sums.filter("above IS NULL")))
    return sums, jumps


def _paths(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """All columns of ``leaves``, ``node`` and ``height`` for every node between a leaf and its root."""
    paths = written(leaves.withColumn("node", F.col("leaf")).withColumn("height", F.lit(0).cast("long")))
    for double, jump in enumerate(jumps):
        higher = paths.join(jump, ["conv", "node"]).withColumn("node", F.col("above")).withColumn("height", F.col("height") + (1 << double))
        paths = written(paths.unionByName(higher.drop("above")))
    return paths


def conversations(messages: DataFrame, branches: int = 1, learned: str = "assistant", conv_col: str = "conv_id", node_col: str = "node", parent_col: str = "parent",
                  role_col: str = "role", text_col: str = "text", score_col: str | None = None) -> DataFrame:
    """Format the ``branches`` best root-to-leaf paths of every reply tree.

    A branch scores the mean of ``score_col`` over its messages (missing
    scores are 0; without the column all score 0), and ties go to the smaller
    leaf.  Returns ``conv_col, leaf, rank, score, formatted`` and ``loss``, the
    character spans of the ``learned`` role's texts.

    Null roles and texts are empty.  Message ids ascend over time: a parent
    that is missing or does not come before its reply is ignored, and the
    reply starts a tree of its own.  Of rows that share an id one stays, the
    same on every run; rows without an id are left out.  An empty table gives
    an empty result.
    """
    score = F.coalesce(F.col(score_col).cast("double"), F.lit(0.0)) if score_col else F.lit(0.0)
    rows = (messages.filter(F.col(node_col).isNotNull())
            .groupBy(F.col(conv_col).alias("conv"), F.col(node_col).alias("node"))
            .agg(F.min(F.struct(F.col(parent_col).alias("parent"), F.coalesce(role_col, F.lit("")).alias("role"),
                                F.coalesce(text_col, F.lit("")).alias("text"), score.alias("score"))).alias("m"))
            .select(F.coalesce("conv", F.lit(-(1 << 63))).alias("key"), "conv", "node", "m.*"))
    rows = written(rows)
    known = rows.select(F.col("key"), F.col("node").alias("parent"), F.lit(True).alias("found"))
    nodes = written(rows.select("key", "node", "score", F.when(F.col("parent") < F.col("node"), F.col("parent")).alias("parent")).join(known, ["key", "parent"], "left")
                    .select(F.col("key").alias("conv"), "node", "score", F.when(F.col("found"), F.col("parent")).alias("parent")))
    sums, jumps = _root_scores(nodes)
    replied = nodes.filter("parent IS NOT NULL").select("conv", F.col("parent").alias("node")).distinct()
    best = Window.partitionBy("conv").orderBy(F.desc("branch_score"), "leaf")
    # Leaves are chosen before paths are listed: all paths of a tree can hold far more rows than the tree.
    chosen = (sums.join(replied, ["conv", "node"], "left_anti").select("conv", F.col("node").alias("leaf"), (F.col("score") / F.col("n")).alias("branch_score"))
              .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= branches))
    turns = (_paths(chosen, jumps).withColumnRenamed("conv", "key").join(rows, ["key", "node"])
             .groupBy("conv", "leaf", "rank", "branch_score")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("order"), "role", "text"))).alias("turns")))

    def emit(batches):
        for batch in batches:
            out = [format_turns([(t["role"], t["text"]) for t in turns], learned) for turns in batch.column("turns").to_pylist()]
            spans = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(4)), pa.array([t for t, _ in out], pa.string()), pa.array([[{"from": a, "to": b} for a, b in m] for _, m in out], spans)],
                [conv_col, "leaf", "rank", "score", "formatted", "loss"])

    kinds = messages.schema
    return turns.mapInArrow(emit, f"`{conv_col}` {kinds[conv_col].dataType.simpleString()}, leaf {kinds[node_col].dataType.simpleString()}, rank int, "
                                  "score double, formatted string, loss array<struct<from: long, to: long>>")
