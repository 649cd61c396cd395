"""Formatting reply trees as training conversations.

Messages point to the message they answer.  Self-joins extend every path from the
roots, by all messages up to the next branching at a time, until all leaves are reached; the paths of a tree are
ranked by the scores of their messages, and each chosen path becomes one text.

A turn is written as ``[INST]role[/INST]text</s>``.  A backslash goes into every
control string inside a role or text, and in front of every backslash, so texts can
neither open nor close a turn and are read back unchanged.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.sources.storage import saved

_escape = re.compile(r"\\|(?<=<)(?=/?s>)|(?<=\[)(?=/?INST\])").sub
_unescape = re.compile(r"\\(.)", re.DOTALL).sub
_turns = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL).finditer
FORMATTED = "text string, loss_spans array<struct<start:int,end:int>>"


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of (role, text) turns and the spans in it that a model is trained to write."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head = "[INST]" + _escape(r"\\\g<0>", role or "") + "[/INST]"
        body = _escape(r"\\\g<0>", text or "")
        if role == "assistant":
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, "</s>"]
        length += len(head) + len(body) + 4
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``format_turns`` wrote; null roles and texts come back empty."""
    return [(_unescape(r"\1", m[1]), _unescape(r"\1", m[2])) for m in _turns(formatted)]


def read_loss(formatted: str, spans: list[tuple[int, int]]) -> str:
    """The unescaped text under the loss mask."""
    return "".join(_unescape(r"\1", formatted[start:end]) for start, end in spans)


def _runs(nodes: DataFrame) -> DataFrame:
    """``tree, head, id, depth``: each message with the first one of its run and its place after that.

    A run is a chain of messages that each have a single reply.  Every round doubles the distance
    that a message looks back, so the longest run takes as many rounds as its length has digits.
    """
    replies = nodes.groupBy("tree", F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("replies"))
    single = replies.where("id is not null and replies = 1").select("tree", F.col("id").alias("parent"),
                                                                   F.lit(1).alias("depth"))
    looks = saved(nodes.join(single, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("depth") == 1, F.col("parent")).otherwise(F.col("id")).alias("head"),
        F.coalesce("depth", F.lit(0)).alias("depth")), "runs")
    total, reach, longest = nodes.count(), 1, looks.agg(F.max("depth")).first()[0]
    while longest == reach <= total:  # some may not have seen their head yet; circles have none
        before = looks.select("tree", F.col("id").alias("head"), F.col("head").alias("further"),
                              F.col("depth").alias("more"))
        further = looks.where(F.col("depth") == reach).join(before, ["tree", "head"]).select(
            "tree", "id", F.col("further").alias("head"), (F.col("depth") + F.col("more")).alias("depth"))
        looks = saved(looks.where(F.col("depth") < reach).select("tree", "id", "head", "depth").union(further), "runs")
        reach, longest = 2 * reach, looks.agg(F.max("depth")).first()[0]
    return looks


def reply_paths(messages: DataFrame) -> DataFrame:
    """``tree, leaf, score, path``: each path from a root to a leaf as an array of message ids.

    ``messages`` has ``tree, id, parent, score``.  A message without a parent, or whose parent is
    missing, is a root; messages that answer one another in a circle are on no path.  Rows that
    repeat an id within a tree count once.  A path's score is the mean of its messages, null
    counting as 0.  Runs of single replies are joined first; after that each round extends every
    path by one run, so there are as many rounds as branchings on a path.
    """
    rows = messages.groupBy("tree", "id").agg(F.min(F.struct("parent", F.coalesce("score", F.lit(0.0)).alias(
        "score"))).alias("row")).select("tree", "id", "row.*")
    known = rows.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    nodes = saved(rows.join(known, ["tree", "parent"], "left").withColumn(
        "parent", F.when(F.col("known"), F.col("parent"))).drop("known"), "messages")
    runs = (_runs(nodes).join(nodes, ["tree", "id"]).groupBy("tree", "head").agg(
        F.sort_array(F.collect_list(F.struct("depth", "id"))).alias("ids"), F.sum("score").alias("run_score"),
        F.max(F.when(F.col("depth") == 0, F.col("parent"))).alias("parent"), F.min("depth").alias("least")))
    runs = saved(runs.where("least = 0").select("tree", "parent", F.col("ids.id").alias("ids"), "run_score"), "runs")
    last = F.element_at("ids", -1)
    replies = runs.where("parent is not null").select("tree", F.col("parent").alias("leaf"), "ids", "run_score")
    open_paths = runs.where("parent is null").select("tree", last.alias("leaf"), F.col("run_score").alias("score"),
                                                     F.col("ids").alias("path"))
    done = None
    while True:
        grown = saved(open_paths.join(replies, ["tree", "leaf"], "left"), "paths")
        ended = grown.where("ids is null").select("tree", "leaf", "score", "path")
        done = ended if done is None else done.union(ended)
        open_paths = grown.where("ids is not null").select(
            "tree", last.alias("leaf"), (F.col("score") + F.col("run_score")).alias("score"),
            F.concat("path", "ids").alias("path"))
        if open_paths.isEmpty():
            return done.withColumn("score", F.col("score") / F.size("path"))


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, leaf, branch, text, loss_spans`` for the best ``branches`` paths of each tree.

    ``messages`` has ``tree, id, parent, score, role, text``.  Equal scores go to the
    longer path, then to the smaller leaf.
    """
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc(F.size("path")), "leaf")
    chosen = (reply_paths(messages).withColumn("branch", F.row_number().over(order))
              .where(F.col("branch") <= branches))
    turns = (chosen.select("tree", "leaf", "branch", F.posexplode("path").alias("at", "id"))
             .join(messages.select("tree", "id", "role", "text"), ["tree", "id"])
             .groupBy("tree", "leaf", "branch")
             .agg(F.sort_array(F.collect_list(F.struct("at", "role", "text"))).alias("turns")))
    return turns.select("tree", "leaf", "branch", F.inline(F.array(_format(F.col("turns")))))


def _format(turns: Column) -> Column:
    def write(batch: pa.Array) -> pa.Array:
        found = []
        for turns in batch:
            turns = turns.as_py()
            first = [k for k, t in enumerate(turns) if not k or t["at"] != turns[k - 1]["at"]]  # of repeated rows
            found.append(format_turns([(turns[k]["role"], turns[k]["text"]) for k in first]))
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays([
            pa.array([text for text, _ in found], pa.string()),
            pa.array([[{"start": s, "end": e} for s, e in spans] for _, spans in found], pa.list_(span))],
            ["text", "loss_spans"])

    return F.arrow_udf(write, FORMATTED)(turns)
