"""Conversations for chat training from trees of replies.

Messages name the message they reply to.  Self-joins that double their reach each time enumerate the
paths from roots to leaves, add up the scores along them and rank the branches of each tree; the chosen
paths are then formatted as one conversation each.  Only ids and scores take part in the joins; texts
are joined to the chosen paths at the end.  Everything is built from DataFrame functions.

The template writes a turn as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``, each turn
on a line of its own.  Inside roles and texts ``<|`` becomes ``<\\|`` and a backslash is doubled, which
``unescaped`` reverts, so no text can pose as a control string.  A line break in a role is written ``<\\/``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.sources.warehouse import scratch_root

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(``tree``, ``branch``, ``place``, ``id``) of the messages on the ``branches`` best paths of each tree.

    ``messages`` has ``tree``, ``id`` (unique in its tree), ``parent`` (null for a root) and ``score``
    (null counts as 0).  A leaf's path is worth the mean score of its messages; ties go to the longer
    path, then to the smaller leaf id.  A message whose parent is missing begins a path; messages that
    reply to each other in a circle are on none, nor are those without a tree or id.  Rounds grow with the logarithm of the depth.
    """
    scratch_root(messages.sparkSession)
    nodes = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = nodes.select("tree", F.col("id").alias("up"), F.lit(True).alias("known"))
    step = nodes.withColumnRenamed("parent", "up").join(known, ["tree", "up"], "left").select(
        "tree", "id", F.when(F.col("known"), F.col("up")).alias("up"), F.lit(1).cast("long").alias("depth"), "score").checkpoint()
    leaves = step.join(step.select("tree", F.col("up").alias("id")), ["tree", "id"], "left_anti").select("tree", "id")
    messages, closed, open_ = step.count(), step.filter("up is null"), [step.filter("up is not null")]
    while 2 ** (len(open_) - 1) < messages and not open_[-1].isEmpty():
        ahead = open_[-1].unionByName(closed).select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("score").alias("gain"))
        moved = open_[-1].join(ahead, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("score") + F.col("gain")).alias("score")).checkpoint()
        closed = closed.unionByName(moved.filter("up is null"))
        open_.append(moved.filter("up is not null"))
    ranked = Window.partitionBy("tree").orderBy((F.col("score") / F.col("depth")).desc(), F.col("depth").desc(), "id")
    paths = closed.join(leaves, ["tree", "id"]).withColumn("branch", F.row_number().over(ranked)).filter(F.col("branch") <= branches)
    paths = paths.select("tree", "branch", "id", F.col("depth").alias("place"))
    for k, table in reversed(list(enumerate(open_))):  # everything 2**k above what is on a path is on it too
        above = paths.join(table.select("tree", "id", "up"), ["tree", "id"])
        paths = paths.union(above.select("tree", "branch", F.col("up").alias("id"), F.col("place") - 2**k)).checkpoint()
    return paths


def format_paths(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per path: ``tree``, ``branch``, ``formatted`` and ``loss_spans``.

    ``texts`` has ``tree``, ``id``, ``role`` and ``text``; null role or text is empty.  ``loss_spans`` holds
    (start, length) in characters, from 0, of what a model is trained to say: the assistant's texts.
    """
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("<\\/"))
    turn = F.concat(F.lit(START), role, F.lit("\n"))
    text = escaped(F.coalesce("text", F.lit("")))
    rows = paths.join(texts, ["tree", "id"]).select(
        "tree", "branch", F.struct("place", turn.alias("head"), text.alias("body"), F.col("role").eqNullSafe("assistant").alias("said")).alias("turn"))
    turns = rows.groupBy("tree", "branch").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    # A running sum over the turns: where each one's text begins.
    begun = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda s, t: F.struct(
            (s.at + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("at"),
            F.when(t["said"], F.concat(s.spans, F.array(F.struct((s.at + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))))).otherwise(s.spans).alias("spans")))
    return turns.select(
        "tree", "branch", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        begun["spans"].alias("loss_spans"))


def read_turns(formatted: Column | str) -> Column:
    """Array of (``role``, ``text``) that a formatted conversation was made from."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.replace(F.substring_index(p, "\n", 1), F.lit("<\\/"), F.lit("\n"))).alias("role"),
        unescaped(F.substring(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(END))).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format a table of turns (``conv_id``, ``turn``, ``role``, ``text``): each conversation is a tree of one path.

    Turns come in the order of ``turn``; null comes first, and ties are ordered by role and text.  All
    rows are kept, repeated ones too; those without a ``conv_id`` form one conversation.
    """
    # A null inside a struct equals another one, so the joins keep conversations without an id.
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(F.struct("conv_id").alias("tree"), F.row_number().over(order).alias("id"), "role", "text").checkpoint()
    links = rows.select("tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score"))
    return format_paths(best_paths(links), rows).select("tree.conv_id", "branch", "formatted", "loss_spans")
