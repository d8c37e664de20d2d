"""Reply trees to training conversations, with a template whose marks cannot be forged by message texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>\n"
CONTROLS = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    """Double every backslash and put one after the first character of every control string."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(f"{c[0]}\\{c[1:]}")), CONTROLS, F.replace(text, F.lit("\\"), F.lit("\\\\")))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(reduce(lambda t, c: F.replace(t, F.lit(f"{c[0]}\\{c[1:]}"), F.lit(c)), CONTROLS, text), F.lit("\\\\"), F.lit("\\"))


def branches(messages: DataFrame) -> DataFrame:
    """(leaf, node, up): every message on the way from each leaf to its root, ``up`` steps above the leaf.

    Self-joins double the reach of every message's pointer to an ancestor, so a
    tree takes as many joins as its depth has binary digits.
    """
    pointers = stored(messages.select("node", F.col("parent").alias("above")), "pointers")
    leaves = pointers.join(pointers.select(F.col("above").alias("node")), "node", "left_anti")
    paths, reach = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")), 1
    while not (linked := pointers.where("above is not null")).isEmpty():
        further = paths.join(linked, "node").select("leaf", F.col("above").alias("node"), (F.col("up") + reach).alias("up"))
        paths = stored(paths.union(further), "branches")
        upper = pointers.select(F.col("node").alias("above"), F.col("above").alias("top"))
        pointers = stored(linked.join(upper, "above").select("node", F.col("top").alias("above")), "pointers")
        reach *= 2
    return paths


def conversations(messages: DataFrame, keep: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Format the ``keep`` best branches of every reply tree, each as one conversation.

    ``messages`` has ``tree``, ``node`` (unique), ``parent`` (NULL at a root; parents
    exist and form no cycle), ``score``, ``role`` and ``text``.  Branches rank by mean
    score, NULL as zero, then length, then leaf.  Returns ``tree``, ``leaf``, ``rank``,
    ``formatted`` and ``loss_spans``: start and length, in code points of ``formatted``,
    of each text of ``trained_role``.  A NULL role or text is an empty one; a line end
    in a role becomes a space.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    head = F.concat(F.lit(START), escape(role), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    said = messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score"), (role == trained_role).alias("trained"),
                           head.alias("head"), body.alias("body"))
    paths = branches(messages)
    ranked = paths.join(said.select("tree", "node", "score"), "node").groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.count("*").alias("n"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("n"), "leaf")
    chosen = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).select("leaf", "rank")
    turns = paths.join(chosen, "leaf").join(said, "node")
    along = Window.partitionBy("leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    placed = turns.withColumn("start", F.coalesce(F.sum(size).over(along), F.lit(0)) + F.length("head"))
    turn = F.struct((-F.col("up")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"), "trained", "start",
                    F.length("body").cast("long").alias("length"))
    whole = placed.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t.trained), lambda t: F.struct(t.start.alias("start"), t.length.alias("length")))
    return whole.select("tree", "leaf", "rank", F.array_join(F.col("turns.turn"), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    cut = len(START)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, cut + 1, 2**31 - 1), "\n", 1)).alias("role"),
        unescape(F.substring(t, F.locate("\n", t) + 1, F.lit(2**31 - 1))).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")
