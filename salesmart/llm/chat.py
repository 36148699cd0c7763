"""Format reply trees as training conversations.

Messages name the message they answer. Self-joins that double their reach each
time find every root-to-leaf path and its score; the best branches of each tree
become one conversation each, in a template with marked turns and a loss mask.
Control strings inside texts are escaped, so a text cannot end its own turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import written

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``; :func:`unescaped` restores it."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescaped(text: Column) -> Column:
    for mark, plain in (("&nl;", "\n"), ("&lt;|", "<|"), ("&amp;", "&")):
        text = F.replace(text, F.lit(mark), F.lit(plain))
    return text


def rank_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of each reply tree.

    ``messages`` has ``conv_id``, ``node``, ``parent`` (null or unknown at a root) and
    ``score``. A path ranks by the mean score of its messages, then by its leaf.
    Returns ``conv_id``, ``leaf``, ``rank``, ``node`` and ``above`` (steps from the
    leaf). Messages whose replies run in a circle have no root, and so no path.
    """
    links = messages.select("conv_id", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = links.select("conv_id", F.col("node").alias("parent"), F.lit(True).alias("known"))
    reach = written(links.join(known, ["conv_id", "parent"], "left").select(
        "conv_id", "node", F.when(F.col("known"), F.col("parent")).alias("up"), "score",
        F.lit(1).cast("long").alias("steps")), "replies")
    parents = reach.where("up is not null").select("conv_id", F.col("up").alias("node")).distinct()
    leaves = reach.select("conv_id", "node").join(parents, ["conv_id", "node"], "left_anti")
    longest = reach.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0

    jumps = [reach]
    for _ in range(max(longest - 1, 0).bit_length()):
        reach = jumps[-1]
        further = reach.select("conv_id", F.col("node").alias("up"), F.col("up").alias("next"),
                               F.col("score").alias("more"), F.col("steps").alias("more_steps"))
        jumps.append(written(reach.join(further, ["conv_id", "up"], "left").select(
            "conv_id", "node", F.col("next").alias("up"),
            (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
            (F.col("steps") + F.coalesce("more_steps", F.lit(0))).alias("steps")), "replies"))

    order = Window.partitionBy("conv_id").orderBy(F.desc("mean"), "leaf")
    ends = jumps[-1].where("up is null").join(leaves, ["conv_id", "node"]).select(
        "conv_id", F.col("node").alias("leaf"), (F.col("score") / F.col("steps")).alias("mean"))
    paths = ends.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches).select(
        "conv_id", "leaf", "rank", F.col("leaf").alias("node"), F.lit(0).cast("long").alias("above"))
    for k in reversed(range(len(jumps) - 1)):
        jump = jumps[k].where("up is not null").select("conv_id", "node", "up")
        paths = written(paths.join(jump, ["conv_id", "node"], "left").select(
            "conv_id", "leaf", "rank", F.inline(F.filter(F.array(
                F.struct("node", "above"),
                F.struct(F.col("up").alias("node"), (F.col("above") + (1 << k)).alias("above"))),
                lambda x: x["node"].isNotNull()))), "reply-paths")
    return paths


def format_replies(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation for each of the best paths of each reply tree.

    ``messages`` has ``conv_id``, ``node``, ``parent``, ``role``, ``text`` and ``score``.
    Returns ``conv_id``, ``rank`` and ``segments``: pieces of (text, loss) that make up
    the conversation; ``loss`` is true on what the assistant says. Null roles and texts
    count as empty. Of messages with the same node, the smallest stays.
    """
    rows = written(messages.groupBy("conv_id", "node").agg(
        F.min(F.struct("parent", "role", "text", "score")).alias("m")).select(
        "conv_id", "node", "m.*"), "messages")
    turns = rank_paths(rows, branches).join(rows, ["conv_id", "node"]).groupBy("conv_id", "leaf", "rank").agg(
        F.array_sort(F.collect_list(F.struct(
            (-F.col("above")).alias("at"), F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def segments(turn: Column) -> Column:
        role = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit("&nl;"))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(F.concat(F.lit(TURN_START), role, F.lit("\n")), F.lit(False)),
                       piece(escaped(turn["text"]), turn["role"] == "assistant"),
                       piece(F.lit(TURN_END), F.lit(False)))

    return turns.select("conv_id", "rank", F.flatten(F.transform("turns", segments)).alias("segments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and loss text of formatted conversations, taken from their text alone.

    Adds ``formatted`` (the whole text), ``turns`` (role, text) and ``loss_texts``.
    """
    def turn(text: Column) -> Column:
        role = F.substring_index(text, "\n", 1)
        return F.struct(unescaped(F.substring(role, F.lit(len(TURN_START) + 1), F.length(role))).alias("role"),
                        unescaped(F.substring(text, F.length(role) + 2, F.length(text))).alias("text"))

    pieces = F.split("formatted", TURN_END.replace("|", r"\|"))
    return formatted.withColumn(
        "formatted", F.array_join(F.transform("segments", lambda x: x["text"]), "")).withColumn(
        "turns", F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)).withColumn(
        "loss_texts", F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: unescaped(x["text"])))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations (``conv_id``, ``turn``, ``role``, ``text``) and digest the output.

    Each turn answers the one before it. Turns with equal numbers follow each other
    by role and text. The digests let a reader check that nothing was lost or added.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.select(
        "conv_id", F.row_number().over(order).alias("node"), "role", "text").select(
        "conv_id", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))
    said = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return read_back(format_replies(messages)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
