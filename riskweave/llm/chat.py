"""Reply trees to training conversations.

Messages name the message that they answer. Self-joins that double their
reach each time find how far each message is from the root and the sum of
scores on the way, so a thread of n messages takes about log n joins. The
best branches are then walked from their last message upwards in the same
steps, and each becomes one formatted text.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import written

#: A turn is START, the role, MIDDLE, the text, END. A backslash inside role or text makes the next character plain.
START, MIDDLE, END = "### ", ": ", "</turn>"


def escape(text: Column) -> Column:
    """``text`` without any start or end of a turn; ``unescape`` undoes it."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>")), F.lit("#"), F.lit("\\#"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """The messages on each tree's ``best`` branches: ``tree``, ``branch`` (1 is best), ``node`` and ``above``.

    ``messages`` has tree, node, parent (strings) and score. A branch leads
    from a root to a message without replies, and ranks by its mean score,
    then by its last node. ``above`` counts the messages between a node and
    the end of its branch. A parent that is not in the tree makes a root;
    messages that answer each other in a circle belong to no branch.
    """
    known = messages.select("tree", F.col("node").alias("parent"))
    state = written(
        messages.join(known.withColumn("found", F.lit(True)), ["tree", "parent"], "left")
        .select("tree", "node", F.when(F.col("found"), F.col("parent")).alias("up"),
                F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("length")), "reply-trees")
    largest = state.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
    jumps = []
    for _ in range(ceil(log2(largest)) + 1):
        open_nodes = state.filter("up is not null")
        if open_nodes.isEmpty():
            break
        jumps.append(open_nodes.select("tree", "node", "up"))
        above = state.select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                             F.col("total").alias("more"), F.col("length").alias("further"))
        state = written(
            state.join(above, ["tree", "up"], "left").select(
                "tree", "node", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                (F.col("length") + F.coalesce("further", F.lit(0))).alias("length")), "reply-trees")
    answered = messages.select("tree", F.col("parent").alias("node"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy((F.col("total") / F.col("length")).desc(), "node"))
    path = (
        state.filter("up is null").join(answered, ["tree", "node"], "left_anti").withColumn("branch", rank)
        .filter(F.col("branch") <= best).select("tree", "branch", "node", F.lit(0).cast("long").alias("above"))
    )
    for step, jump in enumerate(jumps):
        path = written(path, "reply-trees")
        path = path.unionByName(
            path.join(jump, ["tree", "node"]).select("tree", "branch", F.col("up").alias("node"), (F.col("above") + 2**step).alias("above")))
    return path


def format_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """One text per chosen branch: ``tree_id``, ``branch``, ``formatted`` and ``loss_spans``.

    ``messages`` has tree_id, node_id, parent_id, score, role and text; a
    null role or text is an empty one. Of rows that repeat a node of a tree,
    the first by parent, role and text counts. ``loss_spans`` mark what a
    model learns to write, the texts of the assistant: number of the turn
    from 1, and start (from 1) and length in characters within that turn.
    """
    key = lambda name: F.when(F.col(name).isNotNull(), F.concat(F.lit("="), F.col(name).cast("string")))
    rows = written(
        messages.groupBy(F.coalesce(key("tree_id"), F.lit("")).alias("tree"), F.coalesce(key("node_id"), F.lit("")).alias("node"), "tree_id")
        .agg(F.min(F.struct(key("parent_id").alias("parent"), F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"), F.col("score").cast("double").alias("score"))).alias("m"))
        .select("tree", "node", "tree_id", "m.*"), "reply-trees")
    chosen = branches(rows.select("tree", "node", "parent", "score"), best)
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(MIDDLE))
    turn = F.struct((-F.col("above")).alias("place"), F.concat("head", "body").alias("turn"),
                    F.when(F.col("role") == "assistant", F.struct(F.length("head") + 1, F.length("body"))).alias("span"))
    turns = (
        rows.join(chosen, ["tree", "node"]).withColumn("head", head).withColumn("body", escape(F.col("text")))
        .groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    )
    span = lambda t, i: F.struct((i + 1).alias("turn"), t["span"]["col1"].alias("start"), t["span"]["col2"].alias("length"))
    return turns.select(
        "tree_id", "branch",
        F.concat(F.array_join(F.col("turns.turn"), END), F.lit(END)).alias("formatted"),
        F.filter(F.transform("turns", span), lambda s: s["start"].isNotNull()).alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (role and text) and ``learned`` (texts under the loss spans), read from the text."""
    pieces = F.slice(F.split("formatted", END), 1, F.size(F.split("formatted", END)) - 1)
    part = lambda turn, group: unescape(F.regexp_extract(turn, r"(?s)^### ((?:[^\\:]++|\\.)*+): (.*)$", group))
    return formatted.withColumn("pieces", pieces).select(
        *formatted.columns,
        F.transform("pieces", lambda t: F.struct(part(t, 1).alias("role"), part(t, 2).alias("text"))).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substring(F.get("pieces", s["turn"] - 1), s["start"], s["length"]))).alias("learned"))


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Conversations by turn (conv_id, turn, role, text) as reply trees in which each row answers the one before."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("node_id"), (place - 1).alias("parent_id"), F.lit(1.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation its turns and what is learned from it, as read back from its formatted text."""
    read = read_conversations(format_conversations(linear_messages(conversations)))
    learned = F.array_join("learned", "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
