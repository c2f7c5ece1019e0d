"""Reply trees of messages that name the message they answer."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import written


def reply_trees(messages: DataFrame) -> DataFrame:
    """Each message with its tree and its place there; those that no start leads to are left out.

    ``messages`` holds message_id (unique), parent_id, role, text and score.
    Added are ``tree_id`` (the start), ``depth``, ``n_answers``,
    ``answer_rank`` (by score, unscored ones last, then by message_id) and
    ``best_branch`` (this message and all above it have rank 1). Every step
    doubles how far up each message sees, so long chains take few joins.
    """
    score = F.when(~F.isnan("score"), F.col("score"))
    place = F.row_number().over(Window.partitionBy("parent_id").orderBy(score.desc_nulls_last(), "message_id"))
    answers = messages.where("parent_id IS NOT NULL").select("message_id", F.col("parent_id").alias("up"), place.alias("answer_rank"))
    starts = messages.where("parent_id IS NULL").select("message_id", F.lit(None).cast("long").alias("up"), F.lit(1).alias("answer_rank"))
    start = F.col("up").isNull()
    seen = written(starts.unionByName(answers).select(
        "message_id", "up", "answer_rank", F.when(start, F.col("message_id")).alias("tree_id"), F.when(start, 0).otherwise(1).alias("depth"),
        (F.col("answer_rank") == 1).alias("best_branch")), "reply-trees")
    # What is still open after that many steps runs in a circle.
    for _ in range(ceil(log2(seen.count() + 1)) + 1):
        still_open = seen.where("up IS NOT NULL")
        if still_open.isEmpty():
            break
        above = seen.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("tree_id").alias("tree"),
                            F.col("depth").alias("further"), F.col("best_branch").alias("best"))
        moved = still_open.join(above, "up").select(
            "message_id", F.col("next").alias("up"), "answer_rank", F.col("tree").alias("tree_id"), (F.col("depth") + F.col("further")).alias("depth"),
            (F.col("best_branch") & F.col("best")).alias("best_branch"))
        seen = written(seen.where("up IS NULL").unionByName(moved), "reply-trees")
    n_answers = written(messages.where("parent_id IS NOT NULL").groupBy(F.col("parent_id").alias("message_id")).agg(F.count("*").alias("n_answers")), "reply-trees")
    placed = seen.where("up IS NULL").drop("up").join(n_answers, "message_id", "left")
    return messages.join(placed, "message_id").select(
        "message_id", "parent_id", "tree_id", "depth", "role", "text", "score", F.coalesce("n_answers", F.lit(0)).cast("long").alias("n_answers"),
        "answer_rank", "best_branch")
