"""Which items the same shoppers want, and what to recommend to each shopper."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pairs of items that one task counts at once, about.
PAIRED_AT_ONCE = 1 << 21


def interests(events: DataFrame, excluded: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) that were carted, favourited or bought; users in ``excluded`` are left out.

    ``events`` may hold copies.
    """
    wanted = events.where("is_cart + is_fav + is_buy > 0").select("user_id", "item_id").distinct()
    return wanted.join(excluded.select("user_id").distinct(), "user_id", "left_anti")


def related_items(wanted: DataFrame, k: int = 20) -> DataFrame:
    """For each item, the ``k`` items most often wanted by the same users.

    ``wanted`` holds distinct (user_id, item_id) and is read several times.
    Similarity is the share of users wanting both among those wanting either.
    Items are dealt out to tasks, and each user's whole list travels once to
    every task that has some of its items. All pairs of an item are then made,
    counted and ranked where they are: none of them is shuffled, and a user
    with very many interests spreads over all tasks.
    """
    pairs = wanted.groupBy("user_id").agg(F.count("*").cast("double").alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0]
    tasks = max(wanted.sparkSession.sparkContext.defaultParallelism, math.ceil((pairs or 0) / PAIRED_AT_ONCE))
    fans = wanted.groupBy("item_id").agg(F.count("*").alias("fans"))
    known = wanted.join(fans, "item_id")
    # Sorted by the number of fans, lists compress well.
    lists = known.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("fans", "item_id"))).alias("all"))
    dealt = (
        known.groupBy("user_id", F.pmod(F.xxhash64("item_id"), F.lit(tasks)).cast("int").alias("task"))
        .agg(F.collect_list(F.struct("item_id", "fans")).alias("own"))
        .join(lists, "user_id")
        .select("task", "own", F.col("all.item_id").alias("all_items"), F.col("all.fans").alias("all_fans"))
        .repartitionById(tasks, "task")
    )
    counted = (
        dealt.select("task", F.inline("own"), "all_items", "all_fans")
        .select("task", "item_id", "fans", F.posexplode("all_items").alias("place", "related_id"), "all_fans")
        .where("item_id != related_id")
        .groupBy("task", "item_id", "related_id", "fans", F.get("all_fans", F.col("place")).alias("related_fans"))
        .agg(F.count("*").alias("common_users"))
    )
    similarity = F.col("common_users") / (F.col("fans") + F.col("related_fans") - F.col("common_users"))
    # The task is part of the key so that pairs stay where they were counted.
    best = Window.partitionBy("task", "item_id").orderBy(F.desc("similarity"), "related_id")
    return (
        counted.select("task", "item_id", "related_id", "common_users", similarity.alias("similarity"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("item_id", "related_id", "common_users", "similarity", "rank")
    )


def recommendations(wanted: DataFrame, related: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest summed similarity to each user's interests, their own left out."""
    offered = wanted.join(related.select("item_id", "related_id", "similarity"), "item_id").select(
        "user_id", F.col("related_id").alias("item_id"), "similarity"
    )
    # A user's own items join in without a similarity, which marks them in the same shuffle.
    scored = (
        offered.unionByName(wanted.select("user_id", "item_id", F.lit(None).cast("double").alias("similarity")))
        .groupBy("user_id", "item_id")
        .agg(F.round(F.sum("similarity"), 8).alias("score"), F.count_if(F.col("similarity").isNull()).alias("own"))
        .where("own = 0")
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("user_id", "item_id", "score", "rank")
    )
