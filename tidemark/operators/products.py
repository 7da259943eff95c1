"""Product analyses: long tail, low converters, top sellers, item data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import exact_ge, exact_lt, ratio, totals


def key_totals(day_table: DataFrame, key: str) -> DataFrame:
    """Views and buys per item or category, summed over days."""
    return day_table.groupBy(key).agg(
        F.sum("pv_cnt").alias("pv_cnt"), F.sum("buy_cnt").alias("buy_cnt")
    )


def item_long_tail(item_day: DataFrame) -> DataFrame:
    """Items per buy count, with cumulative shares of items and buys from the top down."""
    per_item = key_totals(item_day, "item_id")
    t = totals(per_item, items=F.count("*"), buys=F.sum("buy_cnt"))
    all_items, all_buys = t["items"], t["buys"]
    histogram = per_item.groupBy("buy_cnt").agg(F.count("*").alias("item_cnt"))
    # One row per distinct buy count, a small table: ordering it whole is by design.
    from_top = Window.orderBy(F.desc("buy_cnt")).rowsBetween(Window.unboundedPreceding, 0)
    return histogram.select(
        "buy_cnt",
        "item_cnt",
        ratio(F.sum("item_cnt").over(from_top), all_items).alias("cum_item_share"),
        ratio(F.sum(F.col("item_cnt") * F.col("buy_cnt")).over(from_top), all_buys).alias(
            "cum_buy_share"
        ),
    )


def high_traffic_low_conversion(day_table: DataFrame, key: str, rate_name: str) -> DataFrame:
    """Keys with at least the mean views whose buys per view fall below the site's.

    Both tests are exact: cross-multiplied in 38-digit decimals.
    """
    per_key = key_totals(day_table, key)
    t = totals(per_key, keys=F.count("*"), pv=F.sum("pv_cnt"), buy=F.sum("buy_cnt"))
    keys, all_pv, all_buy = t["keys"], t["pv"], t["buy"]
    busy = exact_ge("pv_cnt", F.lit(1), all_pv, keys)
    weak = exact_lt("buy_cnt", "pv_cnt", all_buy, all_pv)
    return per_key.where((all_pv > 0) & (F.col("pv_cnt") > 0) & busy & weak).select(
        key, "pv_cnt", "buy_cnt", ratio("buy_cnt", "pv_cnt").alias(rate_name)
    )


def top_items_per_category(events: DataFrame, k: int = 3) -> DataFrame:
    """Best-selling items of each category by buys, ties at the cut kept.

    The rank filter lets Spark cut each category to its top rows before the
    shuffle, so a category with many items never sorts them all in one task.
    """
    per_pair = events.groupBy("category_id", "item_id").agg(
        F.sum(F.col("is_buy").cast("long")).alias("buy_cnt"),
        F.sum(F.col("is_pv").cast("long")).alias("pv_cnt"),
    )
    by_buys = Window.partitionBy("category_id").orderBy(F.desc("buy_cnt"))
    return (
        per_pair.where(F.col("buy_cnt") > 0)
        .withColumn("buy_rank", F.rank().over(by_buys))
        .where(F.col("buy_rank") <= k)
        .select("category_id", "item_id", "buy_cnt", "pv_cnt", "buy_rank")
    )


def item_behavior_totals(events: DataFrame) -> DataFrame:
    """Per item: each behaviour's count, distinct users and buyers, buys per view.

    Events are summed per item and user first, so distinct users are a row count.
    """
    counts = ("pv", "cart", "fav", "buy")
    per_user = events.groupBy("item_id", "user_id").agg(
        *[F.sum(F.col(f"is_{c}").cast("long")).alias(f"{c}_cnt") for c in counts]
    )
    return per_user.groupBy("item_id").agg(
        *[F.sum(f"{c}_cnt").alias(f"{c}_cnt") for c in counts],
        F.count("*").alias("user_cnt"),
        F.count_if(F.col("buy_cnt") > 0).alias("buyer_cnt"),
    ).withColumn("view_to_buy", ratio("buy_cnt", "pv_cnt"))


def item_category_conflicts(events: DataFrame) -> DataFrame:
    """Items logged under two or more categories, with events per category."""
    per_pair = events.groupBy("item_id", "category_id").agg(F.count("*").alias("event_cnt"))
    per_item = Window.partitionBy("item_id")
    return (
        per_pair.withColumn("category_cnt", F.count("*").over(per_item))
        .where(F.col("category_cnt") >= 2)
        .select("item_id", "category_id", "event_cnt", "category_cnt")
    )


def repeat_purchase_items(events: DataFrame) -> DataFrame:
    """User-item pairs bought at least twice, with first and last buy time."""
    return (
        events.where(F.col("is_buy") == 1)
        .groupBy("user_id", "item_id")
        .agg(
            F.count("*").alias("buy_cnt"),
            F.min("event_time").alias("first_buy_time"),
            F.max("event_time").alias("last_buy_time"),
        )
        .where(F.col("buy_cnt") >= 2)
    )


def item_repurchase_cycle(events: DataFrame) -> DataFrame:
    """Per category: repeat buys of an item by the same user, and days between them.

    Each buy after a user's earlier buy of the same item gives one interval,
    credited to the category on the later buy. The per-pair ordering sees
    one pair's buys only; the median is Spark's exact percentile.
    """
    buys = events.where(F.col("is_buy") == 1).select("user_id", "item_id", "category_id", "event_time")
    by_time = Window.partitionBy("user_id", "item_id").orderBy("event_time", "category_id")
    gaps = buys.select(
        "category_id",
        F.timestamp_diff("SECOND", F.lag("event_time").over(by_time), F.col("event_time")).alias(
            "seconds"
        ),
    ).where(F.col("seconds").isNotNull())
    # Whole seconds first, days last: the median and mean stay exact until one division.
    return gaps.groupBy("category_id").agg(
        F.count("*").alias("repeat_cnt"),
        (F.percentile("seconds", 0.5) / F.lit(86400.0)).alias("median_days"),
        (F.avg("seconds") / F.lit(86400.0)).alias("mean_days"),
    )
