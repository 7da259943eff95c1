"""The seven summary tables of the warehouse.

Each is one grouped aggregate. Hot keys (a crawler account, promoted items)
are safe: every aggregate here is algebraic, so Spark combines rows map-side
and a hot key reaches its reducer as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import ratio


def _count_of(flag: str) -> F.Column:
    return F.sum(F.col(flag).cast("long"))


def dws_user_day(events: DataFrame) -> DataFrame:
    """Per user and day: flag counts and ``behavior_cnt`` of all clean events."""
    return events.groupBy("user_id", "event_date").agg(
        _count_of("is_pv").alias("pv_cnt"),
        _count_of("is_cart").alias("cart_cnt"),
        _count_of("is_fav").alias("fav_cnt"),
        _count_of("is_buy").alias("buy_cnt"),
        F.count("*").alias("behavior_cnt"),
    )


def dws_global_day(user_day: DataFrame) -> DataFrame:
    """Per day: site totals, exact daily active users, views per user, buys per view.

    Read from the user-day table, where each row is one active user, so DAU is
    a row count and no distinct aggregate over events is needed.
    """
    return (
        user_day.groupBy("event_date")
        .agg(
            F.sum("pv_cnt").alias("pv_total"),
            F.count("*").alias("dau_total"),
            F.sum("cart_cnt").alias("cart_total"),
            F.sum("fav_cnt").alias("fav_total"),
            F.sum("buy_cnt").alias("buy_total"),
        )
        .withColumn("pv_per_uv", ratio("pv_total", "dau_total"))
        .withColumn("conversion_rate", ratio("buy_total", "pv_total"))
    )


def _key_day(events: DataFrame, key: str, rate_name: str) -> DataFrame:
    return (
        events.groupBy(key, "event_date")
        .agg(_count_of("is_pv").alias("pv_cnt"), _count_of("is_buy").alias("buy_cnt"))
        .withColumn(rate_name, ratio("buy_cnt", "pv_cnt"))
    )


def dws_item_day(events: DataFrame) -> DataFrame:
    """Per item and day with any event: views, buys, buys per view."""
    return _key_day(events, "item_id", "item_conversion_rate")


def dws_category_day(events: DataFrame) -> DataFrame:
    """Per category (as logged on the event) and day: views, buys, buys per view."""
    return _key_day(events, "category_id", "category_conversion_rate")


def dws_hour_day(events: DataFrame) -> DataFrame:
    """Per local day and hour: views, favourites plus carts, buys."""
    return events.groupBy("event_date", "event_hour").agg(
        _count_of("is_pv").alias("pv_cnt"),
        F.sum((F.col("is_fav") + F.col("is_cart")).cast("long")).alias("fav_cart_cnt"),
        _count_of("is_buy").alias("buy_cnt"),
    )


def dws_user_lifecycle(user_day: DataFrame) -> DataFrame:
    """Per user: first and last active day, total actions, total buys."""
    return user_day.groupBy("user_id").agg(
        F.min("event_date").alias("first_active_date"),
        F.max("event_date").alias("last_active_date"),
        F.sum("behavior_cnt").alias("total_behavior_cnt"),
        F.sum("buy_cnt").alias("total_buy_cnt"),
    )


def dws_user_retention_base(user_day: DataFrame) -> DataFrame:
    """Distinct (user, active day) pairs.

    The user-day table is already unique on that pair, so this is a
    projection: no distinct, no shuffle.
    """
    return user_day.select("user_id", F.col("event_date").alias("login_date"))
