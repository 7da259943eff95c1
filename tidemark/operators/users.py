"""User analyses: buyer buckets, new-user conversion, RFM cuts, profiles, sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ratio, seconds_between, totals
from tidemark.operators import reports


def repeat_buyers(lifecycle: DataFrame) -> DataFrame:
    """Users, buys and share of all buys for users with 0, 1 and 2+ buys."""
    buys = F.col("total_buy_cnt")
    bucket = F.when(buys == 0, "0").when(buys == 1, "1").otherwise("2+")
    total = totals(lifecycle, buys=F.sum("total_buy_cnt"))["buys"]
    return (
        lifecycle.groupBy(bucket.alias("buyer_bucket"))
        .agg(F.count("*").alias("user_cnt"), F.sum("total_buy_cnt").alias("buy_cnt"))
        .withColumn("buy_share", ratio("buy_cnt", total))
    )


def new_user_conversion(lifecycle: DataFrame) -> DataFrame:
    """Per first-active day: new users, running total, and share who buy in the window."""
    per_day = lifecycle.groupBy("first_active_date").agg(
        F.count("*").alias("new_users"),
        F.count_if(F.col("total_buy_cnt") > 0).cast("long").alias("buyers"),
    )
    # One row per day of the window: a single-partition running sum is by design.
    running = Window.orderBy("first_active_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "first_active_date",
        "new_users",
        F.sum("new_users").over(running).alias("cumulative_users"),
        "buyers",
        ratio("buyers", "new_users").alias("buyer_rate"),
    )


def segment_contribution(rfm_model: DataFrame) -> DataFrame:
    """Each RFM segment's share of users and of buys (buys stand in for revenue)."""
    t = totals(rfm_model, users=F.sum("user_cnt"), buys=F.sum("buy_cnt"))
    users, buys = t["users"], t["buys"]
    return rfm_model.select(
        "segment",
        "user_cnt",
        "buy_cnt",
        ratio("user_cnt", users).alias("user_share"),
        ratio("buy_cnt", buys).alias("buy_share"),
    )


def segment_mean_thresholds(lifecycle: DataFrame) -> DataFrame:
    """The mean actions and buys that split the F and M flags, and users at or above each."""
    flagged = reports.with_rfm_flags(lifecycle, dt.date(1970, 1, 1))
    users = F.count("*")
    return flagged.agg(
        users.alias("user_cnt"),
        (F.sum("total_behavior_cnt").cast("double") / users).alias("mean_actions"),
        (F.sum("total_buy_cnt").cast("double") / users).alias("mean_buys"),
        F.count_if("f_high").cast("long").alias("f_high_cnt"),
        F.count_if("m_high").cast("long").alias("m_high_cnt"),
    )


def user_totals(user_day: DataFrame) -> DataFrame:
    """Lifecycle columns plus per-behaviour totals, in one aggregate per user."""
    return user_day.groupBy("user_id").agg(
        F.min("event_date").alias("first_active_date"),
        F.max("event_date").alias("last_active_date"),
        F.sum("behavior_cnt").alias("total_behavior_cnt"),
        F.sum("buy_cnt").alias("total_buy_cnt"),
        F.sum("pv_cnt").alias("pv_cnt"),
        F.sum("cart_cnt").alias("cart_cnt"),
        F.sum("fav_cnt").alias("fav_cnt"),
        F.count("*").alias("active_days"),
    )


def rfm_by_user_type(
    lifecycle: DataFrame, as_of: dt.date, recent_days: int, cutoff: dt.date
) -> DataFrame:
    """Users, buys and buys per user per RFM segment and user type.

    Segment and tenure both derive from the lifecycle row, so they are
    computed side by side on it instead of joining two per-user tables.
    """
    flagged = reports.with_rfm_flags(lifecycle, as_of, recent_days)
    cells = flagged.select(
        "total_buy_cnt",
        reports.segment_of_flags().alias("segment"),
        reports.tenure_of(cutoff).alias("user_type"),
    )
    return reports.users_and_buys(cells, "segment", "user_type")


def segment_behavior_mix(user_day: DataFrame, as_of: dt.date, recent_days: int) -> DataFrame:
    """Per RFM segment: users, their views, carts, favourites, buys, views per user."""
    flagged = reports.with_rfm_flags(user_totals(user_day), as_of, recent_days)
    return (
        flagged.groupBy(reports.segment_of_flags().alias("segment"))
        .agg(
            F.count("*").alias("user_cnt"),
            F.sum("pv_cnt").alias("pv_cnt"),
            F.sum("cart_cnt").alias("cart_cnt"),
            F.sum("fav_cnt").alias("fav_cnt"),
            F.sum("total_buy_cnt").alias("buy_cnt"),
        )
        .withColumn("pv_per_user", ratio("pv_cnt", "user_cnt"))
    )


def busy_users(rows: DataFrame, threshold: int = 1000) -> DataFrame:
    """Distinct ``user_id`` with at least ``threshold`` views on some day, copies of events included.

    Every suspected crawler is among them, so only their events need to be freed of copies.
    """
    views = rows.where("is_pv = 1").groupBy("user_id", "event_date").agg(F.count("*").alias("views"))
    return views.where(F.col("views") >= threshold).select("user_id").distinct()


def suspect_crawler_users(user_day: DataFrame, threshold: int = 1000) -> DataFrame:
    """Accounts with at least ``threshold`` views on some day, for review.

    Flags only: no other query removes these users.
    """
    return (
        user_day.groupBy("user_id")
        .agg(
            F.max("pv_cnt").alias("max_daily_pv"),
            F.sum("behavior_cnt").alias("total_events"),
            F.sum("buy_cnt").alias("buy_cnt"),
            F.count("*").alias("active_days"),
        )
        .where(F.col("max_daily_pv") >= threshold)
    )


def user_category_preference(events: DataFrame) -> DataFrame:
    """Per user, the categories with the most of that user's events (ties kept).

    Events are counted per user and category first; the per-user window then
    sees one row per category the user touched, never the raw events.
    """
    per_cat = events.groupBy("user_id", "category_id").agg(F.count("*").alias("event_cnt"))
    per_user = Window.partitionBy("user_id")
    return (
        per_cat.withColumn("_top", F.max("event_cnt").over(per_user))
        .withColumn("_all", F.sum("event_cnt").over(per_user))
        .where(F.col("event_cnt") == F.col("_top"))
        .select("user_id", "category_id", "event_cnt", ratio("event_cnt", "_all").alias("share"))
    )


def user_activity_profile(events: DataFrame) -> DataFrame:
    """Per user: active days, behaviour counts, distinct items, categories, bought items.

    Distinct values are counted as groups of their own, since several distinct
    counts in one aggregate would copy every row for each of them.
    """
    counts = [f"{c}_cnt" for c in ("pv", "cart", "fav", "buy")]
    per_item = events.groupBy("user_id", "item_id").agg(
        *[F.sum(F.col(f"is_{c[:-4]}").cast("long")).alias(c) for c in counts]
    )
    items = per_item.groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.count("item_id").alias("item_cnt"),
        F.count(F.when(F.col("buy_cnt") > 0, F.col("item_id"))).alias("bought_item_cnt"),
    )
    others = events.select("user_id", "category_id", "event_date").distinct().groupBy("user_id").agg(
        F.count_distinct("event_date").alias("active_days"), F.count_distinct("category_id").alias("category_cnt")
    )
    return items.join(others, "user_id").select(
        "user_id", "active_days", *counts, "item_cnt", "category_cnt", "bought_item_cnt"
    )


def user_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each user's events into sessions broken by gaps over ``gap_seconds``.

    Events are first collapsed per user and second (same-second events share
    a session), which bounds any user, however hot, to one row per second of
    the window before the per-user ordering step.
    """
    per_second = events.groupBy("user_id", "event_time").agg(
        F.count("*").alias("_n"),
        F.sum(F.col("is_pv").cast("long")).alias("_pv"),
        F.sum((F.col("is_cart") + F.col("is_fav")).cast("long")).alias("_intent"),
        F.sum(F.col("is_buy").cast("long")).alias("_buy"),
    )
    by_time = Window.partitionBy("user_id").orderBy("event_time")
    gap = seconds_between(F.lag("event_time").over(by_time), F.col("event_time"))
    starts = per_second.withColumn(
        "_new", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0)
    ).withColumn(
        "_session", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    return starts.groupBy("user_id", "_session").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.sum("_n").alias("event_cnt"),
        F.sum("_pv").alias("pv_cnt"),
        F.sum("_buy").alias("buy_cnt"),
        F.sum("_intent").alias("intent_cnt"),
    ).drop("_session")


def session_summary_daily(sessions: DataFrame) -> DataFrame:
    """Per session start date: sessions, mean events and seconds, one-event and buying sessions."""
    seconds = seconds_between("session_start", "session_end")
    return (
        sessions.groupBy(F.to_date("session_start").alias("session_date"))
        .agg(
            F.count("*").alias("session_cnt"),
            F.sum("event_cnt").alias("_events"),
            F.sum(seconds).alias("_seconds"),
            F.count_if(F.col("event_cnt") == 1).cast("long").alias("single_event_sessions"),
            F.count_if(F.col("buy_cnt") > 0).cast("long").alias("buying_sessions"),
        )
        .select(
            "session_date",
            "session_cnt",
            ratio("_events", "session_cnt").alias("avg_events"),
            ratio("_seconds", "session_cnt").alias("avg_seconds"),
            "single_event_sessions",
            "buying_sessions",
        )
    )


def session_funnel(sessions: DataFrame) -> DataFrame:
    """Per session start date: sessions that view, that cart or favourite, and that buy.

    A session counts in every stage it reaches; rates are over viewing sessions.
    """
    return (
        sessions.groupBy(F.to_date("session_start").alias("session_date"))
        .agg(
            F.count("*").alias("session_cnt"),
            F.count_if(F.col("pv_cnt") > 0).cast("long").alias("viewing_sessions"),
            F.count_if(F.col("intent_cnt") > 0).cast("long").alias("intent_sessions"),
            F.count_if(F.col("buy_cnt") > 0).cast("long").alias("buying_sessions"),
        )
        .withColumn("intent_rate", ratio("intent_sessions", "viewing_sessions"))
        .withColumn("buy_rate", ratio("buying_sessions", "viewing_sessions"))
    )
