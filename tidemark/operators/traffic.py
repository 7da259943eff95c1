"""Traffic analyses: peak hours, day types, daily KPIs, retention curves, cohorts.

All read the summaries (tiny per-day or per-hour tables) or the per-user
tables, whose groups are bounded by the number of days in the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ratio, totals
from tidemark.operators.reports import retention_by_lag

PROMO_PHASES = ("warm_up", "peak")


def hourly_profile(hour_day: DataFrame) -> DataFrame:
    """Per hour of day over all days: totals, shares of views and buys, rank by views."""
    per_hour = hour_day.groupBy("event_hour").agg(
        F.sum("pv_cnt").alias("pv_cnt"),
        F.sum("fav_cart_cnt").alias("fav_cart_cnt"),
        F.sum("buy_cnt").alias("buy_cnt"),
    )
    t = totals(per_hour, pv=F.sum("pv_cnt"), buy=F.sum("buy_cnt"))
    all_pv, all_buy = t["pv"], t["buy"]
    # At most 24 rows: a single-partition window here is by design.
    by_views = Window.orderBy(F.desc("pv_cnt"))
    return per_hour.select(
        "event_hour",
        "pv_cnt",
        "fav_cart_cnt",
        "buy_cnt",
        ratio("pv_cnt", all_pv).alias("pv_share"),
        ratio("buy_cnt", all_buy).alias("buy_share"),
        F.rank().over(by_views).alias("pv_rank"),
    )


def day_type_activity(global_day: DataFrame, promo_days: DataFrame) -> DataFrame:
    """Mean daily DAU, views and buys on promotion, weekend and other days.

    The calendar holds one row per day and is broadcast (days, not events).
    """
    promo = (
        promo_days.where(F.col("phase").isin(*PROMO_PHASES))
        .select(F.col("promo_date").alias("event_date"), F.lit(True).alias("_promo"))
        .distinct()
    )
    weekend = F.dayofweek("event_date").isin(1, 7)
    typed = global_day.join(F.broadcast(promo), "event_date", "left").withColumn(
        "day_type",
        F.when(F.col("_promo"), "promo").when(weekend, "weekend").otherwise("weekday"),
    )
    return typed.groupBy("day_type").agg(
        F.count("*").alias("day_cnt"),
        ratio(F.sum("dau_total"), F.count("*")).alias("avg_dau"),
        ratio(F.sum("pv_total"), F.count("*")).alias("avg_pv"),
        ratio(F.sum("buy_total"), F.count("*")).alias("avg_buy"),
    )


def hour_of_day_conversion(events: DataFrame) -> DataFrame:
    """Per hour of day: views, buys, distinct buyers, buys per view."""
    return events.groupBy("event_hour").agg(
        F.sum(F.col("is_pv").cast("long")).alias("pv_cnt"),
        F.sum(F.col("is_buy").cast("long")).alias("buy_cnt"),
        F.count_distinct(F.when(F.col("is_buy") == 1, F.col("user_id"))).alias("buyers"),
    ).withColumn("conversion_rate", ratio("buy_cnt", "pv_cnt"))


def first_active(base: DataFrame) -> DataFrame:
    """The retention base with each user's first active day added.

    Partitioned by user over at most one row per day of the window.
    """
    return base.withColumn(
        "first_active_date", F.min("login_date").over(Window.partitionBy("user_id"))
    )


def daily_new_vs_returning(base: DataFrame) -> DataFrame:
    """Per day: active users first seen that day, and those seen before."""
    is_new = F.col("first_active_date") == F.col("login_date")
    return (
        first_active(base)
        .groupBy(F.col("login_date").alias("event_date"))
        .agg(
            F.count_if(is_new).cast("long").alias("new_users"),
            F.count_if(~is_new).cast("long").alias("returning_users"),
        )
    )


def daily_kpi_summary(
    user_day: DataFrame, lifecycle: DataFrame, base: DataFrame, end_date: dt.date
) -> DataFrame:
    """One row per day: DAU, views, buys, buyers, new users, next-day retention.

    Four per-day aggregates joined on the date: each side has one row per day.
    """
    traffic = user_day.groupBy("event_date").agg(
        F.count("*").alias("dau"),
        F.sum("pv_cnt").alias("pv_total"),
        F.sum("buy_cnt").alias("buy_total"),
        F.count_if(F.col("buy_cnt") > 0).cast("long").alias("buyers"),
    )
    new_users = lifecycle.groupBy(F.col("first_active_date").alias("event_date")).agg(
        F.count("*").alias("new_users")
    )
    retention = retention_by_lag(base, end_date, (1,)).select(
        F.col("base_date").alias("event_date"), "retention_rate_d1"
    )
    return (
        traffic.join(new_users, "event_date", "left")
        .join(retention, "event_date", "left")
        .select(
            "event_date",
            "dau",
            "pv_total",
            "buy_total",
            "buyers",
            ratio("buyers", "dau").alias("buyer_rate"),
            F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
            "retention_rate_d1",
        )
    )


def retention_curve(base: DataFrame, end_date: dt.date, max_lag: int = 8) -> DataFrame:
    """Retention of each day's active users at every lag from 1 to ``max_lag``."""
    lags = tuple(range(1, max_lag + 1))
    wide = retention_by_lag(base, end_date, lags)
    pairs = ", ".join(f"{n}, retained_d{n}, retention_rate_d{n}" for n in lags)
    return wide.select(
        "base_date",
        "active_users",
        F.expr(f"stack({len(lags)}, {pairs}) as (lag, retained, retention_rate)"),
    ).select(
        "base_date",
        F.col("lag").cast("int"),
        "active_users",
        F.col("retained").cast("long"),
        "retention_rate",
    )


def new_user_cohort_retention(
    base: DataFrame, end_date: dt.date, max_lag: int = 8
) -> DataFrame:
    """Users grouped by first active day; share active again exactly ``lag`` days later."""
    offsets = (
        first_active(base)
        .withColumn("_offset", F.datediff("login_date", "first_active_date"))
        .groupBy(F.col("first_active_date").alias("cohort_date"))
        .agg(
            F.count_if(F.col("_offset") == 0).cast("long").alias("cohort_size"),
            *[
                F.count_if(F.col("_offset") == n).cast("long").alias(f"_r{n}")
                for n in range(1, max_lag + 1)
            ],
        )
    )
    pairs = ", ".join(f"{n}, _r{n}" for n in range(1, max_lag + 1))
    long_form = offsets.select(
        "cohort_date",
        "cohort_size",
        F.expr(f"stack({max_lag}, {pairs}) as (lag, _retained)"),
    )
    observable = F.date_add("cohort_date", F.col("lag")) <= F.lit(end_date)
    return long_form.select(
        "cohort_date",
        F.col("lag").cast("int"),
        "cohort_size",
        F.when(observable, F.col("_retained")).alias("retained"),
        F.when(observable, ratio("_retained", "cohort_size")).alias("retention_rate"),
    )


def user_level_funnel(user_day: DataFrame) -> DataFrame:
    """Per day: distinct viewers, cart-or-favourite users and buyers, with step rates."""
    return (
        user_day.groupBy("event_date")
        .agg(
            F.count_if(F.col("pv_cnt") > 0).cast("long").alias("viewers"),
            F.count_if(F.col("cart_cnt") + F.col("fav_cnt") > 0).cast("long").alias("intenders"),
            F.count_if(F.col("buy_cnt") > 0).cast("long").alias("buyers"),
        )
        .withColumn("intent_rate", ratio("intenders", "viewers"))
        .withColumn("buy_rate", ratio("buyers", "viewers"))
    )


def return_interval_profile(base: DataFrame) -> DataFrame:
    """Days between a user's consecutive active days: pairs per gap and share of all pairs.

    The per-user ordering sees at most one row per day of the window.
    """
    by_day = Window.partitionBy("user_id").orderBy("login_date")
    gaps = base.select(
        F.datediff("login_date", F.lag("login_date").over(by_day)).alias("gap_days")
    ).where(F.col("gap_days").isNotNull())
    per_gap = gaps.groupBy("gap_days").agg(F.count("*").alias("pair_cnt"))
    total = totals(per_gap, pairs=F.sum("pair_cnt"))["pairs"]
    return per_gap.select(
        F.col("gap_days").cast("int").alias("gap_days"),
        "pair_cnt",
        ratio("pair_cnt", total).alias("pair_share"),
    )


def category_hour_heatmap(events: DataFrame) -> DataFrame:
    """Per category and local hour of day: views, buys, distinct buyers, buys per view."""
    return events.groupBy("category_id", "event_hour").agg(
        F.sum(F.col("is_pv").cast("long")).alias("pv_cnt"),
        F.sum(F.col("is_buy").cast("long")).alias("buy_cnt"),
        F.count_distinct(F.when(F.col("is_buy") == 1, F.col("user_id"))).alias("buyers"),
    ).withColumn("conversion_rate", ratio("buy_cnt", "pv_cnt"))


def crawler_excluded_daily_trend(user_day: DataFrame, threshold: int = 1000) -> DataFrame:
    """Daily traffic with and without accounts flagged as suspected crawlers.

    A user is flagged, as in ``suspect_crawler_users``, when any one day holds
    at least ``threshold`` views; all of that user's days are then excluded.
    The flag is a max over the user's rows of the user-day table (at most one
    row per day of the window, so a hot account is still a short group); the
    per-day totals are then conditional sums, combined map-side.
    """
    flagged = F.max("pv_cnt").over(Window.partitionBy("user_id")) >= threshold
    keep = F.col("_flagged") == F.lit(False)
    per_day = (
        user_day.withColumn("_flagged", flagged)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("dau_total"),
            F.count_if(keep).alias("dau_excl"),
            F.sum("pv_cnt").alias("pv_total"),
            F.sum(F.when(keep, F.col("pv_cnt")).otherwise(F.lit(0))).alias("pv_excl"),
            F.sum("buy_cnt").alias("buy_total"),
            F.sum(F.when(keep, F.col("buy_cnt")).otherwise(F.lit(0))).alias("buy_excl"),
        )
    )
    return per_day.select(
        "event_date",
        "dau_total",
        "dau_excl",
        "pv_total",
        "pv_excl",
        "buy_total",
        "buy_excl",
        ratio("buy_total", "pv_total").alias("conversion_rate"),
        ratio("buy_excl", "pv_excl").alias("conversion_rate_excl"),
        ratio(F.col("pv_total") - F.col("pv_excl"), "pv_total").alias("crawler_pv_share"),
    )
