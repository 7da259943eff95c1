"""The eight published reports and the per-user steps behind them.

Reports read the stored summaries, never the fact table. Grand totals are
scalar subqueries (computed once, then used as a constant), never a window
over all rows in one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ratio, totals


def ads_global_trend(global_day: DataFrame) -> DataFrame:
    """Daily views, DAU, views per user and the four known actions per user."""
    known = F.col("pv_total") + F.col("cart_total") + F.col("fav_total") + F.col("buy_total")
    return global_day.select(
        "event_date",
        "pv_total",
        "dau_total",
        "pv_per_uv",
        ratio(known, "dau_total").alias("actions_per_user"),
    )


def retention_by_lag(
    base: DataFrame, end_date: dt.date, lags: tuple[int, ...]
) -> DataFrame:
    """Per active day: active users and, per lag ``n``, users active exactly ``n`` days later.

    The base is unique per user and day, so a range frame of width zero at
    offset ``n`` over the user's day numbers counts 1 or 0. One shuffle by
    user serves every lag; no self-join and no distinct count.
    """
    day_no = F.unix_date("login_date")
    by_user = Window.partitionBy("user_id").orderBy(day_no)
    flags = base.select(
        "login_date",
        *[
            F.count("*").over(by_user.rangeBetween(n, n)).alias(f"_back_{n}")
            for n in lags
        ],
    )
    grouped = flags.groupBy(F.col("login_date").alias("base_date")).agg(
        F.count("*").alias("active_users"),
        *[F.sum(f"_back_{n}").alias(f"_retained_{n}") for n in lags],
    )
    end = F.lit(end_date)
    out = grouped.where(F.col("base_date") <= end)
    for n in lags:
        observable = F.date_add("base_date", n) <= end
        out = out.withColumn(f"retained_d{n}", F.when(observable, F.col(f"_retained_{n}")))
        out = out.withColumn(
            f"retention_rate_d{n}", ratio(f"retained_d{n}", "active_users")
        )
    return out


def ads_user_retention(
    base: DataFrame, end_date: dt.date, days: tuple[int, ...] = (1, 3)
) -> DataFrame:
    """Active users of each day and how many return exactly 1 and 3 days later."""
    out = retention_by_lag(base, end_date, days)
    cols = ["base_date", "active_users"]
    for n in days:
        cols += [f"retained_d{n}", f"retention_rate_d{n}"]
    return out.select(*cols)


def ads_behavior_trend(global_day: DataFrame) -> DataFrame:
    """Daily totals of the four behaviours, one column each."""
    return global_day.select("event_date", "pv_total", "cart_total", "fav_total", "buy_total")


def ads_conversion_funnel(global_day: DataFrame) -> DataFrame:
    """Three stage rows of event totals, each later stage taken over views.

    One aggregate and a ``stack``: a single scan, where a union of three
    queries would read the input three times. Empty input still gives three
    rows, with NULLs.
    """
    totals = global_day.agg(
        F.sum("pv_total").alias("pv"),
        (F.sum("cart_total") + F.sum("fav_total")).alias("cart_fav"),
        F.sum("buy_total").alias("buy"),
    )
    return totals.select(
        F.expr("stack(3, 'pv', pv, 0, 'cart_fav', cart_fav, 1, 'buy', buy, 1) "
               "as (stage, value, _over_views)"),
        "pv",
    ).select(
        "stage",
        F.col("value").cast("long").alias("value"),
        F.when(F.col("_over_views") == 1, ratio("value", "pv")).alias("conversion_rate"),
    )


def with_rfm_flags(users: DataFrame, as_of: dt.date, recent_days: int = 1) -> DataFrame:
    """Add ``r_high``, ``f_high`` and ``m_high`` to a per-user table.

    F and M compare with the all-user means exactly, as ``value * users >=
    total``; the three totals come from one scalar subquery.
    """
    t = totals(
        users,
        users=F.count("*"),
        actions=F.sum("total_behavior_cnt"),
        buys=F.sum("total_buy_cnt"),
    )
    users_n, actions, buys = t["users"], t["actions"], t["buys"]

    def at_least_mean(value: str, total) -> F.Column:
        wide = "decimal(38,0)"
        return F.col(value).cast(wide) * users_n.cast(wide) >= total.cast(wide)

    return users.withColumns(
        {
            "r_high": F.datediff(F.lit(as_of), "last_active_date") <= recent_days,
            "f_high": at_least_mean("total_behavior_cnt", actions),
            "m_high": at_least_mean("total_buy_cnt", buys),
        }
    )


def rfm_scores(lifecycle: DataFrame, as_of: dt.date, recent_days: int = 1) -> DataFrame:
    """Per user: recency, frequency and monetary flags."""
    return with_rfm_flags(lifecycle, as_of, recent_days).select(
        "user_id", "total_buy_cnt", "r_high", "f_high", "m_high"
    )


# RFM segment names by (recent, frequent, buys a lot): the eight cells of the model.
RFM_SEGMENTS = {
    (True, True, True): "key_value",
    (True, False, True): "key_develop",
    (False, True, True): "key_retain",
    (False, False, True): "key_win_back",
    (True, True, False): "general_value",
    (True, False, False): "general_develop",
    (False, True, False): "general_retain",
    (False, False, False): "churned",
}


def segment_of_flags() -> F.Column:
    """The segment name of the ``r_high``, ``f_high``, ``m_high`` columns."""
    seg = None
    for (r, f, m), name in RFM_SEGMENTS.items():
        cond = (F.col("r_high") == r) & (F.col("f_high") == f) & (F.col("m_high") == m)
        seg = F.when(cond, F.lit(name)) if seg is None else seg.when(cond, F.lit(name))
    return seg


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Per user, the segment of its three flags."""
    return scores.select("user_id", "total_buy_cnt", segment_of_flags().alias("segment"))


def users_and_buys(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("user_cnt"), F.sum("total_buy_cnt").alias("buy_cnt"))
        .withColumn("buys_per_user", ratio("buy_cnt", "user_cnt"))
    )


def ads_user_rfm_model(segments: DataFrame) -> DataFrame:
    """Users, buys and buys per user for each segment present."""
    return users_and_buys(segments, "segment")


def tenure_of(cutoff: dt.date) -> F.Column:
    """``existing`` if first active on or before ``cutoff``, else ``new``."""
    return F.when(F.col("first_active_date") <= F.lit(cutoff), "existing").otherwise("new")


def user_tenure(lifecycle: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per user, existing or new by first active day against ``cutoff``."""
    return lifecycle.select("user_id", "total_buy_cnt", tenure_of(cutoff).alias("user_type"))


def ads_user_source(tenure: DataFrame) -> DataFrame:
    """Users, buys and buys per user for existing and for new users."""
    return users_and_buys(tenure, "user_type")


def _share_report(day_table: DataFrame, key: str) -> DataFrame:
    per_key = day_table.groupBy(key).agg(
        F.sum("pv_cnt").alias("pv_cnt"), F.sum("buy_cnt").alias("buy_cnt")
    )
    total = totals(per_key, buys=F.sum("buy_cnt"))["buys"]
    return per_key.withColumn("buy_share", ratio("buy_cnt", total))


def ads_category(category_day: DataFrame) -> DataFrame:
    """Every category's views, buys and share of all buys, largest share first."""
    return _share_report(category_day, "category_id").orderBy(
        F.desc("buy_share"), F.asc("category_id")
    )


def ads_item(item_day: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the most buys; shares are of all items' buys.

    Ordered by buys, then item id, so ties at the cut resolve the same way
    every run; Spark plans this as a per-partition top-k and one small merge.
    """
    return (
        _share_report(item_day, "item_id")
        .orderBy(F.desc("buy_cnt"), F.asc("item_id"))
        .limit(k)
    )
