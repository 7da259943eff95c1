"""Approximate counts from mergeable sketches, and exact heavy hitters.

Distinct-user and distinct-item estimates use HyperLogLog sketches with
2^16 registers (relative standard error about 0.4%, and exact in practice
for small counts, where the sketch still lists its entries). Sketches are
kept per day or hour and merge into longer periods without rereading
events. Copies of a row cannot change a distinct count, so these read the
valid rows without the deduplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import totals

LG_CONFIG_K = 16


def distinct_sketches(rows: DataFrame, value: str, *keys: str, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """Per group of ``keys``: a HyperLogLog sketch of the distinct ``value``s."""
    return rows.groupBy(*keys).agg(F.hll_sketch_agg(value, lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Union sketches into coarser groups (or one row when no keys are given)."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate(sketches: DataFrame, name: str) -> DataFrame:
    """Replace each sketch by its rounded estimate, as ``name``."""
    keys = [c for c in sketches.columns if c != "sketch"]
    return sketches.select(*keys, F.hll_sketch_estimate("sketch").alias(name))


def approx_daily_uv(valid_events: DataFrame) -> DataFrame:
    """Estimated distinct active users per day."""
    return estimate(distinct_sketches(valid_events, "user_id", "event_date"), "approx_dau")


def approx_hourly_uv(valid_events: DataFrame) -> DataFrame:
    """Estimated distinct users per local day and hour."""
    return estimate(
        distinct_sketches(valid_events, "user_id", "event_date", "event_hour"), "approx_users"
    )


def approx_distinct_items_by_category(valid_events: DataFrame) -> DataFrame:
    """Estimated distinct viewed items per category (the category on the event)."""
    views = valid_events.where(F.col("is_pv") == 1)
    return estimate(distinct_sketches(views, "item_id", "category_id"), "approx_items")


def heavy_hitter_items(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Items holding at least ``share`` of all views, with their view counts.

    Counts are exact: one aggregate that Spark combines map-side, so even a
    promoted item seen everywhere reaches its reducer as one row per map
    task. Exact counts meet any error bound a streaming summary would allow.
    """
    views = events.where(F.col("is_pv") == 1).groupBy("item_id").agg(
        F.count("*").alias("approx_pv_cnt")
    )
    total = totals(views, views=F.sum("approx_pv_cnt"))["views"]
    # share as an exact fraction: count / total >= num / den.
    den = 10**9
    num = round(share * den)
    wide = "decimal(38,0)"
    return views.where(
        F.col("approx_pv_cnt").cast(wide) * F.lit(den).cast(wide)
        >= total.cast(wide) * F.lit(num).cast(wide)
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_user_activity_quantiles(
    lifecycle: DataFrame, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of actions per user (rank error about 1/accuracy).

    ``percentile_approx`` builds mergeable per-partition summaries, so no
    task sorts all users.
    """
    values = lifecycle.agg(
        F.percentile_approx("total_behavior_cnt", list(quantiles), accuracy).alias("v")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return values.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.quantile").alias("quantile"), F.col("z.value").cast("long").alias("value")
    )
