"""The marketing list: one row per shopper with what a campaign needs to address them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import WarehouseConfig
from tidemark.operators.conversion import cart_abandonment
from tidemark.operators.revenue import with_price


def _most_frequent(events: DataFrame, column: str) -> DataFrame:
    """Per user, the value of ``column`` on most events, the smallest of several."""
    counted = events.groupBy("user_id", column).agg(F.count("*").alias("_n"))
    return counted.groupBy("user_id").agg(F.max_by(column, F.struct("_n", -F.col(column))).alias(column))


def _spent(priced: DataFrame, *more: Column) -> DataFrame:
    return priced.groupBy("user_id").agg(F.sum("price_cents").alias("cents"), *more)


def campaign_audience(
    events: DataFrame, prices: DataFrame, segments: DataFrame, tenure: DataFrame, crawlers: DataFrame, cfg: WarehouseConfig
) -> DataFrame:
    """Segment, spending, open carts, favourite category and best hour of every shopper but the ``crawlers``.

    Open carts are worth one unit of each item at its price when the window
    ends. Each part is summed up per user before the parts meet, so a shopper
    with very many events is one row in every join.
    """
    spent = _spent(with_price(events.where("is_buy = 1"), prices, cfg)).withColumnRenamed("cents", "gmv_cents")
    left = cart_abandonment(events).select("user_id", "item_id", F.lit(cfg.epoch_hi).alias("time_stamp"))
    carts = _spent(with_price(left, prices, cfg), F.count("*").alias("open_cart_cnt")).withColumnRenamed("cents", "open_cart_cents")
    audience = (
        segments.select("user_id", "segment")
        .join(crawlers.select("user_id"), "user_id", "left_anti")
        .join(tenure.select("user_id", "user_type"), "user_id")
        .join(_most_frequent(events, "category_id"), "user_id")
        .join(_most_frequent(events, "event_hour"), "user_id")
        .join(spent, "user_id", "left")
        .join(carts, "user_id", "left")
    )
    amounts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gmv_cents", "open_cart_cnt", "open_cart_cents")]
    return audience.select(
        "user_id", "segment", "user_type", *amounts, "category_id", F.col("event_hour").alias("contact_hour")
    )
