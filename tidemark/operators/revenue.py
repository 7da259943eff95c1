"""Revenue (gross merchandise value, GMV): purchases with the price in force, and what moves it.

The log names no amounts. Each purchase is one unit at the price that its item
had in that second; prices and sums are in cents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import WarehouseConfig
from tidemark.functions import wide_ratio

_DAY = 86400


def _period(cfg: WarehouseConfig, seconds: Column | str) -> Column:
    """Number of the window's day that holds a Unix second."""
    return F.floor((F.col(seconds) - F.lit(cfg.epoch_lo)) / _DAY).cast("int")


def prices_by_day(prices: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """(item_id, period, steps): the prices an item has on each day of the window, by the second they start.

    The first step of a day is the price carried over from before, if there is
    one. Rows without a price are ignored. An item has at most one step per
    second of a day, however long its price list is.
    """
    known = prices.where("item_id is not null and price_cents is not null").where(F.col("valid_from") <= cfg.epoch_hi)
    step = F.struct("valid_from", "price_cents")
    in_window = F.col("valid_from") >= cfg.epoch_lo
    before = known.where(~in_window).groupBy("item_id").agg(F.max(step).alias("last"))
    days = (
        known.where(in_window)
        .groupBy("item_id", _period(cfg, "valid_from").alias("period"))
        .agg(F.sort_array(F.collect_set(step)).alias("steps"))
        .unionByName(before.select("item_id", F.lit(-1).alias("period"), F.array("last").alias("steps")))
    )
    by_day = Window.partitionBy("item_id").orderBy("period")
    last_day = (cfg.epoch_hi - cfg.epoch_lo) // _DAY
    days = days.select(
        "item_id",
        "period",
        F.lag(F.element_at("steps", -1)).over(by_day).alias("carried"),
        "steps",
        F.coalesce(F.lead("period").over(by_day) - 1, F.lit(last_day).cast("int")).alias("until"),
    )
    own = F.when(F.col("carried").isNull(), F.col("steps")).otherwise(F.concat(F.array("carried"), "steps"))
    return days.select("item_id", "period", own.alias("steps"), F.explode(F.sequence("period", "until")).alias("day")).select(
        "item_id",
        F.col("day").alias("period"),
        F.when(F.col("day") == F.col("period"), F.col("steps"))
        .otherwise(F.slice("steps", -1, 1))
        .alias("steps"),
    )


def with_price(events: DataFrame, prices: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """``events`` with ``price_cents``: the item's last price that started by the event's second, else NULL.

    An equality join on item and day, so an item's events spread over the days;
    the price side has one row per key, which lets Spark split a hot item's day.
    Works on streams too.
    """
    steps = prices_by_day(prices, cfg).withColumnsRenamed({"item_id": "_item", "period": "_period"})
    joined = events.join(
        steps, (events["item_id"] == steps["_item"]) & (_period(cfg, "time_stamp") == steps["_period"]), "left"
    )
    started = F.filter("steps", lambda step: step["valid_from"] <= F.col("time_stamp"))
    return joined.select(*[events[c] for c in events.columns], F.get(started, F.size(started) - 1)["price_cents"].alias("price_cents"))


def priced_purchases(events: DataFrame, prices: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Every purchase among the clean ``events`` with its price; NULL if the item had none yet."""
    return with_price(events.where("is_buy = 1"), prices, cfg).select(
        "user_id", "item_id", "category_id", "event_time", "event_date", "price_cents"
    )


def sales() -> list[Column]:
    """Purchases, those without a price, and revenue, as aggregates over priced purchases."""
    return [
        F.count("*").alias("buy_cnt"),
        F.count_if(F.col("price_cents").isNull()).alias("unpriced_cnt"),
        F.coalesce(F.sum("price_cents"), F.lit(0)).alias("gmv_cents"),
    ]


def gmv_contribution(purchases: DataFrame, segments: DataFrame, tenure: DataFrame) -> DataFrame:
    """Purchases and revenue by day, category, item, RFM segment and user type, with shares of the total.

    ``segments`` and ``tenure`` hold one row per user. Buyers are summed up
    before they meet them, so a hot buyer is one row in the join.
    """
    sums = [F.sum(c).alias(c) for c in ("buy_cnt", "unpriced_cnt", "gmv_cents")]
    buyers = purchases.groupBy("user_id").agg(*sales())
    buyers = buyers.join(segments.select("user_id", "segment"), "user_id").join(tenure.select("user_id", "user_type"), "user_id")

    def part(name: str, rows: DataFrame, member: str, aggregates: list[Column]) -> DataFrame:
        found = rows.groupBy(F.col(member).cast("string").alias("member")).agg(*aggregates)
        return found.select(F.lit(name).alias("breakdown"), "*")

    parts = [
        part("day", purchases, "event_date", sales()),
        part("category", purchases, "category_id", sales()),
        part("item", purchases, "item_id", sales()),
        part("segment", buyers, "segment", sums),
        part("user_type", buyers, "user_type", sums),
    ]
    total = purchases.select(F.sum("price_cents")).scalar()
    return reduce(DataFrame.unionByName, parts).withColumn("gmv_share", wide_ratio("gmv_cents", total))


def gmv_change_drivers(global_day: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each day's change in revenue, split into traffic, browsing depth, conversion and purchase value.

    Revenue is the product of active users, views per user, purchases per view
    and revenue per purchase. Weighting the logarithm of each factor's growth by
    the logarithmic mean of the two days' revenue gives effects that add up to
    the change, with no rest and no order of factors to choose.
    """
    gmv = purchases.groupBy("event_date").agg(F.coalesce(F.sum("price_cents"), F.lit(0)).alias("gmv_cents"))
    days = global_day.join(gmv, "event_date", "left").select(
        "event_date",
        F.coalesce("gmv_cents", F.lit(0)).alias("gmv_cents"),
        F.struct("dau_total", "pv_total", "buy_total", F.coalesce("gmv_cents", F.lit(0)).alias("gmv")).alias("day"),
    )
    before = days.select(F.date_add("event_date", 1).alias("event_date"), F.col("day").alias("before"))

    def growth(of: str, per: str | None = None) -> Column:
        """Logarithm of the growth of ``of``, or of ``of`` per unit of ``per``."""
        change = F.ln(F.col(f"day.{of}") / F.col(f"before.{of}"))
        return change if per is None else change - growth(per)

    change = F.col("day.gmv") - F.col("before.gmv")
    mean = F.when(change == 0, F.col("day.gmv").cast("double")).otherwise(change / growth("gmv"))
    complete = F.least(*[f"{day}.{c}" for day in ("day", "before") for c in ("pv_total", "buy_total", "gmv")]) > 0
    effects = {
        "users_effect": growth("dau_total"),
        "depth_effect": growth("pv_total", "dau_total"),
        "conversion_effect": growth("buy_total", "pv_total"),
        "value_effect": growth("gmv", "buy_total"),
    }
    return days.join(before, "event_date", "left").select(
        "event_date",
        "gmv_cents",
        change.alias("gmv_change"),
        *[F.when(F.col("before").isNotNull() & complete, mean * factor).alias(name) for name, factor in effects.items()],
    )
