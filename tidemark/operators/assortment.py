"""What to sell and at which price: item classes, effects of price changes, promotion uplift."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import WarehouseConfig
from tidemark.functions import totals, wide_ratio
from tidemark.operators.products import key_totals
from tidemark.operators.revenue import with_price

_DAY = 86400


def _with_class(items: DataFrame, amount: str, name: str, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Add ``name``: 'A' for items before which less than 80% of all ``amount`` lies, 'B' below 95%, else 'C'.

    Items stand in order of ``amount``, largest first, equal ones by id. The
    order is cut into ranges that tasks sum up on their own; only one sum per
    range is brought together. Storing the ranges keeps them the same for both
    steps, also when a task is repeated.
    """
    order = [F.desc(amount), F.asc("item_id")]
    ranged = store(items.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), name)
    # One row per range, so ordering them in one task is by design.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(F.sum(amount).alias("_sum"))
    ranges = ranges.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = (F.col("_earlier") + F.coalesce(F.sum(amount).over(within), F.lit(0))).cast("decimal(38,0)")
    total = totals(ranged, all=F.sum(amount).cast("decimal(38,0)"))["all"]
    item_class = F.when(before * 100 < total * 80, "A").when(before * 100 < total * 95, "B").otherwise("C")
    return ranged.join(F.broadcast(ranges), "_range").select(*items.columns, item_class.alias(name))


def item_pool_review(item_day: DataFrame, purchases: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Every item with its views, purchases and revenue, and its class by revenue and by traffic.

    An item of traffic class A and revenue class C takes views but earns
    little; the reverse is worth more exposure. ``store`` writes a table under
    a name and returns it as stored.
    """
    revenue = purchases.groupBy("item_id").agg(F.sum("price_cents").alias("gmv_cents"))
    items = key_totals(item_day, "item_id").join(revenue, "item_id", "left").fillna(0, ["gmv_cents"])
    return _with_class(_with_class(items, "gmv_cents", "gmv_class", store), "pv_cnt", "traffic_class", store)


def price_changes(prices: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """(item_id, at, span, price_level) of every price change in the window.

    ``span`` is the number of seconds before and after the change in which no
    other price holds and that lie in the window, one day at most.
    ``price_level`` is the new price in percent of the old, in steps of ten.
    Changes from a price of 0 have no level and are left out.
    """
    by_time = Window.partitionBy("item_id").orderBy("valid_from")
    known = prices.where("item_id is not null and valid_from is not null and price_cents is not null")
    steps = (
        known.dropDuplicates(["item_id", "valid_from"])
        .withColumn("old", F.lag("price_cents").over(by_time))
        .where("old is null or old <> price_cents")
        .withColumn("since", F.lag("valid_from").over(by_time))
        .withColumn("until", F.lead("valid_from").over(by_time))
    )
    at = F.col("valid_from")
    span = F.least(at - F.col("since"), F.col("until") - at, at - cfg.epoch_lo, cfg.epoch_hi + 1 - at, F.lit(_DAY))
    level = F.call_function("div", F.col("price_cents") * 10, F.col("old")) * 10
    return steps.where("old > 0").select("item_id", at.alias("at"), span.alias("span"), level.alias("price_level")).where("span > 0")


def price_change_effect(events: DataFrame, prices: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Views, purchases and revenue before and after price changes, per size of the change.

    Events meet the changes of their item and day in an equality join with one
    row per key on the side of the changes, so a hot item's events can be split.
    An event counts after one change and before the next, if both spans hold it.
    """
    changes = price_changes(prices, cfg)

    def day(second: Column) -> Column:
        return F.floor((second - cfg.epoch_lo) / _DAY)

    days = F.sequence(day(F.col("at") - F.col("span")), day(F.col("at") + F.col("span") - 1))
    by_day = (
        changes.select(F.col("item_id").alias("_item"), F.explode(days).alias("_day"), F.struct("at", "span", "price_level").alias("change"))
        .groupBy("_item", "_day")
        .agg(F.collect_list("change").alias("changes"))
    )
    second = F.col("time_stamp")
    near = F.filter("changes", lambda c: (second >= c["at"] - c["span"]) & (second < c["at"] + c["span"]))
    priced = with_price(events.where("is_pv = 1 or is_buy = 1"), prices, cfg)
    seen = priced.join(by_day, (priced["item_id"] == by_day["_item"]) & (day(second) == by_day["_day"])).select(
        "time_stamp", "is_pv", "is_buy", (F.col("is_buy") * F.col("price_cents")).alias("gmv_cents"), F.explode(near).alias("change")
    )
    measures = {"pv": "is_pv", "buy": "is_buy", "gmv": "gmv_cents"}
    names = {(m, side): f"{m}_{side}" + ("_cents" if m == "gmv" else "") for side in ("before", "after") for m in measures}
    is_after = {"before": second < F.col("change.at"), "after": second >= F.col("change.at")}
    effects = seen.groupBy("change.price_level").agg(
        *[F.sum(F.when(is_after[side], F.col(measures[m]))).alias(name) for (m, side), name in names.items()]
    )
    counts = changes.groupBy("price_level").agg(F.count("*").alias("change_cnt"))
    return counts.join(effects, "price_level", "left").select(
        "price_level", "change_cnt", *[F.coalesce(name, F.lit(0)).alias(name) for name in names.values()]
    )


def promo_category_uplift(category_day: DataFrame, promo_days: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Each category's views and purchases in the run-up to promotions, over those of the same weekdays a week earlier.

    A run-up day counts only if the day a week earlier is no promotion day
    itself and both lie in the window. An uplift of 1 means no change.
    """
    base = F.date_sub("promo_date", 7)
    run_up = promo_days.where("phase = 'warm_up'").select("promo_date", base.alias("base_date")).distinct()
    run_up = run_up.where(F.col("base_date").between(cfg.start_date, cfg.end_date) & F.col("promo_date").between(cfg.start_date, cfg.end_date))
    run_up = run_up.join(promo_days.select(F.col("promo_date").alias("base_date")), "base_date", "left_anti")
    days = run_up.select(F.explode(F.create_map("promo_date", F.lit(True), "base_date", F.lit(False))).alias("event_date", "promo"))
    sums = {
        f"{part}_{m}": F.coalesce(F.sum(F.when(F.col("promo") == (part == "promo"), F.col(f"{m}_cnt"))), F.lit(0))
        for m in ("pv", "buy")
        for part in ("promo", "base")
    }
    found = category_day.join(days, "event_date").groupBy("category_id").agg(*[c.alias(name) for name, c in sums.items()])
    return found.select(
        "category_id",
        "promo_pv", "base_pv", wide_ratio("promo_pv", "base_pv").alias("pv_uplift"),
        "promo_buy", "base_buy", wide_ratio("promo_buy", "base_buy").alias("buy_uplift"),
    )
