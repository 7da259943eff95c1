"""Conversion analyses over user-item pairs and purchase timing.

Pair questions ("was there a buy at or after the first cart?") reduce to
minimum and maximum times per pair, so they are plain aggregates that Spark
combines map-side; no pair's events are ever collected together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ratio, seconds_between, totals



def _stage_order() -> F.Column:
    return F.when(F.col("stage") == "pv", 0).when(F.col("stage") == "cart_fav", 1).otherwise(2)


def _time_if(cond) -> F.Column:
    return F.when(cond, F.col("event_time"))


def _is(code: str) -> F.Column:
    return F.col(f"is_{code}") == 1


def funnel_dropoff(funnel: DataFrame) -> DataFrame:
    """Each funnel stage over the previous one, the loss, and the worst step."""
    # Three rows: a single-partition window is by design here.
    ordered = Window.orderBy(_stage_order())
    steps = funnel.select(
        "stage",
        "value",
        ratio("value", F.lag("value").over(ordered)).alias("step_rate"),
        _stage_order().alias("_pos"),
    )
    worst = totals(steps.where(F.col("_pos") > 0), worst=F.min("step_rate"))["worst"]
    return steps.select(
        "stage",
        "value",
        "step_rate",
        (F.lit(1.0) - F.col("step_rate")).alias("loss_rate"),
        F.coalesce((F.col("_pos") > 0) & (F.col("step_rate") == worst), F.lit(False)).alias(
            "worst_step"
        ),
    )


def pair_activity(events: DataFrame) -> DataFrame:
    """Per user-item pair: first cart or favourite, first cart, last buy, counts."""
    return events.groupBy("user_id", "item_id").agg(
        F.min(_time_if(_is("cart") | _is("fav"))).alias("first_intent_time"),
        F.min(_time_if(_is("cart"))).alias("first_cart_time"),
        F.max(_time_if(_is("buy"))).alias("last_buy_time"),
        F.sum(F.col("is_cart").cast("long")).alias("cart_cnt"),
        F.max("event_time").alias("last_seen_time"),
    )


def intent_conversion(events: DataFrame) -> DataFrame:
    """Purchase rate of pairs with and without a cart or favourite before the buy."""
    pairs = pair_activity(events)
    has_intent = F.col("first_intent_time").isNotNull()
    converted = F.when(has_intent, F.col("last_buy_time") >= F.col("first_intent_time")).otherwise(
        F.col("last_buy_time").isNotNull()
    )
    return (
        pairs.groupBy(has_intent.alias("has_intent"))
        .agg(
            F.count("*").alias("pair_cnt"),
            F.count_if(F.coalesce(converted, F.lit(False))).cast("long").alias("converted_cnt"),
        )
        .withColumn("conversion_rate", ratio("converted_cnt", "pair_cnt"))
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Pairs put in the cart with no buy at or after the first cart."""
    pairs = pair_activity(events)
    bought_after = F.coalesce(F.col("last_buy_time") >= F.col("first_cart_time"), F.lit(False))
    return pairs.where(F.col("first_cart_time").isNotNull() & ~bought_after).select(
        "user_id", "item_id", "first_cart_time", "cart_cnt", "last_seen_time"
    )


def cart_to_buy_latency(events: DataFrame) -> DataFrame:
    """Per pair buying after its first cart: seconds from first cart to the next buy.

    The first cart time per pair is an aggregate, combined map-side, so a pair
    however hot leaves one row. Buys, collapsed to one row per pair and second,
    join it on the pair; that side has one row per key, so adaptive execution
    can split a hot pair's buys across tasks instead of buffering them in one.
    """
    first_cart = (
        events.where(_is("cart"))
        .groupBy("user_id", "item_id")
        .agg(F.min("event_time").alias("first_cart_time"))
    )
    buys = events.where(_is("buy")).select("user_id", "item_id", "event_time").distinct()
    return (
        buys.join(first_cart, ["user_id", "item_id"])
        .where(F.col("event_time") >= F.col("first_cart_time"))
        .groupBy("user_id", "item_id", "first_cart_time")
        .agg(F.min("event_time").alias("first_buy_time"))
        .withColumn("latency_seconds", seconds_between("first_cart_time", "first_buy_time"))
    )


def fav_conversion_by_category(events: DataFrame) -> DataFrame:
    """Per category of the first favourite: favourited pairs and those bought after it."""
    first_fav = F.min(F.when(_is("fav"), F.struct("event_time", "category_id")))
    pairs = events.groupBy("user_id", "item_id").agg(
        first_fav.alias("_fav"), F.max(_time_if(_is("buy"))).alias("last_buy_time")
    )
    bought = F.coalesce(F.col("last_buy_time") >= F.col("_fav.event_time"), F.lit(False))
    return (
        pairs.where(F.col("_fav").isNotNull())
        .groupBy(F.col("_fav.category_id").alias("category_id"))
        .agg(
            F.count("*").alias("fav_pairs"),
            F.count_if(bought).cast("long").alias("bought_pairs"),
        )
        .withColumn("conversion_rate", ratio("bought_pairs", "fav_pairs"))
    )


def first_purchase_delay(events: DataFrame) -> DataFrame:
    """Per buying user: first activity, first buy, the delay, and events before it.

    Events are first collapsed to one row per user and second, so even an
    account holding a third of the log contributes at most one row per second
    of the window to the per-user step.
    """
    per_second = events.groupBy("user_id", "event_time").agg(
        F.count("*").alias("_n"), F.max("is_buy").alias("_buy")
    )
    per_user = Window.partitionBy("user_id")
    marked = per_second.withColumn(
        "first_buy_time", F.min(F.when(F.col("_buy") == 1, F.col("event_time"))).over(per_user)
    ).where(F.col("first_buy_time").isNotNull())
    return (
        marked.groupBy("user_id", "first_buy_time")
        .agg(
            F.min("event_time").alias("first_seen_time"),
            F.sum(F.when(F.col("event_time") < F.col("first_buy_time"), F.col("_n")))
            .alias("_before"),
        )
        .select(
            "user_id",
            "first_seen_time",
            "first_buy_time",
            seconds_between("first_seen_time", "first_buy_time").alias("delay_seconds"),
            F.coalesce("_before", F.lit(0)).cast("long").alias("events_before"),
        )
    )


def purchase_paths(events: DataFrame) -> DataFrame:
    """The behaviours that lead each user to the first purchase of an item, in order, with share and duration.

    Each behaviour counts once, at its earliest second; those of one second
    follow the order view, favourite, cart, purchase. Only the earliest times
    of a pair are needed, so no pair's events are sorted.
    """
    order = ("pv", "fav", "cart", "buy")
    first = events.groupBy("user_id", "item_id").agg(
        *[F.min(F.when(_is(code), F.col("time_stamp"))).alias(code) for code in order]
    )
    steps = F.array(*[F.struct(F.col(code).alias("at"), F.lit(n).alias("n"), F.lit(code).alias("code")) for n, code in enumerate(order)])
    taken = F.sort_array(F.filter(steps, lambda step: step["at"] <= F.col("buy")))
    paths = (
        first.where("buy is not null")
        .select("buy", taken.alias("steps"))
        .select(F.array_join("steps.code", ">").alias("path"), (F.col("buy") - F.col("steps")[0]["at"]).alias("seconds"))
        .groupBy("path")
        .agg(F.count("*").alias("pair_cnt"), F.median("seconds").alias("median_seconds"))
    )
    total = totals(paths, pairs=F.sum("pair_cnt"))["pairs"]
    return paths.select("path", "pair_cnt", ratio("pair_cnt", total).alias("pair_share"), "median_seconds")
