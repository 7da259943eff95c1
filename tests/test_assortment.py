"""Item classes and price changes on small invented shops."""

from __future__ import annotations

import random

import pytest

from tidemark import schemas
from tidemark.config import DEFAULT_CONFIG as CFG
from tidemark.operators import assortment, clean

LO, HI = CFG.epoch_lo, CFG.epoch_hi


def _classes(amounts):
    """Class of each item by the share of all that lies before it."""
    total, before, found = sum(amounts.values()), 0, {}
    for item, amount in sorted(amounts.items(), key=lambda pair: (-pair[1], pair[0])):
        found[item] = "A" if before * 100 < total * 80 else "B" if before * 100 < total * 95 else "C"
        before += amount
    return found


@pytest.mark.parametrize("views", ["many ties", "none"])
def test_item_classes_across_ranges(spark, tmp_path, views):
    draw = random.Random(3)
    pv = {i: draw.choice([1, 1, 1, 2, 50]) if views == "many ties" else 0 for i in range(400)}
    gmv = {i: draw.randint(1, 10**15) for i in range(0, 400, 7)}
    days = spark.createDataFrame([(i, n, 1) for i, n in pv.items()], "item_id long, pv_cnt long, buy_cnt long")
    sold = spark.createDataFrame([*gmv.items(), (1, None)], "item_id long, price_cents long")

    def store(df, name):
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    # Small parts keep Spark from joining the ranges into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = assortment.item_pool_review(days, sold, store).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.item_id: r.traffic_class for r in rows} == _classes(pv)
    assert {r.item_id: r.gmv_class for r in rows} == _classes({i: gmv.get(i, 0) for i in pv})


def test_an_event_between_two_changes_counts_for_both(spark):
    at = LO + 100_000
    prices = [(1, LO - 10, 100), (1, at, 50), (1, at, 50), (1, at + 5, 50), (1, at + 10, 75), (1, at + 20, None), (2, LO, 0), (2, at, 9)]
    events = [(1, at - 11, "pv"), (1, at - 10, "buy"), (1, at, "buy"), (1, at + 9, "pv"), (1, at + 10, "buy"), (1, at + 20, "pv"), (2, at, "pv")]
    raw = spark.createDataFrame([(7, i, 1, kind, t) for i, t, kind in events], schemas.RAW_LOG)
    found = assortment.price_change_effect(clean.events(raw, CFG), spark.createDataFrame(prices, schemas.ITEM_PRICES), CFG)
    assert {tuple(r) for r in found.collect()} == {(50, 1, 0, 1, 100, 1, 1, 50), (150, 1, 1, 1, 50, 0, 1, 75)}
