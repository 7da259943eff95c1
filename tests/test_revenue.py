"""Prices in force, revenue and recommendations on small invented shops."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.config import DEFAULT_CONFIG as CFG
from tidemark.functions import wide_ratio
from tidemark.operators import affinity, clean, revenue

LO, HI = CFG.epoch_lo, CFG.epoch_hi


def _purchases(spark, rows, prices):
    raw = spark.createDataFrame([(u, i, 1, "buy", t) for u, i, t in rows], schemas.RAW_LOG)
    priced = revenue.with_price(clean.events(raw, CFG), spark.createDataFrame(prices, schemas.ITEM_PRICES), CFG)
    return {(r.user_id, r.item_id, r.time_stamp): r.price_cents for r in priced.collect()}


def test_price_edges(spark):
    prices = [(1, LO - 9_000_000, 100), (1, LO - 5, 150), (1, LO + 50, 200), (1, LO + 60, None), (1, LO + 3 * 86400, 300)]
    prices += [(1, LO + 50, 200), (2, LO + 100, 70), (3, HI + 1, 5), (4, LO, None)]
    times = {LO: 150, LO + 49: 150, LO + 50: 200, LO + 61: 200, LO + 3 * 86400 - 1: 200, LO + 3 * 86400: 300, HI: 300}
    rows = [(9, 1, t) for t in times] + [(9, 2, LO + 99), (9, 2, LO + 100), (9, 3, HI), (9, 4, LO), (9, 5, LO)]
    assert _purchases(spark, rows, prices) == {(9, 1, t): p for t, p in times.items()} | {
        (9, 2, LO + 99): None, (9, 2, LO + 100): 70, (9, 3, HI): None, (9, 4, LO): None, (9, 5, LO): None,
    }


def test_prices_equal_a_look_up(spark):
    draw = random.Random(1)
    prices = [(draw.randint(1, 9), draw.randint(LO - 200_000, HI + 100), draw.choice([None, 1, 2, 3, 4])) for _ in range(300)]
    prices = list({p[:2]: p for p in prices}.values())
    rows = {(draw.randint(1, 5), draw.randint(1, 10), draw.choice([draw.randint(LO, HI), *[p[1] for p in prices[:40]]])) for _ in range(500)}
    rows = {r for r in rows if LO <= r[2] <= HI}
    known = sorted((at, item, price) for item, at, price in prices if price is not None)
    want = {r: next((p for at, item, p in reversed(known) if item == r[1] and at <= r[2]), None) for r in rows}
    assert _purchases(spark, rows, prices) == want


def test_effects_add_up_and_gaps_are_null(spark):
    day = dt.date(2017, 11, 25)
    totals = [(day, 10, 100, 5), (day + dt.timedelta(1), 12, 90, 6), (day + dt.timedelta(2), 12, 90, 0), (day + dt.timedelta(4), 1, 1, 1)]
    days = spark.createDataFrame(totals, "event_date date, dau_total long, pv_total long, buy_total long")
    sold = spark.createDataFrame([(day, 500), (day + dt.timedelta(1), 900), (day + dt.timedelta(1), None)], "event_date date, price_cents long")
    rows = {r.event_date: r for r in revenue.gmv_change_drivers(days, sold).collect()}
    second = rows[day + dt.timedelta(1)]
    assert second.gmv_change == 400 and sum(second[3:]) == pytest.approx(400)
    assert rows[day].gmv_change is None and rows[day + dt.timedelta(4)].gmv_change is None
    third = rows[day + dt.timedelta(2)]
    assert third.gmv_change == -900 and third[3:] == (None,) * 4


def test_wide_ratio_of_large_sums(spark):
    rows = spark.createDataFrame([(9 * 10**18, 9 * 10**18), (1, 8), (5, 100_000), (4, 100_000), (1, 0), (None, 1)], "a long, b long")
    assert [r[0] for r in rows.select(wide_ratio("a", "b")).collect()] == [1.0, 0.125, 0.0001, 0.0, None, None]


@pytest.mark.parametrize("at_once", [256, 3])
def test_related_and_recommended_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(affinity, "PAIRED_AT_ONCE", at_once)
    draw = random.Random(6)
    pairs = {(draw.randint(1, 40), int(30 * draw.random() ** 2)) for _ in range(300)} | {(99, i) for i in range(35)}
    wants, fans = defaultdict(set), defaultdict(set)
    for user, item in pairs:
        wants[user].add(item)
        fans[item].add(user)
    related = {}
    for a in fans:
        found = [(-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b) for b in fans if b != a and fans[a] & fans[b]]
        related[a] = [(b, -s) for s, b in sorted(found)[:4]]
    wanted = spark.createDataFrame(sorted(pairs), "user_id long, item_id long").repartition(3)
    got = affinity.related_items(wanted, k=4)
    assert {(r.item_id, r.rank): (r.related_id, r.similarity, r.common_users) for r in got.collect()} == {
        (a, n): (b, s, len(fans[a] & fans[b])) for a, found in related.items() for n, (b, s) in enumerate(found, 1)
    }
    want = set()
    for user, items in wants.items():
        scores = defaultdict(float)
        for item in items:
            for other, similarity in related[item]:
                if other not in items:
                    scores[other] += similarity
        ranked = sorted((-round(score, 8), item) for item, score in scores.items())[:3]
        want |= {(user, item, -score, n) for n, (score, item) in enumerate(ranked, 1)}
    assert {tuple(r) for r in affinity.recommendations(wanted, got, k=3).collect()} == want


def test_a_heavy_shopper_is_split(spark):
    wanted = spark.range(2000).select(F.lit(1).alias("user_id"), F.col("id").alias("item_id"))
    got = affinity.related_items(wanted, k=2).where("item_id in (0, 7)").orderBy("item_id", "rank").collect()
    assert [(r.item_id, r.related_id, r.common_users, r.similarity) for r in got] == [(0, 1, 1, 1.0), (0, 2, 1, 1.0), (7, 0, 1, 1.0), (7, 1, 1, 1.0)]


def test_pairs_of_items_are_not_shuffled(spark):
    wanted = spark.range(60).selectExpr("id % 7 as user_id", "id as item_id")
    plan = affinity.related_items(wanted)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and not any("related_id" in line for line in exchanges)
