"""Summaries and reports of a small made-up log against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_CONFIG as CFG
from tidemark.functions import ratio
from tidemark.operators import clean, products, reports, summaries, users
from tidemark.plans import warehouse
from tidemark.schemas import RAW_COLUMNS

# One second before the window, its first and last second, nulls, a copy and an unknown behaviour.
LOG = [
    (1, 10, 100, "pv", 1511539200), (1, 10, 100, "pv", 1511539200), (1, 10, 100, "cart", 1511539200),
    (1, 10, 100, "buy", 1511697600), (1, 11, 100, "pv", 1511798400), (1, 11, 100, "buy", 1512316799),
    (2, 10, 100, "pv", 1511611200), (2, 20, 200, "fav", 1511798400), (3, 20, 200, "pv", 1511798399),
    (3, 20, 200, "share", 1512057600), (4, 20, 200, "pv", 1511798400), (4, 20, 200, "buy", 1512144000),
    (5, 10, 100, "pv", 1511539199), (5, 10, 100, "pv", 1512316800), (None, 10, 100, "pv", 1511539200),
    (5, None, 100, "pv", 1511539200), (5, 10, None, "pv", 1511539200), (5, 10, 100, None, 1511539200),
    (5, 10, 100, "pv", None),
]


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(f"2017-{text}")


def raw_log(spark, rows):
    schema = ", ".join(f"{c} {'string' if c == 'behavior_type' else 'long'}" for c in RAW_COLUMNS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def events(spark):
    return clean.events(raw_log(spark, LOG), CFG).cache()


@pytest.fixture(scope="module")
def tables(events):
    return warehouse.summary_plans(events)


@pytest.fixture(scope="module")
def views(tables):
    return warehouse.report_plans(tables, CFG)


def rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_clean_events(events):
    assert events.count() == 11


def test_global_day(tables):
    found = rows(tables["dws_global_day"], "event_date", "pv_total", "dau_total", "cart_total", "fav_total", "buy_total", "pv_per_uv", "conversion_rate")
    assert found == {
        (day("11-25"), 2, 2, 1, 0, 0, 1.0, 0.0),
        (day("11-26"), 0, 1, 0, 0, 1, 0.0, None),
        (day("11-27"), 1, 1, 0, 0, 0, 1.0, 0.0),
        (day("11-28"), 2, 3, 0, 1, 0, 0.6667, 0.0),
        (day("12-01"), 0, 1, 0, 0, 0, 0.0, None),
        (day("12-02"), 0, 1, 0, 0, 1, 0.0, None),
        (day("12-03"), 0, 1, 0, 0, 1, 0.0, None),
    }


def test_other_summaries(tables):
    assert rows(tables["dws_user_lifecycle"]) == {
        (1, day("11-25"), day("12-03"), 5, 2),
        (2, day("11-25"), day("11-28"), 2, 0),
        (3, day("11-27"), day("12-01"), 2, 0),
        (4, day("11-28"), day("12-02"), 2, 1),
    }
    assert tables["dws_user_retention_base"].count() == tables["dws_user_day"].count() == 10
    per_item = tables["dws_item_day"].groupBy("item_id").agg(F.sum("pv_cnt"), F.sum("buy_cnt"))
    assert rows(per_item) == {(10, 2, 1), (11, 1, 1), (20, 2, 1)}
    per_category = tables["dws_category_day"].groupBy("category_id").agg(F.sum("pv_cnt"), F.sum("buy_cnt"))
    assert rows(per_category) == {(100, 3, 2), (200, 2, 1)}
    assert tables["dws_hour_day"].agg(F.sum("pv_cnt")).first()[0] == 5


def test_reports(views):
    assert [r.actions_per_user for r in views["ads_global_trend"].orderBy("event_date").collect()] == [1.5, 1, 1, 1, 0, 1, 1]
    assert rows(views["ads_user_retention"]) == {
        (day("11-25"), 2, 1, 0.5, 2, 1.0),
        (day("11-26"), 1, 0, 0.0, 0, 0.0),
        (day("11-27"), 1, 0, 0.0, 0, 0.0),
        (day("11-28"), 3, 0, 0.0, 0, 0.0),
        (day("12-01"), 1, 0, 0.0, None, None),
        (day("12-02"), 1, 0, 0.0, None, None),
        (day("12-03"), 1, None, None, None, None),
    }
    assert rows(views["ads_conversion_funnel"]) == {("pv", 5, None), ("cart_fav", 2, 0.4), ("buy", 3, 0.6)}
    assert {r[-3:] for r in rows(views["ads_user_rfm_model"])} == {(1, 2, 2.0), (1, 1, 1.0), (2, 0, 0.0)}
    assert {r[-3:] for r in rows(views["ads_user_source"])} == {(3, 2, 0.6667), (1, 1, 1.0)}
    assert [tuple(r) for r in views["ads_category"].collect()] == [(100, 3, 2, 0.6667), (200, 2, 1, 0.3333)]
    assert [tuple(r) for r in views["ads_item"].collect()] == [(10, 2, 1, 0.3333), (11, 1, 1, 0.3333), (20, 2, 1, 0.3333)]


def test_segments_and_tenure(tables):
    lifecycle = tables["dws_user_lifecycle"]
    segments = reports.rfm_segments(reports.rfm_scores(lifecycle, CFG.as_of, CFG.recent_days))
    found = {r[0]: r[-1] for r in segments.collect()}
    assert found[2] == found[3] and len({found[1], found[2], found[4]}) == 3
    tenure = {r[0]: r[-1] for r in reports.user_tenure(lifecycle, CFG.cutoff).collect()}
    assert tenure[1] == tenure[2] == tenure[3] != tenure[4]


def test_items_and_profiles(events):
    totals = {r.item_id: r for r in products.item_behavior_totals(events).collect()}
    assert tuple(totals[10])[1:] == (2, 1, 0, 1, 2, 1, 0.5)
    profiles = {r.user_id: tuple(r)[1:] for r in users.user_activity_profile(events).collect()}
    assert profiles[1] == (4, 2, 1, 0, 2, 2, 1, 2) and profiles[3] == (2, 1, 0, 0, 0, 1, 1, 0)


def test_edge_cases(spark):
    twice = clean.events(raw_log(spark, [(1, 1, 1, "PV", 1511539200), (1, 1, 1, "pv", 1511539200), (1, 1, 1, "buy", 1511539200), (1, 1, 1, "buy", 1511539201)]), CFG)
    assert rows(summaries.dws_item_day(twice), "pv_cnt", "buy_cnt", "item_conversion_rate") == {(1, 2, 2.0)}
    empty = warehouse.report_plans(warehouse.summary_plans(twice.limit(0)), CFG)
    assert {name: df.count() for name, df in empty.items() if df.count()} == {"ads_conversion_funnel": 3}


def test_ratio_is_exact_at_any_size(spark):
    draw = random.Random(9)
    pairs = [(57, 800), (0, 1), (1, 0)] + [(draw.randrange(10**13), draw.randrange(1, 10**13)) for _ in range(5000)]
    pairs += [(round(b * n / 10**4), b) for n in range(1, 2000) for b in [draw.randrange(10**11, 10**13)]]
    for a, b, found in spark.createDataFrame(pairs, "a long, b long").select("a", "b", ratio("a", "b")).collect():
        assert found == (float(f"{(2 * 10**4 * a + b) // (2 * b)}e-4") if b else None)
