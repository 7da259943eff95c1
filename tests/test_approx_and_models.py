"""Sketch estimates within their bounds; learned models meet their laws and beat chance."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import sketches

SRC = "sf0.01"


def test_daily_and_hourly_uv_within_two_percent(spark, data_dir):
    src = f"{data_dir}/{SRC}"
    exact = dict(jobs.dws_global_day(spark, src).select("event_date", "dau_total").collect())
    approx = dict(jobs.approx_daily_uv(spark, src).collect())
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.02 * n
    events = jobs.clean_events(spark, src)
    hourly_exact = {
        (r[0], r[1]): r[2]
        for r in events.groupBy("event_date", "event_hour").agg(F.count_distinct("user_id")).collect()
    }
    hourly = {(r[0], r[1]): r[2] for r in jobs.approx_hourly_uv(spark, src).collect()}
    assert hourly.keys() == hourly_exact.keys()
    for k, n in hourly_exact.items():
        if n <= 100:
            assert hourly[k] == n
        assert abs(hourly[k] - n) <= 0.02 * n


def test_day_sketches_merge_into_the_window(spark, data_dir):
    events = jobs._valid_events(spark, f"{data_dir}/{SRC}")
    daily = sketches.distinct_sketches(events, "user_id", "event_date")
    merged = sketches.estimate(sketches.merge_sketches(daily), "users").first()["users"]
    exact = events.select("user_id").distinct().count()
    assert abs(merged - exact) <= 0.02 * exact


def test_distinct_items_within_three_percent(spark, data_dir):
    src = f"{data_dir}/{SRC}"
    views = jobs.clean_events(spark, src).where("is_pv = 1")
    exact = dict(views.groupBy("category_id").agg(F.count_distinct("item_id")).collect())
    approx = dict(jobs.approx_distinct_items_by_category(spark, src).collect())
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n <= 100 else abs(approx[k] - n) <= 0.03 * n


def test_heavy_hitters_bounds(spark, data_dir):
    src = f"{data_dir}/{SRC}"
    views = jobs.clean_events(spark, src).where("is_pv = 1")
    exact = dict(views.groupBy("item_id").count().collect())
    total = sum(exact.values())
    found = dict(jobs.heavy_hitter_items(spark, src).collect())
    for item, n in exact.items():
        if n >= 0.001 * total:
            assert item in found
        if n < (0.001 - 0.0002) * total:
            assert item not in found
    for item, est in found.items():
        assert exact[item] <= est <= exact[item] + 0.0002 * total


def test_activity_quantiles_rank_bounds(spark, data_dir):
    src = f"{data_dir}/{SRC}"
    values = sorted(r[0] for r in jobs.dws_user_lifecycle(spark, src).select("total_behavior_cnt").collect())
    n = len(values)
    got = jobs.approx_user_activity_quantiles(spark, src).orderBy("quantile").collect()
    assert [r.quantile for r in got] == [0.5, 0.9, 0.99, 0.999]
    assert [r.value for r in got] == sorted(r.value for r in got)
    for r in got:
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        assert lo - 0.01 * n <= r.quantile * n <= hi + 0.01 * n


def test_kmeans_fixed_point_laws(spark, data_dir):
    out = jobs.kmeans_user_clusters(spark, f"{data_dir}/{SRC}").collect()
    feats = ("f_actions", "f_buys", "f_recency")
    clusters = {}
    for r in out:
        clusters.setdefault(r.cluster, []).append([r[f] for f in feats])
    assert sorted(clusters) == list(range(8))
    centres = {c: [sum(col) / len(pts) for col in zip(*pts)] for c, pts in clusters.items()}
    for r in out:
        p = [r[f] for f in feats]
        own = math.dist(p, centres[r.cluster])
        assert all(own <= math.dist(p, c) + 1e-6 for c in centres.values())
