"""Daily traffic without suspected crawlers, on hand-built user-day rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tests.helpers import normalise
from tidemark import jobs
from tidemark.config import DEFAULT_CONFIG as CFG
from tidemark.operators.traffic import crawler_excluded_daily_trend

D1, D2, D3 = dt.date(2017, 11, 25), dt.date(2017, 11, 26), dt.date(2017, 11, 27)
SCHEMA = "user_id long, event_date date, pv_cnt long, cart_cnt long, fav_cnt long, buy_cnt long, behavior_cnt long"


def brute_force(rows, threshold):
    peak = defaultdict(int)
    for u, _, pv, *_ in rows:
        peak[u] = max(peak[u], pv)
    acc = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for u, d, pv, _, _, buy, _ in rows:
        keep = peak[u] < threshold
        a = acc[d]
        a[0] += 1
        a[1] += keep
        a[2] += pv
        a[3] += pv if keep else 0
        a[4] += buy
        a[5] += buy if keep else 0

    def rate(x, y):
        return None if y == 0 else (20000 * x + y) // (2 * y) / 10000

    return [
        (d, *a, rate(a[4], a[2]), rate(a[5], a[3]), rate(a[2] - a[3], a[2]))
        for d, a in acc.items()
    ]


def test_flagged_users_leave_every_day(spark):
    rows = [
        (1, D1, 10, 0, 0, 1, 11),  # at the limit on D1, quiet on D2: both days excluded
        (1, D2, 2, 0, 0, 0, 2),
        (2, D1, 9, 1, 0, 2, 12),  # one view below the limit: kept
        (3, D2, 3, 0, 1, 1, 5),
        (4, D3, 0, 2, 0, 0, 2),  # a day with carts only: rates are NULL
    ]
    got = crawler_excluded_daily_trend(spark.createDataFrame(rows, SCHEMA), threshold=10)
    assert got.columns == [
        "event_date", "dau_total", "dau_excl", "pv_total", "pv_excl", "buy_total", "buy_excl",
        "conversion_rate", "conversion_rate_excl", "crawler_pv_share",
    ]
    assert normalise(tuple(r) for r in got.collect()) == normalise(brute_force(rows, 10))


def test_copies_of_views_do_not_make_a_crawler(spark, scratch):
    views = spark.range(1000).selectExpr("1L as user_id", "id as item_id").union(
        spark.range(1000).selectExpr("2L as user_id", "greatest(id, 1L) as item_id")
    )
    log = views.selectExpr("*", "5L as category_id", "'pv' as behavior_type", f"{CFG.epoch_lo}L as time_stamp")
    log.write.parquet(f"{scratch}/behavior_log.parquet")
    found = jobs.suspect_crawler_users(spark, scratch)
    # Other users' events are left out before copies are dropped, which shuffles what it reads.
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.select("user_id", "max_daily_pv", "total_events").collect()] == [(1, 1000, 1000)]
