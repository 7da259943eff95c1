"""Cleaning, CSV parsing and load checks on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import normalise
from tidemark import schemas
from tidemark.config import DEFAULT_CONFIG as CFG
from tidemark.functions import ratio
from tidemark.operators import clean, quality
from tidemark.sources.csv_text import delivery_counts, parse_log_lines, rejected_log_lines

LO, HI = CFG.epoch_lo, CFG.epoch_hi


def raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_LOG)


def test_window_bounds_are_local_days():
    assert (LO, HI) == (1511539200, 1512316799)


def test_ratio_rounds_half_up_and_guards_zero(spark):
    rows = [(57, 800), (1, 0), (None, 3), (1, 3), (2, 3), (5, 40000), (15, 40000), (0, 7), (9, 4)]
    got = [
        r[0]
        for r in spark.createDataFrame(rows, "a long, b long")
        .select(ratio("a", "b"))
        .collect()
    ]
    assert got == [0.0713, None, None, 0.3333, 0.6667, 0.0001, 0.0004, 0.0, 2.25]


def test_clean_rules(spark):
    rows = [
        (1, 10, 100, "pv", LO),  # first second of the window
        (1, 10, 100, "PV", LO),  # same event in other case: one event
        (1, 10, 100, " pv", LO + 1),  # leading space: an unknown behaviour, kept
        (1, 10, 100, "buy", HI),  # last second
        (1, 10, 100, "buy", HI + 1),  # one second late
        (1, 10, 100, "cart", LO - 1),  # one second early
        (None, 10, 100, "pv", LO),
        (2, 11, 100, None, LO),
        (2, 11, 100, "ｐｖ", LO + 5),  # full-width letters stay unknown
        (2, 11, 100, "share", LO + 6),
        (2, 11, 100, "fav", LO + 7),
        (2, 11, 100, "fav", LO + 7),
    ]
    fact = clean.fact_table(raw(spark, rows), CFG)
    got = sorted(
        (r.user_id, r.behavior_type, r.event_hour, r.is_pv, r.is_buy, r.is_fav)
        for r in fact.collect()
    )
    assert got == sorted(
        [
            (1, "pv", 0, 1, 0, 0),
            (1, " pv", 0, 0, 0, 0),
            (1, "buy", 23, 0, 1, 0),
            (2, "ｐｖ", 0, 0, 0, 0),
            (2, "share", 0, 0, 0, 0),
            (2, "fav", 0, 0, 0, 1),
        ]
    )
    assert fact.select("id").distinct().count() == fact.count()
    days = {r.event_date for r in fact.collect()}
    assert days == {dt.date(2017, 11, 25), dt.date(2017, 12, 3)}


def test_local_time_ignores_session_zone(spark):
    df = raw(spark, [(1, 1, 1, "pv", 1511539200 + 3600 * 15 + 59)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(tuple(clean.events(df, CFG).select("event_time", "event_date", "event_hour").first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(set(results)) == 1
    assert results[0][2] == 15


def test_quarantine_and_report_account_for_every_row(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/odd/behavior_log.parquet")
    kept = clean.events(log, CFG).count()
    rejected = quality.quarantine(log, CFG)
    assert kept + rejected.count() == log.count()
    report = {r.check: r.row_count for r in quality.quality_report(log, CFG).collect()}
    assert len(report) == 11
    assert report["clean"] == kept
    assert report["incomplete"] + report["outside_window"] + report["duplicate"] + report["clean"] == report["total_rows"]
    for c in ("user_id", "item_id", "category_id", "behavior_type", "time_stamp"):
        assert report[f"null_{c}"] <= report["incomplete"]
    by_reason = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert by_reason["duplicate"] == report["duplicate"]


def test_prefix_sample_whole_table_equals_fact(spark, data_dir):
    path = f"{data_dir}/sf0.001/behavior_log.parquet"
    log = spark.read.parquet(path)
    cols = [c for c in schemas.FACT_COLUMNS if c != "id"]
    whole = quality.prefix_sample(spark, path, 10**9, CFG).select(*cols)
    assert sorted(whole.collect()) == sorted(clean.fact_table(log, CFG).select(*cols).collect())
    first = quality.prefix_sample(spark, path, 100, CFG)
    head = spark.createDataFrame(log.take(100), schemas.RAW_LOG)
    assert sorted(first.select(*cols).collect()) == sorted(clean.fact_table(head, CFG).select(*cols).collect())


def test_csv_lines(spark):
    # Made-up delivery lines covering each malformation the loader must handle.
    lines = [
        ("f1.csv", 1, "user_id,item_id,category_id,behavior_type,time_stamp"),
        ("f1.csv", 2, "1,2,3,pv,1511539200"),
        ("f1.csv", 3, "1,2,3,pv,1511539200\r"),
        ("f1.csv", 4, ""),
        ("f1.csv", 5, "\r"),
        ("f1.csv", 6, "1,2,3,pv"),
        ("f1.csv", 7, "1,2,3,pv,1511539200,9"),
        ("f1.csv", 8, "\\N,x,12a,\"pv\",1.0"),
        ("f1.csv", 9, ",NaN,-5,,99999999999999999999"),
        ("f1.csv", 10, "１,2,3, buy ,1511539201\r\r"),
    ]
    df = spark.createDataFrame(lines, schemas.LOG_LINES)
    loaded = {r.line_no: tuple(r)[2:] for r in parse_log_lines(df).collect()}
    assert loaded == {
        1: (None, None, None, "behavior_type", None),
        2: (1, 2, 3, "pv", 1511539200),
        3: (1, 2, 3, "pv", 1511539200),
        8: (None, None, None, '"pv"', None),
        9: (None, None, -5, None, None),
        10: (None, 2, 3, " buy ", None),
    }
    rejected = {r.line_no: r.reason for r in rejected_log_lines(df).collect()}
    assert rejected == {4: "blank", 5: "blank", 6: "field_count", 7: "field_count"}
    counts = delivery_counts(df).first()
    assert (counts["lines"], counts["rejected"], counts["loaded"]) == (10, 4, 6)


def test_duplicates_and_repartitioning_change_nothing(spark, data_dir):
    from tidemark.plans.warehouse import report_plans, summary_plans

    log = spark.read.parquet(f"{data_dir}/sf0.001/behavior_log.parquet")
    doubled = log.unionByName(log).repartition(7, F.rand(seed=3))

    def reports_of(df):
        out = report_plans(summary_plans(clean.events(df, CFG)), CFG)
        return {k: sorted(v.collect()) for k, v in out.items()}

    assert reports_of(log) == reports_of(doubled)


def test_csv_files_read_like_delivered_lines(spark, scratch):
    from tidemark.sources.csv_text import read_csv_deliveries

    # Made-up delivery file with a header, a short line, a bad id and a CRLF ending.
    text = (
        "user_id,item_id,category_id,behavior_type,time_stamp\n"
        "1,2,3,pv,1511539200\n"
        "4,5,6,buy\n"
        "x,8,9,cart,1511539300\r\n"
        "10,11,12,\\N,1511539400\n"
    )
    with open(f"{scratch}/delivery_0001.csv", "w", newline="") as fh:
        fh.write(text)
    loaded, rejected = read_csv_deliveries(spark, scratch)
    rows = normalise(tuple(r)[2:] for r in loaded.collect())
    assert rows == normalise(
        [
            (None, None, None, "behavior_type", None),
            (1, 2, 3, "pv", 1511539200),
            (None, 8, 9, "cart", 1511539300),
            (10, 11, 12, None, 1511539400),
        ]
    )
    assert [r.line for r in rejected.collect()] == ["4,5,6,buy"]


def test_lines_of_split_files_are_numbered(spark, scratch):
    from tidemark.sources import read_text_lines

    for name, count in (("a", 5000), ("b", 3)):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.writelines(f"{name}{n}\n" for n in range(1, count + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_lines(spark, scratch)
        assert spark.read.text(scratch).rdd.getNumPartitions() > 2
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 5003 and all(int(r.line[1:]) == r.line_no and r.file_name.endswith(f"{r.line[0]}.csv") for r in rows)


def test_surplus_copies_span_chunks_and_case_variants(spark):
    from collections import Counter

    from tidemark.operators.quality import surplus_copies

    rows = (
        [(1, "pv")] * 9000  # a hot group of exact copies, larger than two chunks
        + [(2, "Buy"), (2, "buy"), (2, "BUY"), (2, "buy")]  # copies differing only in case
        + [(3, "cart")]  # a group of one: no surplus
    )
    df = spark.createDataFrame(rows, "k long, v string").withColumn("_low", F.lower("v"))
    got = Counter(tuple(r) for r in surplus_copies(df, ["k", "_low"], ["v"]).select("k", "v").collect())
    assert got == Counter({(1, "pv"): 8999, (2, "buy"): 2, (2, "Buy"): 1})
