"""Reruns, merges and upserts: nothing doubled, ids kept, readers see whole tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tidemark import schemas
from tidemark.config import DEFAULT_CONFIG as CFG
from tidemark.operators import clean, summaries
from tidemark.plans import incremental, storage, views, warehouse
from tidemark.sources import read_behavior_log, read_log_lines
from tidemark.schemas import FACT_COLUMNS


def test_warehouse_rerun_replaces(spark, data_dir, scratch):
    log = read_behavior_log(spark, f"{data_dir}/sf0.001/behavior_log.parquet")
    first = sorted(warehouse.warehouse_build(spark, log, CFG, scratch).collect())
    second = sorted(warehouse.warehouse_build(spark, log, CFG, scratch).collect())
    assert first == second
    counts = dict(first)
    assert len(counts) == 16
    user_day = storage.read_table(spark, f"{scratch}/dws_user_day")
    assert counts[warehouse.FACT_TABLE] == user_day.select(F.sum("behavior_cnt")).first()[0]
    assert counts["dws_user_retention_base"] == counts["dws_user_day"]
    assert spark.table("ads_item").count() == counts["ads_item"]


def test_replace_table_keeps_old_version_readable(spark, scratch):
    table = f"{scratch}/t"
    first = storage.replace_table(spark.range(3), table)
    second = storage.replace_table(spark.range(5), table)
    assert storage.current_path(spark, table) == second
    assert spark.read.parquet(first).count() == 3
    assert storage.read_table(spark, table).count() == 5


def test_append_batch_is_idempotent(spark, scratch):
    table = f"{scratch}/b"
    assert storage.append_batch(spark.range(4), table, "x1")
    assert not storage.append_batch(spark.range(9), table, "x1")
    assert storage.read_batches(spark, table).count() == 4


def _fact_keys(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS[1:]).collect())


def test_merge_is_rerunnable_and_keeps_ids(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    fact_table = f"{scratch}/fact"
    log = read_behavior_log(spark, f"{src}/behavior_log.parquet")
    lines = read_log_lines(spark, f"{src}/log_lines.parquet")
    incremental.create_fact(log, CFG, fact_table)
    before = {tuple(r)[1:]: r.id for r in incremental.read_fact(spark, fact_table).collect()}
    delivery = incremental.load_delivery(lines)
    batch = incremental.delivery_id(lines)
    assert incremental.merge_delivery(spark, delivery, CFG, fact_table, batch)
    merged = incremental.read_fact(spark, fact_table)
    after = {tuple(r)[1:]: r.id for r in merged.collect()}
    for key, old_id in before.items():
        assert after[key] == old_id
    new_ids = [i for k, i in after.items() if k not in before]
    assert new_ids and min(new_ids) > max(before.values())
    assert merged.select("id").distinct().count() == merged.count()
    both = log.select(*clean.RAW_COLUMNS).unionByName(delivery.select(*clean.RAW_COLUMNS))
    assert _fact_keys(merged) == _fact_keys(clean.fact_table(both, CFG))
    # A rerun under the same id, and a restart under another id, add nothing.
    assert not incremental.merge_delivery(spark, delivery, CFG, fact_table, batch)
    incremental.merge_delivery(spark, delivery, CFG, fact_table, "drestart")
    assert sorted(incremental.read_fact(spark, fact_table).collect()) == sorted(merged.collect())


def test_upserts_touch_only_affected_rows(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    fact_table, ud_table, lc_table = (f"{scratch}/{n}" for n in ("fact", "ud", "lc"))
    log = read_behavior_log(spark, f"{src}/behavior_log.parquet")
    lines = read_log_lines(spark, f"{src}/log_lines.parquet")
    incremental.create_fact(log, CFG, fact_table)
    incremental.create_user_day(clean.events(log, CFG), ud_table)
    storage.replace_table(summaries.dws_user_lifecycle(incremental.read_user_day(spark, ud_table)), lc_table)
    old_ud = {(r.user_id, r.event_date): r for r in incremental.read_user_day(spark, ud_table).collect()}
    delivery = incremental.load_delivery(lines)
    incremental.merge_delivery(spark, delivery, CFG, fact_table, incremental.delivery_id(lines))
    for _ in range(2):
        incremental.upsert_user_day(spark, delivery, CFG, fact_table, ud_table)
        incremental.upsert_lifecycle(spark, delivery, CFG, ud_table, lc_table)
    both = log.select(*clean.RAW_COLUMNS).unionByName(delivery.select(*clean.RAW_COLUMNS))
    expected_ud = summaries.dws_user_day(clean.events(both, CFG))
    got_ud = incremental.read_user_day(spark, ud_table)
    assert sorted(got_ud.collect()) == sorted(expected_ud.collect())
    expected_lc = summaries.dws_user_lifecycle(expected_ud)
    assert sorted(storage.read_table(spark, lc_table).collect()) == sorted(expected_lc.collect())
    touched = {
        (r.user_id, r.event_date)
        for r in clean.events(delivery, CFG).select("user_id", "event_date").distinct().collect()
    }
    for r in got_ud.collect():
        if (r.user_id, r.event_date) not in touched:
            assert old_ud[(r.user_id, r.event_date)] == r


def test_publish_with_display_labels(spark, data_dir, scratch):
    log = read_behavior_log(spark, f"{data_dir}/sf0.001/behavior_log.parquet")
    fact = spark.read.parquet(warehouse.write_fact(log, CFG, scratch))
    paths = warehouse.refresh_summaries(spark, fact, scratch)
    warehouse.publish_reports(spark, paths, CFG, {"ads_item": {"buy_share": "Share of buys"}})
    assert spark.table("ads_item").columns == ["item_id", "pv_cnt", "buy_cnt", "Share of buys"]
    warehouse.publish_reports(spark, paths, CFG)
    assert spark.table("ads_item").columns[-1] == "buy_share"


def test_stopped_write_leaves_nothing_behind(spark, scratch, monkeypatch):
    table = f"{scratch}/days"
    rows = lambda *users: spark.createDataFrame([(u, d) for u, d in users], "user long, day int")
    storage.commit_partitions(rows((1, 1), (2, 2)), table, "day", 1)
    claim = storage._Files.claim

    def stop_at_marker(files, src, dst):
        if "_commits" in dst:
            raise KeyboardInterrupt
        return claim(files, src, dst)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage._Files, "claim", stop_at_marker)
        storage.commit_partitions(rows((7, 1)), table, "day", 2)
    read = lambda: {tuple(r) for r in storage.read_partitioned(spark, table, "day", rows().schema).collect()}
    assert read() == {(1, 1), (2, 2)}
    assert storage.commit_partitions(rows((1, 1), (99, 1)), table, "day", 2)
    assert read() == {(1, 1), (99, 1), (2, 2)}


def test_second_writer_of_a_version_loses_no_rows(spark, scratch, monkeypatch):
    table = f"{scratch}/t"
    storage.replace_table(spark.range(3), table)
    stale = storage._versions
    seen = []

    def late(files, name):
        """Versions as another writer saw them before the first commit."""
        seen.append(1)
        return [] if len(seen) == 1 else stale(files, name)

    with monkeypatch.context() as patch:
        patch.setattr(storage, "_versions", late)
        assert storage.replace_table(spark.range(9), table).endswith("v=2")
    assert storage.read_table(spark, table).count() == 9
    assert spark.read.parquet(f"{table}/v=1").count() == 3


def test_reused_file_name_with_new_lines_is_merged(spark, data_dir, scratch):
    log = read_behavior_log(spark, f"{data_dir}/sf0.001/behavior_log.parquet")
    incremental.create_fact(log, CFG, f"{scratch}/fact")
    line = "999999,1,1,pv,{}"
    for last in (1, 2):
        rows = [("in/a.csv", n, line.format(1511539200 + n)) for n in range(1, last + 1)]
        lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
        delivery = incremental.load_delivery(lines)
        assert incremental.merge_delivery(spark, delivery, CFG, f"{scratch}/fact", incremental.delivery_id(lines))
    assert incremental.read_fact(spark, f"{scratch}/fact").where("user_id = 999999").count() == 2


def test_views_follow_a_refresh_in_every_session(spark, data_dir, scratch):
    database = "views_under_test"
    log = read_behavior_log(spark, f"{data_dir}/odd/behavior_log.parquet")
    reader = spark.newSession()
    for share in (log.where("user_id % 2 = 0"), log):
        fact = spark.read.parquet(warehouse.write_fact(share, CFG, scratch))
        paths = warehouse.refresh_summaries(spark, fact, scratch, database)
        if share is not log:
            views.publish_session_views(spark, CFG, database=database)
            views.publish_views(spark, CFG, database)
        reports = warehouse.report_plans({n: spark.read.parquet(p) for n, p in paths.items()}, CFG)
        for name, report in reports.items():
            assert spark.table(name).columns == report.columns
            assert rows_of(spark.table(name)) == rows_of(report), name
            shown = rows_of(reader.table(f"{database}.{name}"))
            if name in ("ads_conversion_funnel", "ads_user_rfm_model", "ads_user_source"):
                shown, report = ([r[1:] for r in rows] for rows in (shown, rows_of(report)))
                assert sorted(shown, key=str) == sorted(report, key=str), name
            else:
                assert shown == rows_of(report), name


def test_refreshed_warehouse_equals_a_rebuilt_one(spark, data_dir, scratch):
    src = f"{data_dir}/odd"
    log = read_behavior_log(spark, f"{src}/behavior_log.parquet")
    # The delivery holds events of three days only.
    rows = log.where("time_stamp between 1511539200 and 1511539200 + 3 * 86400 - 1")
    start = log.exceptAll(rows.where("user_id % 3 = 0"))
    fact_table = f"{scratch}/fact"
    incremental.create_fact(start, CFG, fact_table)
    incremental.refresh_days(spark, fact_table, scratch)
    untouched = f"{scratch}/by_day/dws_item_day/event_date=2017-11-30"
    before = spark.read.parquet(untouched).inputFiles()
    days = incremental.delivered_days(rows, CFG)
    assert len(days) == 3
    for _ in range(2):
        incremental.merge_delivery(spark, rows, CFG, fact_table, "d1")
        paths = incremental.refresh_days(spark, fact_table, scratch, days)
    assert spark.read.parquet(untouched).inputFiles() == before
    for name, plan in warehouse.summary_plans(clean.events(log, CFG)).items():
        assert rows_of(spark.read.parquet(paths[name]).select(*plan.columns)) == rows_of(plan), name


def test_delivery_merged_during_an_upsert_is_counted(spark, scratch, monkeypatch):
    raw = lambda *users: spark.createDataFrame([(u, 1, 1, "pv", CFG.epoch_lo) for u in users], "user_id long, item_id long, category_id long, behavior_type string, time_stamp long")
    fact_table, table = f"{scratch}/fact", f"{scratch}/user_day"
    incremental.create_fact(raw(1), CFG, fact_table)
    incremental.create_user_day(clean.events(raw(1), CFG), table)
    incremental.merge_delivery(spark, raw(2), CFG, fact_table, "d2")
    write = incremental.overwrite_days
    other = iter([raw(3)])

    def interrupted(rows, *args):
        """Another writer merges and stores its delivery while this one computes."""
        for delivery in other:
            incremental.merge_delivery(spark, delivery, CFG, fact_table, "d3")
        write(rows, *args)

    monkeypatch.setattr(incremental, "overwrite_days", interrupted)
    incremental.upsert_user_day(spark, raw(2), CFG, fact_table, table)
    assert {r.user_id for r in incremental.read_user_day(spark, table).collect()} == {1, 2, 3}


def test_stored_events_are_not_sorted_to_find_new_ones(spark, scratch):
    def log(*items):
        return spark.createDataFrame([(1, item, 3, "pv", CFG.epoch_lo) for item in items], schemas.RAW_LOG)

    incremental.create_fact(log(1, 2), CFG, f"{scratch}/fact")
    new = incremental.new_events(spark, log(2, 3, 3), CFG, f"{scratch}/fact")
    assert "ShuffledHashJoin" in new._jdf.queryExecution().executedPlan().toString()
    assert [r.item_id for r in new.collect()] == [3]
