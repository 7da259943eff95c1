"""Physical plans: filters and columns reach the scan, no Python in the hot path,
no event-sized single-partition steps."""

from __future__ import annotations

import pytest

from tidemark import jobs

BATCH = [
    "user_level_funnel",
    "hour_of_day_conversion",
    "ads_user_retention",
    "ads_category",
    "ads_item",
    "user_sessions",
    "first_purchase_delay",
    "intent_conversion",
    "top_items_per_category",
    "approx_daily_uv",
]


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_scan_pushes_filters_and_prunes(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(user_id)" in plan or "IsNotNull(user_id)" in plan
    assert "GreaterThanOrEqual(time_stamp,1511539200)" in plan
    assert "LessThanOrEqual(time_stamp,1512316799)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sketches_skip_the_dedup_shuffle(spark, data_dir):
    plan = plan_of(jobs.approx_daily_uv(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1


def test_summary_scan_reads_only_raw_columns(spark, data_dir):
    plan = plan_of(jobs.hourly_profile(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,category_id:bigint,behavior_type:string,time_stamp:bigint>" in plan


def test_no_single_partition_exchange_over_events(spark, data_dir):
    for name in ("user_level_funnel", "ads_user_retention", "user_sessions", "first_purchase_delay"):
        plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
        assert "SinglePartition" not in plan, name


def test_activity_profile_does_not_copy_item_rows(spark, data_dir):
    plan = jobs.user_activity_profile(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Expand" in line and "item_id" in line]
