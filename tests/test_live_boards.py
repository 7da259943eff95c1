"""The live revenue board and the cart reminders do not depend on how the feed is cut up."""

from __future__ import annotations

import datetime as dt
from tidemark import schemas
from tidemark.config import DEFAULT_CONFIG as CFG
from tidemark.streaming import sales


def test_hours_are_summed_by_many_tasks(spark, scratch, monkeypatch):
    seen = []
    keep = sales.storage.replace_table

    def replace_table(hours, path):
        seen.append(hours._jdf.queryExecution().executedPlan().toString())
        return keep(hours, path)

    monkeypatch.setattr(sales.storage, "replace_table", replace_table)
    spark.createDataFrame([(1, 2, 3, "buy", CFG.epoch_lo, dt.datetime(2017, 11, 25))], schemas.FEED).write.parquet(f"{scratch}/feed")
    prices = spark.createDataFrame([(2, CFG.epoch_lo, 50)], "item_id long, valid_from long, price_cents long")
    sales.run_board(spark, f"{scratch}/feed", prices, CFG, f"{scratch}/sales")
    assert [r.day_gmv_cents for r in sales.read_board(spark, f"{scratch}/sales").collect()] == [50]
    assert seen and not any("Coalesce" in plan for plan in seen)
