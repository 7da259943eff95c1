"""Build the warehouse: fact table, seven summaries, eight published reports.

Every stored table is replaced whole through ``storage.replace_table``, so a
rerun over the same input replaces earlier output instead of appending to
it, and readers never see a table missing or half written. Reports are
views over the stored summaries, computed when read.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import WarehouseConfig
from tidemark.operators import clean, reports, summaries
from tidemark.plans import storage, views

log = logging.getLogger(__name__)

FACT_TABLE = "dwd_user_behavior_detail"
SUMMARY_TABLES = (
    "dws_user_day",
    "dws_global_day",
    "dws_item_day",
    "dws_category_day",
    "dws_hour_day",
    "dws_user_lifecycle",
    "dws_user_retention_base",
)
REPORT_VIEWS = (
    "ads_global_trend",
    "ads_user_retention",
    "ads_behavior_trend",
    "ads_conversion_funnel",
    "ads_user_rfm_model",
    "ads_user_source",
    "ads_category",
    "ads_item",
)


def summary_plans(events: DataFrame) -> dict[str, DataFrame]:
    """Lazy plans of the seven summaries over clean events (or the fact table)."""
    user_day = summaries.dws_user_day(events)
    return {
        "dws_user_day": user_day,
        "dws_global_day": summaries.dws_global_day(user_day),
        "dws_item_day": summaries.dws_item_day(events),
        "dws_category_day": summaries.dws_category_day(events),
        "dws_hour_day": summaries.dws_hour_day(events),
        "dws_user_lifecycle": summaries.dws_user_lifecycle(user_day),
        "dws_user_retention_base": summaries.dws_user_retention_base(user_day),
    }


def report_plans(tables: dict[str, DataFrame], cfg: WarehouseConfig) -> dict[str, DataFrame]:
    """Lazy plans of the eight reports over the summaries."""
    lifecycle = tables["dws_user_lifecycle"]
    global_day = tables["dws_global_day"]
    scores = reports.rfm_scores(lifecycle, cfg.as_of, cfg.recent_days)
    return {
        "ads_global_trend": reports.ads_global_trend(global_day),
        "ads_user_retention": reports.ads_user_retention(
            tables["dws_user_retention_base"], cfg.end_date, cfg.retention_days
        ),
        "ads_behavior_trend": reports.ads_behavior_trend(global_day),
        "ads_conversion_funnel": reports.ads_conversion_funnel(global_day),
        "ads_user_rfm_model": reports.ads_user_rfm_model(reports.rfm_segments(scores)),
        "ads_user_source": reports.ads_user_source(reports.user_tenure(lifecycle, cfg.cutoff)),
        "ads_category": reports.ads_category(tables["dws_category_day"]),
        "ads_item": reports.ads_item(tables["dws_item_day"], cfg.top_k),
    }


def write_fact(raw: DataFrame, cfg: WarehouseConfig, root: str) -> str:
    """Replace the fact table, partitioned by event date; returns its folder."""
    return storage.replace_table(
        clean.fact_table(raw, cfg), f"{root}/{FACT_TABLE}", partition_by=("event_date",)
    )


def refresh_summaries(
    spark: SparkSession, fact: DataFrame, root: str, database: str | None = None
) -> dict[str, str]:
    """Replace the seven summaries from ``fact``; returns table -> committed folder.

    With ``database``, the views published there show the new summaries from now on.

    The user-day table is stored first, and the three tables derived from it
    read it back, so the fact table is scanned by four aggregates only.
    """
    plans = summary_plans(fact)
    paths = {"dws_user_day": storage.replace_table(plans["dws_user_day"], f"{root}/dws_user_day")}
    user_day = spark.read.parquet(paths["dws_user_day"])
    derived = {
        "dws_global_day": summaries.dws_global_day(user_day),
        "dws_user_lifecycle": summaries.dws_user_lifecycle(user_day),
        "dws_user_retention_base": summaries.dws_user_retention_base(user_day),
    }
    for name in SUMMARY_TABLES[1:]:
        plan = derived.get(name, plans[name])
        paths[name] = storage.replace_table(plan, f"{root}/{name}")
    if database is not None:
        views.point_tables(spark, paths, database)
    return paths


def publish_reports(
    spark: SparkSession,
    summary_paths: dict[str, str],
    cfg: WarehouseConfig,
    labels: Mapping[str, Mapping[str, str]] | None = None,
    database: str = views.DATABASE,
) -> None:
    """Register the eight reports as views over the stored summaries.

    ``labels`` optionally maps a view name to display names for its columns
    (for a BI tool); by default the views keep the plain column names.
    Republishing replaces the views. They read the summary tables of
    ``database``, so they follow each refresh that names it.
    """
    views.point_tables(spark, summary_paths, database)
    views.publish_session_views(spark, cfg, labels, database)


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each given table, as one lazy union."""
    out = None
    for name, df in tables.items():
        one = df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        out = one if out is None else out.unionByName(one)
    return out


def warehouse_build(
    spark: SparkSession, raw: DataFrame, cfg: WarehouseConfig, root: str
) -> DataFrame:
    """Build every layer from the raw log; returns rows per built table.

    Steps: the raw row count as a load check; the fact table, partitioned by
    event date, written once and read back; the seven summaries; the eight
    report views. Running it again over the same input replaces everything.
    """
    loaded = raw.count()
    log.info("load check: %d raw rows", loaded)
    fact_path = write_fact(raw, cfg, root)
    fact = spark.read.parquet(fact_path)
    summary_paths = refresh_summaries(spark, fact, root)
    publish_reports(spark, summary_paths, cfg)
    tables = {FACT_TABLE: fact}
    tables.update({n: spark.read.parquet(p) for n, p in summary_paths.items()})
    tables.update({n: spark.table(n) for n in REPORT_VIEWS})
    return row_counts(spark, tables)


def view_columns(spark: SparkSession, names=REPORT_VIEWS) -> DataFrame:
    """``(view_name, position, column_name)`` of published views, from the catalog."""
    rows = [
        (name, pos, col)
        for name in names
        for pos, col in enumerate(spark.table(name).columns, start=1)
    ]
    return spark.createDataFrame(rows, "view_name string, position int, column_name string")
