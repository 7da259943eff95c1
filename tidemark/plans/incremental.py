"""Merge new CSV deliveries into the stored fact table and summaries.

The fact table is a set of committed batches (``batch=<id>/event_date=...``).
A delivery becomes one batch holding only events not already stored, so the
table stays one row per distinct clean event. Reruns and restarts are safe:

* a committed batch is never written again (``storage.append_batch``);
* a batch that was not committed left nothing visible, and the rerun
  recomputes it from the same inputs;
* the anti-join against stored events drops anything already merged, even
  under another batch id.

Summaries stored by day recompute the days the delivery touches, whole and from
the merged fact table, so rerunning them gives the same table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.config import WarehouseConfig
from tidemark.operators import clean, summaries
from tidemark.plans import storage
from tidemark.plans.warehouse import FACT_TABLE, SUMMARY_TABLES, publish_reports
from tidemark.schemas import (
    EVENT_KEY,
    FACT,
    FACT_COLUMNS,
    RAW_COLUMNS,
    USER_DAY,
    USER_DAY_COLUMNS,
)
from tidemark.sources.csv_text import delivery_counts, parse_log_lines, read_text_lines, rejected_log_lines

log = logging.getLogger(__name__)

FACT_BATCHES = StructType(FACT.fields + [StructField("batch", StringType())])


def load_delivery(
    lines: DataFrame, quarantine_table: str | None = None, loaded_table: str | None = None
) -> DataFrame:
    """Typed rows of a CSV delivery; rejected lines go to ``quarantine_table``.

    With ``loaded_table`` the typed rows are stored there and read back, so
    that the steps of a merge do not parse the text again.
    Logs loaded and rejected line counts, the load check of a delivery.
    """
    if quarantine_table is not None:
        storage.replace_table(rejected_log_lines(lines), quarantine_table)
    counts = delivery_counts(lines).first()
    log.info(
        "delivery: %d lines, %d rejected, %d loaded",
        counts["lines"],
        counts["rejected"],
        counts["loaded"],
    )
    rows = parse_log_lines(lines)
    if loaded_table is None:
        return rows
    return lines.sparkSession.read.schema(rows.schema).parquet(storage.replace_table(rows, loaded_table))


def delivery_id(lines: DataFrame) -> str:
    """A stable batch id for a delivery, from all its lines in any order.

    A delivery that reuses file names with other lines gets another id.
    """
    mark = F.xxhash64("file_name", "line_no", "line")
    content = lines.agg(
        F.count("*"), F.bit_xor(mark), F.sum(mark.cast("decimal(20,0)")), F.bit_xor(F.xxhash64("line", "file_name"))
    ).first()
    digest = hashlib.sha1(" ".join(map(str, content)).encode()).hexdigest()[:16]
    return f"d{digest}"


def read_fact(spark: SparkSession, fact_table: str) -> DataFrame:
    """The merged fact table: every committed batch, in fact-table columns."""
    return storage.read_batches(spark, fact_table, FACT_BATCHES).select(*FACT_COLUMNS)


def create_fact(raw: DataFrame, cfg: WarehouseConfig, fact_table: str, batch_id: str = "initial") -> None:
    """Start a batch-organised fact table from a raw log."""
    storage.append_batch(
        clean.fact_table(raw, cfg), fact_table, batch_id, partition_by=("event_date",)
    )


def new_events(spark: SparkSession, delivery_raw: DataFrame, cfg: WarehouseConfig, fact_table: str) -> DataFrame:
    """Clean events of a delivery that the fact table does not hold yet.

    Only the stored days that the delivery touches are read: at most one
    value per day of the window is collected to name their folders.
    """
    fresh = clean.events(delivery_raw.select(*RAW_COLUMNS), cfg)
    days = [r["event_date"] for r in fresh.select("event_date").distinct().collect()]
    stored = read_fact(spark, fact_table).where(F.col("event_date").isin(days)).select(*EVENT_KEY)
    # The delivery is hashed, being the smaller side as a rule, so stored events pass by unsorted.
    repeats = stored.join(fresh.select(*EVENT_KEY).hint("shuffle_hash"), [*EVENT_KEY], "left_semi")
    return fresh.join(repeats, [*EVENT_KEY], "left_anti")


def merge_delivery(
    spark: SparkSession,
    delivery_raw: DataFrame,
    cfg: WarehouseConfig,
    fact_table: str,
    batch_id: str,
) -> bool:
    """Append the delivery's new events as batch ``batch_id``; True if committed now.

    New ids start above the largest stored id.
    """
    if batch_id in storage.batches(spark, fact_table):
        return False
    fresh = new_events(spark, delivery_raw, cfg, fact_table)
    start = read_fact(spark, fact_table).select(F.coalesce(F.max("id") + 1, F.lit(0))).scalar()
    rows = clean.assign_event_id(fresh, start).select(*FACT_COLUMNS)
    return storage.append_batch(rows, fact_table, batch_id, partition_by=("event_date",))


def overwrite_days(rows: DataFrame, table: str, day: str = "event_date") -> None:
    """Replace the days that ``rows`` hold in a table partitioned by ``day``; other days are not touched."""
    (
        rows.hint("rebalance", day)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day)
        .parquet(table)
    )


def create_user_day(events: DataFrame, user_day_table: str) -> None:
    """Store the user-day summary partitioned by day."""
    overwrite_days(summaries.dws_user_day(events), user_day_table)


def read_user_day(spark: SparkSession, user_day_table: str) -> DataFrame:
    """The current user-day summary."""
    return spark.read.schema(USER_DAY).parquet(user_day_table).select(*USER_DAY_COLUMNS)


def delivered_days(delivery_raw: DataFrame, cfg: WarehouseConfig) -> list[dt.date]:
    """Days with a clean event in a delivery: at most the days of the window."""
    days = clean.valid_events(delivery_raw.select(*RAW_COLUMNS), cfg).select("event_date").distinct()
    return sorted(r["event_date"] for r in days.collect())


def upsert_user_day(
    spark: SparkSession,
    delivery_raw: DataFrame,
    cfg: WarehouseConfig,
    fact_table: str,
    user_day_table: str,
) -> None:
    """Recompute the days a delivery touches from the merged fact table, reading only these days."""
    days = delivered_days(delivery_raw, cfg)
    _while_merging(
        spark,
        fact_table,
        lambda fact: overwrite_days(summaries.dws_user_day(fact.where(F.col("event_date").isin(days))), user_day_table),
    )


def _while_merging(spark: SparkSession, fact_table: str, recompute: Callable[[DataFrame], None]) -> None:
    """``recompute`` from the fact table, again if another delivery was merged meanwhile.

    So of two writers, the one that ends last has seen both deliveries.
    """
    done = None
    while done != (merged := storage.batches(spark, fact_table)):
        recompute(read_fact(spark, fact_table))
        done = merged


def refresh_days(
    spark: SparkSession, fact_table: str, root: str, days: list[dt.date] | None = None
) -> dict[str, str]:
    """Bring the seven summaries under ``root`` up to date with the fact table; returns their folders.

    ``days`` are those that changed (all if None). Six summaries are stored by
    day: only changed days are read from the fact table and replaced. The
    per-user lifecycle follows from the user-day summary. Everything is
    recomputed from what is merged, so a rerun or a restart gives the same tables.
    """
    paths = {name: f"{root}/by_day/{name}" for name in SUMMARY_TABLES}

    def recompute(fact: DataFrame) -> None:
        def changed(rows: DataFrame) -> DataFrame:
            return rows if days is None else rows.where(F.col("event_date").isin(days))

        fact = changed(fact)
        create_user_day(fact, paths["dws_user_day"])
        user_day = read_user_day(spark, paths["dws_user_day"])
        overwrite_days(summaries.dws_global_day(changed(user_day)), paths["dws_global_day"])
        overwrite_days(summaries.dws_item_day(fact), paths["dws_item_day"])
        overwrite_days(summaries.dws_category_day(fact), paths["dws_category_day"])
        overwrite_days(summaries.dws_hour_day(fact), paths["dws_hour_day"])
        overwrite_days(
            summaries.dws_user_retention_base(changed(user_day)), paths["dws_user_retention_base"], "login_date"
        )
        paths["dws_user_lifecycle"] = storage.replace_table(
            summaries.dws_user_lifecycle(user_day), f"{root}/by_day/dws_user_lifecycle"
        )

    _while_merging(spark, fact_table, recompute)
    return paths


def changed_figures(spark: SparkSession, fact_table: str, user_day_table: str, batch_id: str) -> DataFrame:
    """Per day, clean events, active users and purchases before and after the delivery ``batch_id``.

    Days without new events are the same before and after, and come from the
    user-day summary; the fact table is read for the others only.
    """
    fact = storage.read_batches(spark, fact_table, FACT_BATCHES)
    new = fact.where(F.col("batch") == batch_id).select("event_date").distinct()
    days = [r["event_date"] for r in new.collect()]

    def figures(user_day: DataFrame, when: str) -> DataFrame:
        return user_day.groupBy("event_date").agg(
            F.sum("behavior_cnt").alias(f"events_{when}"),
            F.count("*").alias(f"dau_{when}"),
            F.sum("buy_cnt").alias(f"buys_{when}"),
        )

    after = read_user_day(spark, user_day_table)
    touched = fact.where(F.col("event_date").isin(days) & (F.col("batch") != batch_id))
    before = after.where(~F.col("event_date").isin(days)).unionByName(summaries.dws_user_day(touched))
    both = figures(after, "after").join(figures(before, "before"), "event_date", "left")
    kinds = ("events", "dau", "buys")
    return both.select(
        "event_date",
        *[c for kind in kinds for c in (F.coalesce(f"{kind}_before", F.lit(0)).alias(f"{kind}_before"), f"{kind}_after")],
    )


def upsert_lifecycle(
    spark: SparkSession,
    delivery_raw: DataFrame,
    cfg: WarehouseConfig,
    user_day_table: str,
    lifecycle_table: str,
) -> str:
    """Recompute the lifecycle of users a delivery touches from the user-day table."""
    touched = clean.events(delivery_raw.select(*RAW_COLUMNS), cfg).select("user_id").distinct()
    user_day = read_user_day(spark, user_day_table)
    recomputed = summaries.dws_user_lifecycle(user_day.join(touched, "user_id", "left_semi"))
    old = storage.read_table(spark, lifecycle_table)
    kept = old.join(touched, "user_id", "left_anti")
    return storage.replace_table(kept.unionByName(recomputed), lifecycle_table)


def file_ledger(lines: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Per delivered file, what became of its lines; the last four counts add up to ``line_cnt``.

    ``invalid_cnt`` are loaded rows that cleaning rejects. An event counts as new
    in the first file, by name, that holds it, and as a repeat everywhere else.
    """
    loaded = parse_log_lines(lines)
    valid = clean.complete() & clean.in_window(cfg)
    event = [c for c in RAW_COLUMNS if c != "behavior_type"]
    first = (
        loaded.where(valid)
        .groupBy(*event, clean.normalized_behavior().alias("behavior_type"))
        .agg(F.min("file_name").alias("file_name"))
    )
    parts = [
        lines.groupBy("file_name").agg(F.count("*").alias("line_cnt")),
        rejected_log_lines(lines).groupBy("file_name").agg(F.count("*").alias("rejected_cnt")),
        loaded.where(~valid).groupBy("file_name").agg(F.count("*").alias("invalid_cnt")),
        first.groupBy("file_name").agg(F.count("*").alias("new_event_cnt")),
    ]
    counts = reduce(lambda one, other: one.join(other, "file_name", "left"), parts).fillna(0)
    repeats = F.col("line_cnt") - F.col("rejected_cnt") - F.col("invalid_cnt") - F.col("new_event_cnt")
    return counts.withColumn("repeat_cnt", repeats)


def load_files(spark: SparkSession, path: str, cfg: WarehouseConfig, root: str) -> DataFrame:
    """Bring the warehouse under ``root`` up to date with the CSV files under ``path``; returns their ledger.

    The first call builds it. Files loaded before add nothing; files with new
    content add their new events, whatever their name. Rejected lines are stored
    with file and line number, and the eight reports show the new state.
    """
    lines = read_text_lines(spark, path)
    lines = spark.read.schema(lines.schema).parquet(storage.replace_table(lines, f"{root}/lines"))
    fact_table = f"{root}/{FACT_TABLE}"
    delivery = load_delivery(lines, f"{root}/csv_rejected", f"{root}/csv_loaded")
    if not storage.batches(spark, fact_table):
        create_fact(delivery.select(*RAW_COLUMNS), cfg, fact_table, delivery_id(lines))
        paths = refresh_days(spark, fact_table, root)
    else:
        merge_delivery(spark, delivery, cfg, fact_table, delivery_id(lines))
        paths = refresh_days(spark, fact_table, root, delivered_days(delivery, cfg))
    publish_reports(spark, paths, cfg)
    return file_ledger(lines, cfg)
