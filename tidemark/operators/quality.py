"""Load checks before cleaning: rejected rows, check counts, prefix samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import BEHAVIOR_CODES, WarehouseConfig
from tidemark.operators.clean import complete, fact_table, in_window, normalized_behavior
from tidemark.schemas import RAW_COLUMNS
from tidemark.sources.tables import with_file_order

_KEY = ["user_id", "item_id", "category_id", "_bt", "time_stamp"]


def quarantine(raw: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Every raw row that cleaning rejects, unchanged, with the first reason.

    ``incomplete`` (a NULL column), ``outside_window`` (epoch outside the
    window) or ``duplicate`` (each copy beyond the first of rows equal after
    lower-casing the behaviour). Kept events plus these rows are the log.
    """
    reason = F.when(~complete(), F.lit("incomplete")).when(
        ~in_window(cfg), F.lit("outside_window")
    )
    flagged = raw.withColumn("reason", reason)
    rejected = flagged.where(F.col("reason").isNotNull())
    valid = flagged.where(F.col("reason").isNull()).withColumn("_bt", normalized_behavior())
    duplicates = surplus_copies(valid, _KEY, ["behavior_type"]).withColumn(
        "reason", F.lit("duplicate")
    )
    cols = [*RAW_COLUMNS, "reason"]
    return rejected.select(*cols).unionByName(duplicates.select(*cols))


_CHUNK = 4096


def first_copies(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per group equal on ``key``: the one least on ``order``.

    The least row is an aggregate combined map-side, so a group that holds a
    large share of the input reaches the shuffle as one row per task.
    """
    rest = [c for c in rows.columns if c not in key and c not in order]
    least = rows.groupBy(*key).agg(F.min(F.struct(*order, *rest)).alias("_least"))
    return least.select(*[c if c in key else F.col("_least")[c].alias(c) for c in rows.columns])


def surplus_copies(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Every row beyond the first of each group equal on ``key``, unchanged.

    The first of a group is the row least on ``order``. Each distinct row
    counts its copies, less one if it is the first of its group. The surplus
    is re-expanded in chunks of at most 4096 rows, and the chunks are spread
    over tasks by row and chunk number, so no task holds a whole group.
    """
    copies = rows.withColumn("_n", F.lit(1).cast("long"))
    firsts = first_copies(rows, key, order).withColumn("_n", F.lit(-1).cast("long"))
    surplus = (
        copies.unionByName(firsts).groupBy(*rows.columns).agg(F.sum("_n").alias("_extra")).where(F.col("_extra") > 0)
    )
    chunks = surplus.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_extra") - 1) / _CHUNK)))
    ).repartition(*rows.columns, "_chunk")
    size = F.least(F.lit(_CHUNK).cast("long"), F.col("_extra") - F.col("_chunk") * _CHUNK)
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).select(
        *rows.columns
    )


_CHECKS = (
    "total_rows",
    "null_user_id",
    "null_item_id",
    "null_category_id",
    "null_behavior_type",
    "null_time_stamp",
    "incomplete",
    "outside_window",
    "duplicate",
    "unknown_behavior",
    "clean",
)


def quality_report(raw: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Row counts per data-quality check, eleven rows, in one scan and one shuffle.

    Rows are first grouped by their five columns (behaviour lower-cased), which
    the map side pre-aggregates; each check is then a sum over those groups.
    """
    groups = (
        raw.withColumn("_bt", normalized_behavior())
        .groupBy(*_KEY)
        .agg(F.count("*").alias("_n"))
    )
    full = F.lit(True)
    for c in _KEY:
        full = full & F.col(c).isNotNull()
    valid = full & in_window(cfg)
    n = F.col("_n")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    def groups_where(cond):
        return F.count_if(cond).cast("long")

    measures = {
        "total_rows": rows_where(F.lit(True)),
        "null_user_id": rows_where(F.col("user_id").isNull()),
        "null_item_id": rows_where(F.col("item_id").isNull()),
        "null_category_id": rows_where(F.col("category_id").isNull()),
        "null_behavior_type": rows_where(F.col("_bt").isNull()),
        "null_time_stamp": rows_where(F.col("time_stamp").isNull()),
        "incomplete": rows_where(~full),
        "outside_window": rows_where(full & ~in_window(cfg)),
        "duplicate": rows_where(valid) - groups_where(valid),
        "unknown_behavior": groups_where(valid & ~F.col("_bt").isin(*BEHAVIOR_CODES)),
        "clean": groups_where(valid),
    }
    one_row = groups.agg(*[m.alias(k) for k, m in measures.items()])
    pairs = ", ".join(f"'{k}', `{k}`" for k in _CHECKS)
    return one_row.select(
        F.expr(f"stack({len(_CHECKS)}, {pairs}) as (check, row_count)")
    )


def prefix_sample(spark: SparkSession, path: str, n: int, cfg: WarehouseConfig) -> DataFrame:
    """Clean the first ``n`` raw rows of the delivery, in stored file order.

    Files are ordered by path and rows by their index in the file. Per-file
    row counts come from Parquet footers; only the files that hold part of
    the prefix are read again, and each row is kept by comparing its index
    with its file's offset, so no task ever numbers the whole prefix.
    """
    ordered = with_file_order(spark, path)
    sizes = ordered.groupBy("_file").agg(F.count("*").alias("_rows"))
    # One row per file: a small, file-count-sized ordering, never per event.
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(
        "_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))
    ).where(F.col("_start") < n)
    needed = [r["_file"] for r in offsets.select("_file").collect()]
    if not needed:
        return fact_table(ordered.limit(0).select(*RAW_COLUMNS), cfg)
    head = with_file_order(spark, needed)
    prefix = head.join(offsets.select("_file", "_start"), "_file").where(
        F.col("_start") + F.col("_row") < n
    )
    return fact_table(prefix.select(*RAW_COLUMNS), cfg)
