"""Parquet readers with fixed schemas, so no scan infers types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_behavior_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw event log: five nullable columns, no key."""
    return _read(spark, path, schemas.RAW_LOG)


def read_behavior_feed(spark: SparkSession, path: str) -> DataFrame:
    """The delivery feed: raw columns plus the arrival instant."""
    return _read(spark, path, schemas.FEED)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV text, one row per line with its file and line number."""
    return _read(spark, path, schemas.LOG_LINES)


def read_item_prices(spark: SparkSession, path: str) -> DataFrame:
    """Price list: one row per item and second from which a price applies."""
    return _read(spark, path, schemas.ITEM_PRICES)


def read_promo_days(spark: SparkSession, path: str) -> DataFrame:
    """Promotion calendar: one row per day with its phase."""
    return _read(spark, path, schemas.PROMO_DAYS)


def with_file_order(
    spark: SparkSession, path: str | list[str], schema=schemas.RAW_LOG
) -> DataFrame:
    """Read Parquet keeping its stored order as ``_file`` and ``_row`` columns.

    Parquet exposes each row's index within its file, so "the n-th row of the
    delivery" needs no sort and no single-task numbering.
    """
    return (
        spark.read.schema(schema)
        .parquet(*([path] if isinstance(path, str) else path))
        .select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    )
