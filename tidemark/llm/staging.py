"""Intermediate tables and bounded samples for the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.storage import warehouse_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    The copy survives lost executors, cuts the lineage and gives the planner
    a measured size.
    """
    spark = df.sparkSession
    path = f"{warehouse_root(spark)}/tidemark/text/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Pass at most ``rows`` rows at a time to Python in jobs that run inside the block."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def hashed_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` chosen by a hash of ``key``; all rows if there are fewer.

    The choice depends on the keys alone, so a retried task picks the same rows.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * rows / total))


def even_sample(df: DataFrame, group: Column, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, as evenly from each ``group`` as their sizes allow.

    Groups smaller than their part are taken whole and leave the rest to the
    larger ones. There must be few groups, and none of them null.
    """
    sizes = sorted((r["count"], r["name"]) for r in df.groupBy(group.cast("string").alias("name")).count().collect())
    if sum(size for size, _ in sizes) <= rows:
        return df
    limits = []
    for at, (size, name) in enumerate(sizes):
        part = min(size, rows / (len(sizes) - at))
        rows -= part
        limits += [F.lit(name), F.lit(int((1 << 30) * part / size))]
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.create_map(*limits)[group.cast("string")])
