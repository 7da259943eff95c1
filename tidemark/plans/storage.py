"""Versioned Parquet tables with an atomic commit.

A table lives in a folder. Each write goes to a hidden staging folder
(``_staging-*``, which Spark readers skip) and is committed by renaming it to
``v=<number>``. Directory renames are atomic on HDFS and local disks, so a
reader either sees the previous version whole or the new one whole, and a
job stopped before the rename leaves the table as it was. The current
version is the highest committed number. If two writers aim at one number,
the first rename counts and the other writer notices.

Appends (the fact table) use the same rename with named batches,
``batch=<id>``: a batch that exists is never written again, which makes a
rerun after a stop add nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: the session's checkpoint folder.

    On a cluster this names shared storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder for stored tables")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the warehouse root."""
    return f"{warehouse_root(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"


class _Files:
    """Hadoop file-system calls through the session's JVM gateway."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(conf)

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self.path(p))

    def claim(self, src: str, dst: str) -> bool:
        """Rename folder ``src`` to ``dst``; False, with ``src`` in its place, if ``dst`` exists.

        File systems move a folder renamed onto an existing one inside it, so
        a lost race shows there and is taken back. Any other failure raises.
        """
        inside = f"{dst}/{src.rsplit('/', 1)[1]}"
        moved = bool(self.fs.rename(self.path(src), self.path(dst)))
        if self.exists(inside):
            self.fs.rename(self.path(inside), self.path(src))
            return False
        if not moved and not self.exists(dst):
            raise OSError(f"cannot rename {src} to {dst}")
        return moved

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]


def _versions(files: _Files, table: str) -> list[int]:
    out = []
    for name in files.children(table):
        if name.startswith("v=") and name[2:].isdigit():
            out.append(int(name[2:]))
    return sorted(out)


def current_path(spark: SparkSession, table: str) -> str | None:
    """Folder of the committed version of ``table``, or None if there is none."""
    files = _Files(spark, table)
    versions = _versions(files, table)
    return f"{table}/v={versions[-1]}" if versions else None


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The committed version of a versioned table."""
    path = current_path(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version of {table}")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of ``table`` and commit it atomically.

    Returns the committed folder. Earlier versions stay readable, so a reader
    that started on the old version finishes on it.
    """
    spark = df.sparkSession
    files = _Files(spark, table)
    files.mkdirs(table)
    staging = f"{table}/_staging-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    while True:
        versions = _versions(files, table)
        target = f"{table}/v={(versions[-1] + 1) if versions else 1}"
        if files.claim(staging, target):
            return target


def commit_version(df: DataFrame, table: str, version: int) -> bool:
    """Commit ``df`` as version ``version`` of ``table`` unless it exists.

    Used by streaming upserts: version ``n + 1`` holds the table after
    micro-batch ``n``, so replaying a batch finds its version and stops.
    """
    spark = df.sparkSession
    files = _Files(spark, table)
    target = f"{table}/v={version}"
    if files.exists(target):
        return False
    files.mkdirs(table)
    staging = f"{table}/_staging-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    return files.claim(staging, target)


def version_before(spark: SparkSession, table: str, version: int) -> str | None:
    """Folder of the newest committed version below ``version``, if any."""
    older = [v for v in _versions(_Files(spark, table), table) if v < version]
    return f"{table}/v={older[-1]}" if older else None


def append_batch(
    df: DataFrame, table: str, batch_id: str, partition_by: tuple[str, ...] = ()
) -> bool:
    """Add ``df`` to ``table`` as batch ``batch_id`` unless that batch exists.

    Returns True if this call committed the batch. The batch shows up whole
    or not at all; a rerun with the same id is a no-op.
    """
    spark = df.sparkSession
    files = _Files(spark, table)
    target = f"{table}/batch={batch_id}"
    if files.exists(target):
        return False
    files.mkdirs(table)
    staging = f"{table}/_staging-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    return files.claim(staging, target)


def batches(spark: SparkSession, table: str) -> list[str]:
    """Committed batch ids of an appended table."""
    return sorted(
        n[len("batch="):] for n in _Files(spark, table).children(table) if n.startswith("batch=")
    )


def read_batches(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """All committed batches of ``table``; the batch id is a partition column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", table).parquet(f"{table}/batch=*")


# Date-partitioned tables with per-partition versions -------------------------
#
# Layout: ``<table>/<col>=<value>/v=<n>/attempt=<id>/part-*.parquet`` plus commit
# markers ``<table>/_commits/v=<n>/attempt=<id>``. A write of version n rewrites
# only the partition values present in its data, then adds the marker, which
# names the attempt that counts. Readers take, per partition value, the newest
# committed version. So a commit shows up whole, untouched partitions are never
# rewritten, and pieces of an attempt that stopped before its marker are never read.


def _commits(files: _Files, table: str) -> dict[int, str]:
    """The attempt that each committed version names."""
    found = {}
    for name in files.children(f"{table}/_commits"):
        if name.startswith("v=") and name[2:].isdigit():
            marks = [m for m in files.children(f"{table}/_commits/{name}") if m.startswith("attempt=")]
            found[int(name[2:])] = marks[0]
    return found


def partition_paths(spark: SparkSession, table: str, column: str, upto: int | None = None) -> list[str]:
    """Folders holding the current rows of each partition value of ``table``."""
    files = _Files(spark, table)
    commits = {v: a for v, a in _commits(files, table).items() if upto is None or v <= upto}
    paths = []
    for part in files.children(table):
        if not part.startswith(f"{column}="):
            continue
        versions = {int(v[2:]) for v in files.children(f"{table}/{part}") if v.startswith("v=")}
        for version in sorted(versions & set(commits), reverse=True):
            piece = f"{table}/{part}/v={version}/{commits[version]}"
            if files.exists(piece):
                paths.append(piece)
                break
    return paths


def read_partitioned(spark: SparkSession, table: str, column: str, schema, upto: int | None = None) -> DataFrame:
    """Current rows of a partition-versioned table (``schema`` includes ``column``).

    The folders are read with the table as base path, so Spark takes the
    partition value (and the version and attempt) from the folder names.
    """
    paths = partition_paths(spark, table, column, upto)
    if not paths:
        return spark.createDataFrame([], schema)
    with_version = StructType(
        schema.fields + [StructField("v", IntegerType()), StructField("attempt", StringType())]
    )
    return (
        spark.read.schema(with_version)
        .option("basePath", table)
        .parquet(*paths)
        .select(*schema.fieldNames())
    )


def commit_partitions(df: DataFrame, table: str, column: str, version: int) -> bool:
    """Write ``df`` as version ``version`` of the partitions it holds; True if newly committed."""
    spark = df.sparkSession
    files = _Files(spark, table)
    marker = f"{table}/_commits/v={version}"
    if files.exists(marker):
        return False
    files.mkdirs(f"{table}/_commits")
    attempt = uuid.uuid4().hex
    staging = f"{table}/_staging-{attempt}"
    df.write.mode("errorifexists").partitionBy(column).parquet(staging)
    for part in files.children(staging):
        if part.startswith(f"{column}="):
            files.mkdirs(f"{table}/{part}/v={version}")
            files.claim(f"{staging}/{part}", f"{table}/{part}/v={version}/attempt={attempt}")
    files.mkdirs(f"{staging}-marker/attempt={attempt}")
    return files.claim(f"{staging}-marker", marker)


def committed_version(spark: SparkSession, table: str) -> int:
    """Newest committed version of a partition-versioned table (0 if none)."""
    return max(_commits(_Files(spark, table), table), default=0)
