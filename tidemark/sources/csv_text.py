"""Headerless five-field CSV deliveries of the raw log.

Two entry points: ``parse_log_lines`` splits lines that are already a table
(file, line number, text), and ``read_csv_deliveries`` reads delivered files
straight from storage as text lines and applies the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas

_NUMERIC = r"\A-?[0-9]+\z"


def _field(parts: Column, i: int) -> Column:
    return F.nullif(F.nullif(F.get(parts, i), F.lit("")), F.lit("\\N"))


def _as_long(text: Column) -> Column:
    # ASCII digits with an optional minus sign; values beyond 64 bits become NULL.
    return F.when(text.rlike(_NUMERIC), text.try_cast("long"))


def _split(lines: DataFrame) -> DataFrame:
    body = F.regexp_replace("line", r"\r\z", "")
    return lines.withColumn("_body", body).withColumn(
        "_parts", F.split(F.col("_body"), ",", -1)
    )


def _reason() -> Column:
    return (
        F.when(F.col("_body") == "", F.lit("blank"))
        .when(F.size("_parts") != 5, F.lit("field_count"))
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Typed raw rows of every line that splits into exactly five fields.

    Empty and ``\\N`` fields are NULL; ids and times that are not plain
    integers become NULL; the behaviour text is kept as delivered. The
    result keeps ``file_name`` and ``line_no`` for tracing.

    The typed fields come out of ``inline`` over a one-element array. A
    generator's output is opaque to predicate pushdown, so later cleaning
    filters test the parsed columns instead of re-deriving every split and
    pattern match inside the filter (about ten times faster per line).
    """
    parts = F.col("_parts")
    typed = F.struct(
        _as_long(_field(parts, 0)).alias("user_id"),
        _as_long(_field(parts, 1)).alias("item_id"),
        _as_long(_field(parts, 2)).alias("category_id"),
        _field(parts, 3).alias("behavior_type"),
        _as_long(_field(parts, 4)).alias("time_stamp"),
    )
    return (
        _split(lines)
        .where((F.col("_body") != "") & (F.size("_parts") == 5))
        .select("file_name", "line_no", F.inline(F.array(typed)))
    )


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot load as five fields: ``blank`` or ``field_count``."""
    return (
        _split(lines)
        .withColumn("reason", _reason())
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def delivery_counts(lines: DataFrame) -> DataFrame:
    """One row: delivered lines, rejected lines and loaded rows, in one scan."""
    rejected = F.count_if(_reason().isNotNull())
    return _split(lines).agg(
        F.count("*").alias("lines"),
        rejected.alias("rejected"),
        (F.count("*") - rejected).alias("loaded"),
    )


def raw_rows(loaded: DataFrame) -> DataFrame:
    """Drop tracing columns, leaving the five raw columns."""
    return loaded.select(*schemas.RAW_COLUMNS)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) of delivered text files.

    Files are split on ``\n`` only, so a trailing carriage return stays on its
    line. Large files are read in blocks by several tasks: lines are numbered
    within their block, and each block starts after the lines of those before
    it. ``file_name`` is the file's path, or its folder's value where the files
    lie in folders named ``file_name=...``.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    name = F.col("file_name").cast("string") if "file_name" in text.columns else F.col("_metadata.file_path")
    text = text.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = text.groupBy("file", "block").agg(F.count("*").alias("n"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_block = F.row_number().over(Window.partitionBy("file", "block").orderBy("at"))
    return (
        text.withColumn("nth", in_block)
        .join(blocks, ["file", "block"])
        .select("file_name", (F.col("before") + F.col("nth")).alias("line_no"), "line")
    )


def read_csv_deliveries(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read delivered CSV files; return (loaded rows, rejected lines), each with its file and line number."""
    lines = read_text_lines(spark, path)
    return parse_log_lines(lines), rejected_log_lines(lines)
