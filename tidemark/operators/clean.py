"""From the raw log to the fact table of distinct valid events.

Cleaning keeps rows whose five raw columns are all present and whose epoch
lies inside the window, lower-cases the behaviour, and collapses rows equal
on all five columns. The fact table adds local time fields, four behaviour
flags and a unique id. Unknown behaviours are kept, with four zero flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import BEHAVIOR_CODES, WarehouseConfig
from tidemark.functions import local_time
from tidemark.schemas import FACT_COLUMNS, RAW_COLUMNS


def complete() -> Column:
    """True when none of the five raw columns is NULL."""
    cond = F.lit(True)
    for c in RAW_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def in_window(cfg: WarehouseConfig, col: str = "time_stamp") -> Column:
    """Epoch inside the window, both ends included, as long literals that push down."""
    return F.col(col).between(F.lit(cfg.epoch_lo), F.lit(cfg.epoch_hi))


def normalized_behavior(col: str = "behavior_type") -> Column:
    """Behaviour code compared without letter case; spaces and other text stay."""
    return F.lower(F.col(col))


def valid_rows(raw: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Complete in-window raw rows, behaviour lower-cased, copies not yet collapsed.

    Distinct counts and sketches read this: copies cannot change them, so
    they skip the deduplicating shuffle.
    """
    return (
        raw.where(complete() & in_window(cfg))
        .withColumn("behavior_type", normalized_behavior())
        .select(*RAW_COLUMNS)
    )


def clean_raw(raw: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Distinct complete in-window raw rows, behaviour lower-cased.

    One shuffle on all five columns; the map side already drops local copies.
    """
    return valid_rows(raw, cfg).dropDuplicates(list(RAW_COLUMNS))


def derive_time(df: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Local ``event_time`` (whole seconds), ``event_date`` and ``event_hour``."""
    return (
        df.withColumn("event_time", local_time("time_stamp", cfg.tz))
        .withColumn("event_date", F.to_date("event_time"))
        .withColumn("event_hour", F.hour("event_time"))
    )


def behavior_flags(df: DataFrame) -> DataFrame:
    """``is_pv``, ``is_cart``, ``is_fav``, ``is_buy`` as 0/1 tinyints."""
    return df.withColumns(
        {
            f"is_{code}": (F.col("behavior_type") == code).cast("tinyint")
            for code in BEHAVIOR_CODES
        }
    )


def assign_event_id(df: DataFrame, start: int | Column = 0) -> DataFrame:
    """Unique increasing ids without a single-task numbering.

    Each partition draws from its own id range, so ids are unique but not
    dense. ``start`` (a literal or a scalar subquery) shifts every id, which
    lets an append number new rows above an existing maximum.
    """
    base = start if isinstance(start, Column) else F.lit(start).cast("long")
    return df.withColumn("id", F.monotonically_increasing_id() + base)


def valid_events(raw: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Like ``events`` but without collapsing copies, for copy-insensitive questions."""
    return behavior_flags(derive_time(valid_rows(raw, cfg), cfg))


def events(raw: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Clean events with time fields and flags, without ids.

    The summaries read this; they never need the id, so no column is made
    that nobody reads.
    """
    return behavior_flags(derive_time(clean_raw(raw, cfg), cfg))


def fact_table(raw: DataFrame, cfg: WarehouseConfig, start_id: int | Column = 0) -> DataFrame:
    """The fact table: clean events with ids, in the stored column order."""
    return assign_event_id(events(raw, cfg), start_id).select(*FACT_COLUMNS)
