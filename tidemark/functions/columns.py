"""Null-safe division, exact comparisons and local time as Spark columns.

All of these stay JVM-side and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def epoch_ntz() -> Column:
    """The Unix epoch as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: Column | str, b: Column | str, scale: int = 4) -> Column:
    """``a / b`` for non-negative integers, rounded half up to ``scale`` places.

    Returns a double, or NULL when ``b`` is 0 or NULL. Works in whole numbers,
    ``(2 * 10^scale * a + b) div (2 * b)``, so no binary rounding error can move
    a result across a half-way point. ``a`` must stay below 4.6e14, far above
    any event count of a window.
    """
    a, b = _col(a).cast("long"), _col(b).cast("long")
    unit = 10**scale
    quotient = F.call_function("div", a * (2 * unit) + b, F.nullif(b * 2, F.lit(0)))
    return quotient / F.lit(float(unit))


def wide_ratio(a: Column | str, b: Column | str, scale: int = 4) -> Column:
    """Like ``ratio``, for sums of money: any non-negative long divides exactly."""
    a, b = (_col(c).cast("decimal(20,0)") for c in (a, b))
    unit = 10**scale
    double = F.lit(2 * unit).cast("decimal(12,0)")
    quotient = F.call_function("div", a * double + b, F.nullif(b * F.lit(2).cast("decimal(1,0)"), F.lit(0).cast("decimal(22,0)")))
    return quotient / F.lit(float(unit))


def exact_ge(a: Column | str, b: Column | str, c: Column | str, d: Column | str) -> Column:
    """``a / b >= c / d`` compared exactly, for positive ``b`` and ``d``."""
    return _col(a).cast("decimal(38,0)") * _col(d).cast("decimal(38,0)") >= _col(
        c
    ).cast("decimal(38,0)") * _col(b).cast("decimal(38,0)")


def exact_lt(a: Column | str, b: Column | str, c: Column | str, d: Column | str) -> Column:
    """``a / b < c / d`` compared exactly, for positive ``b`` and ``d``."""
    return ~exact_ge(a, b, c, d)


def local_time(epoch_seconds: Column | str, tz: str) -> Column:
    """Wall-clock ``timestamp_ntz`` of a Unix-seconds column in zone ``tz``.

    Independent of the session time zone: the seconds are added to the
    zone-less epoch, then converted from UTC to ``tz``.
    """
    utc = F.timestamp_add("SECOND", _col(epoch_seconds), epoch_ntz())
    if tz in ("UTC", "+00:00", "Z"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, both ``timestamp_ntz``."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def totals(df: DataFrame, **aggregates: Column) -> dict[str, Column]:
    """Grand totals of ``df`` as constants usable in its own expressions.

    All totals come from one scalar subquery (a struct), which Spark runs
    once, so asking for several totals of a frame reads it once more, not
    once per total.
    """
    one = df.select(F.struct(*[agg.alias(name) for name, agg in aggregates.items()])).scalar()
    return {name: one.getField(name) for name in aggregates}
