"""Column expressions shared by the operators."""

from tidemark.functions.columns import (
    exact_ge,
    exact_lt,
    local_time,
    ratio,
    seconds_between,
    totals,
    wide_ratio,
)

__all__ = ["exact_ge", "exact_lt", "local_time", "ratio", "seconds_between", "totals", "wide_ratio"]
