"""Readers of the raw inputs: the event log, the delivery feed, CSV deliveries."""

from tidemark.sources.csv_text import (
    parse_log_lines,
    raw_rows,
    read_csv_deliveries,
    read_text_lines,
    rejected_log_lines,
)
from tidemark.sources.tables import (
    read_behavior_feed,
    read_behavior_log,
    read_item_prices,
    read_log_lines,
    read_promo_days,
    with_file_order,
)

__all__ = [
    "parse_log_lines",
    "read_behavior_feed",
    "read_behavior_log",
    "read_csv_deliveries",
    "read_item_prices",
    "read_log_lines",
    "read_promo_days",
    "read_text_lines",
    "raw_rows",
    "rejected_log_lines",
    "with_file_order",
]
