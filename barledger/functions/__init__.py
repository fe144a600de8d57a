"""Column expressions shared by the operators."""

from barledger.functions.numeric import is_missing, pct_change, round2
from barledger.functions.dates import (
    checked,
    date_spine,
    folder_date,
    parse_date,
    parse_processing_time,
    shift_date_text,
    week_start,
)

__all__ = [
    "checked",
    "date_spine",
    "folder_date",
    "is_missing",
    "parse_date",
    "parse_processing_time",
    "pct_change",
    "round2",
    "shift_date_text",
    "week_start",
]
