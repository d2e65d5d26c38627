"""Column expressions: derived columns, exact money, time arithmetic and text parsing."""

from brigade.functions.columns import (
    epoch_micros,
    first_reason,
    full_name,
    hours_from_micros,
    in_quarter_of,
    line_total,
    parse_iso_date,
    parse_money_text,
    quarter_bounds,
    quarter_start,
    signed_hours,
    trimmed_length,
    week_start,
    wrapped_hours,
)

__all__ = [
    "epoch_micros",
    "first_reason",
    "full_name",
    "hours_from_micros",
    "in_quarter_of",
    "line_total",
    "parse_iso_date",
    "parse_money_text",
    "quarter_bounds",
    "quarter_start",
    "signed_hours",
    "trimmed_length",
    "week_start",
    "wrapped_hours",
]
