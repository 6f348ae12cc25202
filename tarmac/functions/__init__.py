"""Column expressions and fixed lookup values shared by every job."""

from tarmac.functions.columns import (
    airport_label,
    carrier_name,
    finite_or_null,
    fixed2_text,
    is_present,
    known_carrier,
    month_label,
    name_prefix,
    normalized_text,
    parse_cancelled,
    percent_text,
    round_half_up,
    thousands_text,
)

__all__ = [
    "airport_label",
    "carrier_name",
    "finite_or_null",
    "fixed2_text",
    "is_present",
    "known_carrier",
    "month_label",
    "name_prefix",
    "normalized_text",
    "parse_cancelled",
    "percent_text",
    "round_half_up",
    "thousands_text",
]
