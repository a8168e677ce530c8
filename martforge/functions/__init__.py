"""Column expressions shared by the operators; all are built-in Spark functions."""

from martforge.functions.dates import (
    calendar_parts,
    parse_date,
    parse_timestamp,
    utc_date,
)
from martforge.functions.money import (
    line_total,
    round_half_up_div,
    sum_exact,
    to_double,
)
from martforge.functions.text import full_name, lower_trim, trim_spaces

__all__ = [
    "calendar_parts",
    "full_name",
    "line_total",
    "lower_trim",
    "parse_date",
    "parse_timestamp",
    "round_half_up_div",
    "sum_exact",
    "to_double",
    "trim_spaces",
    "utc_date",
]
