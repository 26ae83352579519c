"""Column expressions shared by the parsers and reports."""

from millrace.functions.fields import (
    compute_once,
    display_number,
    field,
    field_count,
    nth_field,
    is_blank,
    parse_int,
    parse_long,
    split_fields,
    strip_control,
    tokens,
)
from millrace.functions.ipv4 import ipv4_to_number, number_to_ipv4
from millrace.functions.sketches import approx_distinct
from millrace.functions.time import seconds_of_day, wall_clock

__all__ = [
    "approx_distinct",
    "compute_once",
    "display_number",
    "field",
    "field_count",
    "nth_field",
    "ipv4_to_number",
    "is_blank",
    "number_to_ipv4",
    "parse_int",
    "parse_long",
    "seconds_of_day",
    "split_fields",
    "strip_control",
    "tokens",
    "wall_clock",
]
