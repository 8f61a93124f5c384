"""Column expressions used by the fare-card jobs; all run inside the JVM."""

from tapcube.functions.columns import (
    concat_body_no,
    corridor_code_to_text,
    date_stamp,
    day_range_predicate,
    keep_digits,
    normalize_body_no,
    pad_digits,
    parse_assignment_date,
    previous_day,
    split_body_no,
    to_service_date,
)

__all__ = [
    "concat_body_no",
    "corridor_code_to_text",
    "date_stamp",
    "day_range_predicate",
    "keep_digits",
    "normalize_body_no",
    "pad_digits",
    "parse_assignment_date",
    "previous_day",
    "split_body_no",
    "to_service_date",
]
