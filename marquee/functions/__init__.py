"""Column expressions shared by the operators: JSON typing, text and dates."""

from marquee.functions.json import (
    json_field,
    json_int,
    json_number,
    json_string,
    json_type,
    parse_object,
)
from marquee.functions.text import (
    blank_to_null,
    cut,
    is_blank,
    person_name,
    release_day,
    trim_spaces,
)

__all__ = [
    "blank_to_null",
    "cut",
    "is_blank",
    "json_field",
    "json_int",
    "json_number",
    "json_string",
    "json_type",
    "parse_object",
    "person_name",
    "release_day",
    "trim_spaces",
]
