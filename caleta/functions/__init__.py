"""Column expressions: parsing, text cleanup and map helpers, all JVM-side."""

from caleta.functions.parsing import (
    digits_to_int,
    in_bounds,
    null_if_token,
    parse_decimal_comma,
    parse_dmy_date,
    round_half_even,
)
from caleta.functions.text import (
    absolute_url,
    collapse_whitespace,
    contains_any,
    html_cell_text,
    split_multivalue,
)
from caleta.functions.maps import lookup_or, value_or_fallback, zip_headers_to_map

__all__ = [
    "absolute_url",
    "collapse_whitespace",
    "contains_any",
    "digits_to_int",
    "html_cell_text",
    "in_bounds",
    "lookup_or",
    "null_if_token",
    "parse_decimal_comma",
    "parse_dmy_date",
    "round_half_even",
    "split_multivalue",
    "value_or_fallback",
    "zip_headers_to_map",
]
