"""Column-level expressions: parsers for extracted text and calendar parts."""

from tillhouse.functions.calendar import (
    as_date,
    date_key,
    day_name,
    month_name,
    month_start,
    text_range_prefilter,
    week_of_year_sunday,
)
from tillhouse.functions.parsing import (
    FALSE_TOKENS,
    NA_TOKENS,
    TRUE_TOKENS,
    integer_text,
    normalize_phone_text,
    normalize_time_text,
    null_tokens_to_null,
    parse_bool,
    parse_count,
    parse_date,
    parse_decimal_text,
    parse_money,
    strip_edges,
)

__all__ = [
    "FALSE_TOKENS",
    "NA_TOKENS",
    "TRUE_TOKENS",
    "as_date",
    "date_key",
    "day_name",
    "integer_text",
    "month_name",
    "month_start",
    "normalize_phone_text",
    "normalize_time_text",
    "null_tokens_to_null",
    "parse_bool",
    "parse_count",
    "parse_date",
    "parse_decimal_text",
    "parse_money",
    "strip_edges",
    "text_range_prefilter",
    "week_of_year_sunday",
]
