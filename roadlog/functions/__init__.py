"""Column functions: each returns a Spark ``Column`` built from built-ins."""

from roadlog.functions.dates import (day_part, month_name, parse_date, parse_time,
                                     time_12h, year_month)
from roadlog.functions.keys import composite_key, sentinel_key
from roadlog.functions.lists import cleaned_factors, combine_to_string, pack_clean
from roadlog.functions.numbers import parse_age, parse_count, parse_digits, parse_number
from roadlog.functions.records import format_record, parse_coord_pair, resolver_request
from roadlog.functions.text import blank_to_null, is_blank, norm_lower, norm_stripped, norm_upper, strip_ws

__all__ = [
    "blank_to_null", "cleaned_factors", "combine_to_string", "composite_key", "day_part",
    "format_record", "is_blank", "month_name", "norm_lower", "norm_stripped", "norm_upper",
    "pack_clean", "parse_age", "parse_coord_pair", "parse_count", "parse_date", "parse_digits",
    "parse_number", "parse_time", "resolver_request", "sentinel_key", "strip_ws", "time_12h",
    "year_month",
]
