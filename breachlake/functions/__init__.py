"""Column expressions of the load and the reports: strict parsing, label levels, date rules.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and
never move a row into Python.
"""

from breachlake.functions.columns import (
    concat_ifnull,
    date_minus_year,
    days_between,
    default_current_date,
    is_valid_hash,
    level_name,
    label_level,
    parse_date,
    parse_decimal,
    parse_integer,
    trim_trailing_cr,
)

__all__ = [
    "concat_ifnull",
    "date_minus_year",
    "days_between",
    "default_current_date",
    "is_valid_hash",
    "level_name",
    "label_level",
    "parse_date",
    "parse_decimal",
    "parse_integer",
    "trim_trailing_cr",
]
