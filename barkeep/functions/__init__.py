"""Column expressions shared by the operators; all run inside the JVM."""

from barkeep.functions.labels import (
    clean_symbol,
    is_valid_date_label,
    last_weekday_of_month,
    month_of,
    year_of,
)
from barkeep.functions.numbers import digits_only, midpoint, parse_number, row_key

__all__ = [
    "clean_symbol",
    "digits_only",
    "is_valid_date_label",
    "last_weekday_of_month",
    "midpoint",
    "month_of",
    "parse_number",
    "row_key",
    "year_of",
]
