"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from reelrank.functions.parsing import (
    is_decimal_integer,
    is_decimal_number,
    split_fixed,
    strip_line,
)
from reelrank.functions.time import utc_datetime, utc_year

__all__ = [
    "is_decimal_integer",
    "is_decimal_number",
    "split_fixed",
    "strip_line",
    "utc_datetime",
    "utc_year",
]
