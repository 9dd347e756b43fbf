"""Column expressions shared by readers, loads and reports."""

from wattlake.functions.columns import (
    CAPACITY,
    COORDINATE,
    GENERATION,
    INTEGER_TEXT,
    MONTH_TEXT,
    first_row,
    join_on,
    last_row,
    long_from_text,
    measure,
    month_start,
    name_key,
    unpack,
    year_range,
)

__all__ = [
    "CAPACITY", "COORDINATE", "GENERATION", "INTEGER_TEXT", "MONTH_TEXT",
    "first_row", "join_on", "last_row", "long_from_text", "measure", "month_start",
    "name_key", "unpack", "year_range",
]
