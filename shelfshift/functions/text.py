"""Length, comparison and fixed-width formatting helpers for names and addresses.

Trailing spaces (U+0020) are always ignored. All other whitespace is significant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, rtrim, when


def trimmed_length(text: Column | str) -> Column:
    """Return the number of code points excluding trailing spaces; 0 means blank."""
    return length(rtrim(text))


def comparison_key(text: Column | str, case_sensitive: bool = False) -> Column:
    """Return a normalized key for comparing names for equality."""
    trimmed = rtrim(text)
    return trimmed if case_sensitive else lower(trimmed)


def format_int_within_width(number: Column, width: int) -> Column:
    """Format an integer as a string, or as ``*`` if it exceeds ``width`` characters."""
    digits = number.cast("string")
    return when(length(digits) > width, "*").otherwise(digits)
