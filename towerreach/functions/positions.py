"""Parsing coordinates sent as text by clients.

A coordinate is valid when, after removing surrounding ASCII white space, it
is a finite decimal number: optional sign, digits with an optional fraction,
optional exponent. Everything else is rejected: NULL, blank text, NaN,
Infinity, trailing letters, a comma as decimal mark. There is no range check,
since distances are periodic in the angles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage
# return.
ASCII_SPACE = " \t\n\x0b\x0c\r"

# A decimal number: sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def parse_coordinate(text) -> Column:
    """The nearest double to a valid coordinate text, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.btrim(c, F.lit(ASCII_SPACE))
    value = trimmed.try_cast("double")
    # The pattern excludes NaN and Infinity spellings; the bound rejects
    # numbers too large for a double. NaN compares above every number.
    return F.when(trimmed.rlike(DECIMAL_PATTERN), F.when(F.abs(value) < F.lit(float("inf")), value))
