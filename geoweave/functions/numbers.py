"""Strict number checks for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional minus and ASCII digits, nothing else (no spaces,
# no plus sign, no decimal point). \A and \z anchor at the very ends, so a
# trailing line break does not slip through as it would with $.
INT_PATTERN = r"\A-?[0-9]+\z"

# A decimal number: optional sign, digits with at most one point, optional
# exponent. Decimal commas, 'n/a' and empty strings do not match.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_int64(c: Column) -> Column:
    """True when ``c`` is written as a whole number that fits a signed 64-bit int."""
    return F.coalesce(c.rlike(INT_PATTERN) & c.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal(c: Column) -> Column:
    """True when ``c`` is written as a plain or exponent decimal number."""
    return F.coalesce(c.rlike(DECIMAL_PATTERN) & c.try_cast("double").isNotNull(), F.lit(False))
