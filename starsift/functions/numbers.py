"""Strict number parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Supports Parquet filter pushdown."""
    # Spark orders NaN above positive infinity, so the upper bound excludes it too.
    return (value > float("-inf")) & (value < float("inf"))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def is_decimal_text(text: Column) -> Column:
    """Match digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, or return null. Unlike a cast, rejects e.g. ``5d`` and ``inf``."""
    return F.when(is_decimal_text(text), finite(text.try_cast("double")))


def parse_whole(text: Column) -> Column:
    """Parse a 64-bit integer, returning null for invalid input."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy and pandas do: scale, round half to even, then scale back."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def share(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows in a group that satisfy the condition."""
    return F.avg(to_flag(condition))
