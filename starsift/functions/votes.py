"""Parsing of helpfulness votes, which exports store as the string ``[helpful, total]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures helpful votes, then total votes. Requires exactly one space after the comma.
VOTE_PAIR_PATTERN = r"\[(\d+), (\d+)\]"


def helpful_votes(helpful: Column) -> Column:
    """Extract the helpful vote count; null if missing or out of int range."""
    return F.regexp_extract(helpful, VOTE_PAIR_PATTERN, 1).try_cast("int")


def total_votes(helpful: Column) -> Column:
    """Extract the total vote count; null if missing or out of int range."""
    return F.regexp_extract(helpful, VOTE_PAIR_PATTERN, 2).try_cast("int")


def helpful_ratio(helpful: Column) -> Column:
    """Return the uncapped ratio of helpful to total votes, or 0 if there are no votes."""
    total = total_votes(helpful)
    return F.when(total > 0, F.try_divide(helpful_votes(helpful), total)).otherwise(0.0)
