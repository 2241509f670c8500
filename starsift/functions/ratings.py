"""Labels derived from star ratings."""

from pyspark.sql import Column

from starsift.functions.numbers import finite, to_flag

RATINGS = (1, 2, 3, 4, 5)
MIN_POSITIVE_RATING = 4


def star_rating(overall: Column) -> Column:
    """Truncate the rating toward zero; null if it is non-finite or out of int range."""
    return overall.try_cast("int")


def is_valid_rating(overall: Column) -> Column:
    """Return whether the value truncates to a rating from 1 to 5."""
    return (overall >= RATINGS[0]) & (overall < RATINGS[-1] + 1)


def sentiment(overall: Column) -> Column:
    """Return 1 for four stars or more, and 0 for lower or missing ratings."""
    return to_flag(finite(overall) >= MIN_POSITIVE_RATING)


def is_extreme_rating(overall: Column) -> Column:
    """Return 1 for exactly one or five stars, and 0 otherwise."""
    return to_flag(overall.isin(RATINGS[0], RATINGS[-1]))
