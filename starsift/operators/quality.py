"""Data quality filters that select reviews for text analysis and rating models.

A review is *usable* if it has a finite star rating and more than ten characters of raw text.
A usable review is *labelled* if its rating truncates to an integer from 1 to 5.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import finite, is_finite
from starsift.functions.ratings import is_valid_rating, star_rating
from starsift.operators.sampling import TEST_FRACTION

SHORT_TEXT_CHARACTERS = 10
ACCEPTED = "ok"


def is_usable() -> Column:
    """Return a predicate that is true for usable reviews and false or null otherwise."""
    return is_finite(F.col("overall")) & (
        F.length("reviewtext") > SHORT_TEXT_CHARACTERS
    )


def is_labelled() -> Column:
    """Return a predicate that is true for labelled reviews and false or null otherwise."""
    return is_usable() & is_valid_rating(F.col("overall"))


def with_text(reviews_df: DataFrame) -> DataFrame:
    """Filter to reviews with non-null text, including empty strings."""
    return reviews_df.filter(F.col("reviewtext").isNotNull())


def usable(reviews_df: DataFrame) -> DataFrame:
    """Filter to usable reviews and add a ``rating`` column."""
    return reviews_df.filter(is_usable()).withColumn(
        "rating", star_rating(F.col("overall"))
    )


def labelled(reviews_df: DataFrame) -> DataFrame:
    """Filter to labelled reviews and add a ``rating`` column."""
    return usable(reviews_df).filter(is_valid_rating(F.col("overall")))


def review_status() -> Column:
    """Return ``ok`` for a labelled review, otherwise the first rejection reason."""
    return (
        F.when(F.col("reviewtext").isNull(), "missing_text")
        .when(finite(F.col("overall")).isNull(), "missing_rating")
        .when(F.length("reviewtext") <= SHORT_TEXT_CHARACTERS, "short_text")
        .when(~is_valid_rating(F.col("overall")), "rating_out_of_range")
        .otherwise(ACCEPTED)
    )


def stage_counts(reviews_df: DataFrame) -> DataFrame:
    """How many reviews reach each stage from loading to the stratified split, in one scan."""
    counts_df = reviews_df.agg(
        F.count("*").alias("loaded"),
        F.count("reviewtext").alias("with_text"),
        F.count_if(is_usable()).alias("usable"),
        F.count_if(is_labelled()).alias("labelled"),
    )
    test_count = F.ceil(
        F.col("labelled") * TEST_FRACTION.numerator / TEST_FRACTION.denominator
    )
    stages_df = counts_df.withColumns(
        {"train": F.col("labelled") - test_count, "test": test_count}
    )
    return stages_df.unpivot([], stages_df.columns, "stage", "row_count")
