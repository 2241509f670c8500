"""Descriptive features of each review's text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import review_month
from starsift.functions.text import count_character, strip_markup, word_count
from starsift.operators.quality import usable

TEXT_FEATURES = (
    "rating",
    "clean_text",
    "text_length",
    "word_count",
    "exclamation_count",
    "question_count",
    "review_month",
)


def review_text_features(reviews: DataFrame) -> DataFrame:
    """Return usable batch or streaming reviews with :data:`TEXT_FEATURES`, without a shuffle."""
    raw_text = F.col("reviewtext")
    clean_text = F.col("clean_text")
    return (
        usable(reviews)
        .withColumn("clean_text", strip_markup(raw_text))
        .withColumns(
            {
                # Cleaned text is ASCII, so its byte length equals its character count.
                "text_length": F.octet_length(clean_text),
                "word_count": word_count(clean_text),
                "exclamation_count": count_character(raw_text, "!"),
                "question_count": count_character(raw_text, "?"),
                "review_month": review_month(F.col("reviewtime")),
            }
        )
    )
