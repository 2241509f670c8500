"""Summary statistics for the review table. Each is one aggregation with map-side combining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import epoch_to_date
from starsift.functions.numbers import finite, share
from starsift.functions.ratings import sentiment
from starsift.functions.text import remove_tags
from starsift.functions.votes import helpful_ratio
from starsift.operators.quality import labelled, usable
from starsift.operators.text_features import review_text_features

LENGTH_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Count usable reviews per rating."""
    return count_by_rating(usable(reviews))


def count_by_rating(df: DataFrame) -> DataFrame:
    """Count rows per ``rating``, sorted by ascending rating."""
    return (
        df.groupBy("rating").agg(F.count("*").alias("review_count")).orderBy("rating")
    )


def length_stats(reviews: DataFrame) -> DataFrame:
    """Compute length statistics for the cleaned text of usable reviews.

    Cleaning replaces each symbol with one space, so removing tags is enough to get the length.
    """
    length = F.length(remove_tags(F.col("reviewtext")))
    return summarize_lengths(usable(reviews).select(length.alias("text_length")))


def summarize_lengths(df: DataFrame) -> DataFrame:
    """Return one row with the mean, min, max and sample standard deviation of ``text_length``."""
    return df.agg(
        F.avg("text_length").alias("avg_length"),
        F.min("text_length").alias("min_length"),
        F.max("text_length").alias("max_length"),
        F.stddev_samp("text_length").alias("std_length"),
    )


def monthly_review_trend(reviews: DataFrame) -> DataFrame:
    """Aggregate volume, rating, sentiment and helpfulness by UTC month; null dates form one row."""
    month_start = F.trunc(epoch_to_date(F.col("unixreviewtime")), "month")
    return reviews.groupBy(month_start.alias("month_start")).agg(
        F.count("*").alias("review_count"),
        F.avg(finite(F.col("overall"))).alias("avg_rating"),
        F.avg(sentiment(F.col("overall"))).alias("positive_share"),
        F.avg(helpful_ratio(F.col("helpful"))).alias("avg_helpful_ratio"),
    )


def features_by_rating(reviews: DataFrame) -> DataFrame:
    """Average the length, punctuation counts and summary presence of labelled reviews by rating."""
    return (
        review_text_features(labelled(reviews))
        .groupBy("rating")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("text_length").alias("avg_text_length"),
            F.avg("word_count").alias("avg_word_count"),
            F.avg("exclamation_count").alias("avg_exclamations"),
            F.avg("question_count").alias("avg_questions"),
            share(F.col("summary").isNotNull()).alias("summary_share"),
        )
    )


def approx_length_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate raw text length quantiles per rating, with a rank error of ``1 / accuracy``."""
    probabilities = list(LENGTH_QUANTILES.values())
    quantiles = F.percentile_approx(F.length("reviewtext"), probabilities, accuracy)
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(LENGTH_QUANTILES)
    ]
    return (
        labelled(reviews)
        .groupBy("rating")
        .agg(F.count("*").alias("review_count"), *quantile_cols)
    )


def approx_item_reviewers(reviews: DataFrame, precision: int = 14) -> DataFrame:
    """Return the review count and approximate distinct reviewer count for each item.

    A theta sketch keeps the ``2 ** precision`` lowest reviewer hashes. It is small and exact for
    long-tail items, bounded in size for popular items (0.8% standard error at the default
    precision), and unaffected by row order or duplicate reviews.
    """
    # Hash first so that empty reviewer ids are counted; the sketch itself skips empty strings.
    reviewer_hash = F.when(F.col("reviewerid").isNotNull(), F.xxhash64("reviewerid"))
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(reviewer_hash, precision))
    return (
        reviews.filter(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.count("*").alias("review_count"), estimate.alias("reviewers"))
    )
