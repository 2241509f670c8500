"""Queries that summarise the review table."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import quality, statistics
from starsift.queries import inputs


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews at each pipeline stage, from loading to the train/test split."""
    return quality.stage_counts(inputs.reviews(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable reviews per star rating."""
    return statistics.rating_distribution(inputs.reviews(spark, data_dir))


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min, max and standard deviation of cleaned text length."""
    return statistics.length_stats(inputs.reviews(spark, data_dir))


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review volume, rating, sentiment and helpfulness by month."""
    return statistics.monthly_review_trend(inputs.reviews(spark, data_dir))


def features_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate length, punctuation and summary usage by rating to find predictive features."""
    return statistics.features_by_rating(inputs.load_review_texts(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail length quantiles per rating to tune length filters and limits."""
    return statistics.approx_length_quantiles(inputs.reviews(spark, data_dir))


def approx_item_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per item."""
    return statistics.approx_item_reviewers(inputs.reviews(spark, data_dir))
