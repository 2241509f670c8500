"""Queries that enrich reviews and build item and reviewer profiles."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import votes
from starsift.operators import profiles
from starsift.plans.enrichment import run_enrichment
from starsift.plans.incremental import EnrichedTable, ProfileTable, is_dated_on_or_after
from starsift.queries import inputs
from starsift.queries.inputs import AS_OF
from starsift.runtime import new_scratch_path
from starsift.sources.tables import table_path

# Incremental queries treat reviews from one month before the as-of date onward as new.
INCREMENT_START = dt.date(2014, 12, 1)


def parse_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's helpful votes, total votes and their ratio."""
    helpful = F.col("helpful")
    return inputs.reviews(spark, data_dir).select(
        "review_id",
        votes.helpful_votes(helpful).alias("helpful_votes"),
        votes.total_votes(helpful).alias("total_votes"),
        votes.helpful_ratio(helpful).alias("helpful_ratio"),
    )


def enrich_reviews_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Write and return the enriched review table."""
    input_path = table_path(data_dir, "reviews")
    return run_enrichment(spark, input_path, new_scratch_path(spark, "enriched"), as_of)


def csv_to_enriched_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Write and return the enriched table built from the CSV exports."""
    staging_path, _ = inputs.stage_exports(spark, data_dir)
    enriched = run_enrichment(
        spark, staging_path, new_scratch_path(spark, "enriched"), as_of, "csv"
    )
    return enriched.drop("review_id")


def recommendation_features(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return each enriched review with its flags and its reviewer and item profiles."""
    return profiles.enrich_for_recommendation(inputs.reviews(spark, data_dir), as_of)


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's rating mean and standard deviation, review count and helpfulness."""
    return profiles.build_profiles(inputs.reviews(spark, data_dir), profiles.USER)


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's rating mean and standard deviation, review count and helpfulness."""
    return profiles.build_profiles(inputs.reviews(spark, data_dir), profiles.ITEM)


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's mean rating and total review count."""
    return profiles.item_summary(inputs.reviews(spark, data_dir))


def incremental_enrich_merge(
    spark: SparkSession,
    data_dir: str,
    since: dt.date = INCREMENT_START,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Enrich and store older reviews, merge those from ``since`` onward and return the table."""
    reviews = inputs.reviews(spark, data_dir)
    is_new = is_dated_on_or_after(since)
    table = EnrichedTable(spark, new_scratch_path(spark, "enriched"), as_of)
    table.rebuild(reviews.filter(~is_new))
    table.merge(reviews.filter(is_new))
    return table.read()


def incremental_user_profiles(
    spark: SparkSession, data_dir: str, since: dt.date = INCREMENT_START
) -> DataFrame:
    """Return profiles built from older reviews and updated with those from ``since`` onward."""
    reviews = inputs.reviews(spark, data_dir)
    is_new = is_dated_on_or_after(since)
    table = ProfileTable(spark, new_scratch_path(spark, "user-profiles"))
    table.rebuild(reviews.filter(~is_new))
    table.apply(reviews.filter(is_new))
    return table.read()
