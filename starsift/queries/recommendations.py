"""Collaborative filtering queries over reviewer-item ratings."""

from pyspark.sql import DataFrame, SparkSession

from starsift.inference import recommend
from starsift.models.offsets import OffsetModel, filter_valid_ratings
from starsift.operators import similarity
from starsift.plans.recommender import on_scale, run_recommender_training
from starsift.queries import inputs
from starsift.runtime import new_scratch_path
from starsift.sources.tables import load_table


def adjusted_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted mean ratings that separate reviewer bias from item quality."""
    return OffsetModel.fit(
        filter_valid_ratings(inputs.reviews(spark, data_dir))
    ).adjusted_ratings()


def train_rating_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict a reviewer's rating of an item and return its predictions."""
    reviews = inputs.reviews(spark, data_dir)
    return run_recommender_training(reviews, new_scratch_path(spark, "recommender"))


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each reviewer's top 10 unreviewed items using a model fit on all valid ratings."""
    reviews = inputs.reviews(spark, data_dir)
    return recommend.recommend_items(reviews, OffsetModel.fit(on_scale(reviews)))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar items for each item, by co-occurrence of positive ratings."""
    return similarity.similar_items(load_table(spark, data_dir, "reader_ratings"))
