"""Input loaders shared by the queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starsift.models.catalog import PRODUCTION_MODEL_NAME, ModelCatalog
from starsift.models.linear import TextModel
from starsift.runtime import new_scratch_path, ensure_parallelism
from starsift.sources.landing import land_exports
from starsift.sources.tables import load_stop_words, load_table, table_path

# Reference date for computing review age, fixed so that results are reproducible.
AS_OF = dt.date(2015, 1, 1)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review table."""
    return load_table(spark, data_dir, "reviews")


def load_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review table, partitioned to use all cores for text processing."""
    return ensure_parallelism(reviews(spark, data_dir), "review_id")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the single-text requests, including redeliveries, partitioned to use all cores."""
    return ensure_parallelism(load_table(spark, data_dir, "predict_requests"))


def stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Load the stop words."""
    return load_stop_words(spark, table_path(data_dir, "stop_words"))


def load_saved_model(
    spark: SparkSession, data_dir: str, name: str = PRODUCTION_MODEL_NAME
) -> TextModel:
    """Load the named model from the catalog in ``data_dir``."""
    return ModelCatalog.open(spark, data_dir).load(name)


def stage_exports(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Write the CSV exports to a landing directory and return its path and file listing."""
    landing_dir = new_scratch_path(spark, "landing")
    return landing_dir, land_exports(
        load_table(spark, data_dir, "review_files"), landing_dir
    )
