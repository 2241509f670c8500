"""Queries that score text with saved linear models and evaluate those models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.inference import model_checks
from starsift.inference.scoring import with_prediction
from starsift.models.catalog import PRODUCTION_MODEL_NAME, ModelCatalog
from starsift.models.encoder import Encoder
from starsift.plans.serving import score_with_best_model, run_batch_scoring
from starsift.queries import inputs
from starsift.runtime import new_scratch_path
from starsift.sources.tables import load_table, table_path


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's predicted rating and confidence for each review."""
    reviews = inputs.load_review_texts(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    scored = with_prediction(reviews, model, F.col("reviewtext"))
    return scored.select("review_id", "rating", "confidence")


def score_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the batch requests and score each text, preserving its position in the batch."""
    input_path = table_path(data_dir, "batch_requests")
    output_path = new_scratch_path(spark, "batch-answers")
    return run_batch_scoring(
        spark, input_path, output_path, inputs.load_saved_model(spark, data_dir)
    )


def score_with_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the rating experiment's best linear model and use it to score the requests."""
    return score_with_best_model(
        inputs.requests(spark, data_dir),
        load_table(spark, data_dir, "model_runs"),
        ModelCatalog.open(spark, data_dir),
        new_scratch_path(spark, PRODUCTION_MODEL_NAME),
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved five-class model on the same labelled reviews."""
    catalog = ModelCatalog.open(spark, data_dir)
    return model_checks.compare_catalog_models(
        inputs.load_review_texts(spark, data_dir), catalog
    )


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved encoder with the production model to see where its cost is justified."""
    linear_model = inputs.load_saved_model(spark, data_dir)
    encoder = Encoder.open(spark, data_dir)
    return model_checks.compare_families(
        inputs.load_review_texts(spark, data_dir), linear_model, encoder
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the production model's calibration by comparing confidence with accuracy."""
    model = inputs.load_saved_model(spark, data_dir)
    return model_checks.confidence_calibration(
        inputs.load_review_texts(spark, data_dir), model
    )


def rating_text_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose predicted and actual ratings differ by at least two stars."""
    model = inputs.load_saved_model(spark, data_dir)
    return model_checks.rating_text_mismatch(inputs.reviews(spark, data_dir), model)


def item_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted text sentiment with rating-based sentiment for each item."""
    model = inputs.load_saved_model(spark, data_dir, "sentiment")
    return model_checks.item_sentiment_rollup(
        inputs.load_review_texts(spark, data_dir), model
    )


def request_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production vocabulary's daily coverage of request tokens to guide retraining."""
    terms = load_table(spark, data_dir, "model_terms").filter(
        F.col("model_name") == PRODUCTION_MODEL_NAME
    )
    stop_words = inputs.stop_words(spark, data_dir)
    return model_checks.vocabulary_coverage(
        inputs.requests(spark, data_dir), terms, stop_words
    )
