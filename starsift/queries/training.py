"""Queries that train, evaluate and save linear text models."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.filesystem import join
from starsift.inference.scoring import score_unique_requests
from starsift.models.catalog import PRODUCTION_MODEL_NAME, ModelCatalog
from starsift.models.encoder import Encoder
from starsift.models.logistic import Objective
from starsift.models.store import save_model
from starsift.operators.enrich import ENRICHED_COLUMNS
from starsift.operators.terms import RATING_VOCAB_SPEC, SENTIMENT_VOCAB_SPEC
from starsift.plans import promotion, training
from starsift.plans.encoder_training import log_encoder_run
from starsift.plans.end_to_end import run_end_to_end
from starsift.plans.enrichment import run_enrichment
from starsift.plans.experiments import log_linear_run, run_rating_experiments
from starsift.plans.registry import Registry, register_rating_models
from starsift.plans.sentiment import run_sentiment_features
from starsift.plans.serving import load_or_train
from starsift.plans.text_analysis import run_text_analysis
from starsift.plans.tracking import RunLog
from starsift.queries import inputs
from starsift.runtime import new_scratch_path
from starsift.sources.tables import table_path


def text_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile review texts, evaluate a hashed TF-IDF rating model and return its predictions."""
    source = table_path(data_dir, "reviews")
    output = new_scratch_path(spark, "text-analysis")
    return run_text_analysis(spark, source, output, inputs.stop_words(spark, data_dir))


def sentiment_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sentiment model on the enriched table and return the added features."""
    output = new_scratch_path(spark, "sentiment")
    enriched_path = join(output, "enriched")
    run_enrichment(spark, table_path(data_dir, "reviews"), enriched_path, inputs.AS_OF)
    features = run_sentiment_features(
        spark, enriched_path, output, inputs.stop_words(spark, data_dir)
    )
    return features.drop(*ENRICHED_COLUMNS)


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV exports and return the recommendation features."""
    export_dir, _ = inputs.stage_exports(spark, data_dir)
    output = new_scratch_path(spark, "end-to-end")
    stop_words = inputs.stop_words(spark, data_dir)
    features = run_end_to_end(spark, export_dir, output, stop_words, inputs.AS_OF)
    return features.drop("review_id", "split", "probability", "prediction")


def rating_experiments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three rating models on one split, promote the best and return all predictions."""
    source = table_path(data_dir, "reviews")
    output = new_scratch_path(spark, "experiments")
    return run_rating_experiments(
        spark, source, output, inputs.stop_words(spark, data_dir)
    )


def promote_from_run_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log three training runs, promote the best per model family and score the requests."""
    reviews = inputs.reviews(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    run_log = RunLog(spark, new_scratch_path(spark, "tracking"))
    production_path = new_scratch_path(spark, PRODUCTION_MODEL_NAME)
    log_linear_run(run_log, reviews, stop_words)
    log_encoder_run(run_log, reviews, Encoder.open(spark, data_dir))
    log_linear_run(run_log, reviews, stop_words, training.Options(max_features=100))
    promoted = promotion.promote_from_log(run_log, production_path)
    return promotion.score_with_promoted_models(
        inputs.requests(spark, data_dir), promoted, production_path
    )


def register_models_job(
    spark: SparkSession,
    data_dir: str,
    max_features: int = 5_000,
    test_size: float = 0.2,
) -> DataFrame:
    """Register newly trained rating models in a copy of the catalog and compare all models."""
    reviews = inputs.reviews(spark, data_dir)
    registry = Registry(spark, new_scratch_path(spark, "models"))
    registry.replace(ModelCatalog.open(spark, data_dir))
    register_rating_models(registry, reviews, training.Options(max_features, test_size))
    return registry.overview(inputs.load_review_texts(spark, data_dir))


def train_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sentiment model on all review texts, save it and return its term weights."""
    reviews = inputs.load_review_texts(spark, data_dir)
    model = training.train_sentiment_model(reviews, inputs.stop_words(spark, data_dir))
    params = asdict(SENTIMENT_VOCAB_SPEC) | asdict(training.SENTIMENT)
    save_model(spark, model, new_scratch_path(spark, "sentiment-model"), params)
    return model.weight_table(spark).filter(F.col("rating") == 1).drop("rating")


def train_rating_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the five-class rating model with an L2 penalty, and return its weights."""
    return _rating_weights(spark, data_dir, training.RATING_L2)


def train_rating_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`train_rating_l2`, but with balanced class weights."""
    return _rating_weights(spark, data_dir, training.RATING_BALANCED)


def train_rating_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a sparse one-vs-rest rating model, and return its weights."""
    return _rating_weights(spark, data_dir, training.RATING_L1)


def train_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold-start serving with no saved model: train a small one and score the requests."""
    reviews = inputs.load_review_texts(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    model = load_or_train(reviews, stop_words, new_scratch_path(spark, "serving-model"))
    return score_unique_requests(inputs.requests(spark, data_dir), model)


def _rating_weights(
    spark: SparkSession, data_dir: str, objective: Objective
) -> DataFrame:
    reviews = inputs.load_review_texts(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    model = training.train_rating_model(reviews, stop_words, objective)
    params = asdict(RATING_VOCAB_SPEC) | asdict(objective)
    save_model(spark, model, new_scratch_path(spark, "rating-model"), params)
    return model.weight_table(spark)
