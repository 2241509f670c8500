"""Jobs that deploy a model and use it to score stored requests."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starsift.errors import ModelError
from starsift.inference.scoring import score_batches, score_unique_requests
from starsift.models.catalog import ModelCatalog
from starsift.models.linear import TextModel
from starsift.models.store import load_model, save_model
from starsift.operators.runs import get_best_servable_run
from starsift.operators.terms import SERVING_VOCAB_SPEC
from starsift.plans.experiments import RATING_EXPERIMENT
from starsift.plans.training import RATING_SERVING, train_rating_model
from starsift.runtime import ensure_parallelism
from starsift.sources.tables import overwrite_table, read_validated

log = logging.getLogger(__name__)

_PROMOTED_PREDICTIONS_SCHEMA = "request_id bigint, run_id string, model_name string, rating double, confidence double"


def load_or_train(
    reviews: DataFrame, stop_words: Sequence[str], model_path: str
) -> TextModel:
    """Load the model at ``model_path``, or train and save a small one there if loading fails."""
    spark = reviews.sparkSession
    try:
        return load_model(spark, TextModel, model_path)
    except ModelError as error:
        log.warning("Training a serving model, because none loads: %s", error)
    model = train_rating_model(reviews, stop_words, RATING_SERVING, SERVING_VOCAB_SPEC)
    save_model(
        spark, model, model_path, asdict(SERVING_VOCAB_SPEC) | asdict(RATING_SERVING)
    )
    return model


def promote_best_model(
    runs: DataFrame,
    catalog: ModelCatalog,
    model_path: str,
    experiment: str = RATING_EXPERIMENT,
) -> Row | None:
    """Save the best linear run's model to ``model_path`` and return that run, if any."""
    best_run = get_best_servable_run(runs, catalog.models, experiment).first()
    if best_run is None:
        log.warning(
            "Experiment %r has no evaluated linear run with a saved model", experiment
        )
    else:
        save_model(runs.sparkSession, catalog.load(best_run["model_name"]), model_path)
    return best_run


def score_with_best_model(
    requests: DataFrame, runs: DataFrame, catalog: ModelCatalog, model_path: str
) -> DataFrame:
    """Promote and reload the best model, then score requests. Return no rows if none qualifies."""
    spark = requests.sparkSession
    if (best_run := promote_best_model(runs, catalog, model_path)) is None:
        return spark.createDataFrame([], _PROMOTED_PREDICTIONS_SCHEMA)
    predictions = score_unique_requests(
        requests, load_model(spark, TextModel, model_path)
    )
    lineage_cols = [
        F.lit(best_run[name]).alias(name) for name in ("run_id", "model_name")
    ]
    return predictions.select("request_id", *lineage_cols, "rating", "confidence")


def run_batch_scoring(
    spark: SparkSession, input_path: str, output_path: str, model: TextModel
) -> DataFrame:
    """Score a table of multi-text requests and write the predictions and rejections."""
    batches = read_validated(spark, input_path, "batch_requests")
    return overwrite_table(
        score_batches(ensure_parallelism(batches), model), output_path
    )
