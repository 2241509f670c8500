"""Jobs that train the encoder's rating head or fine-tune the whole encoder."""

from dataclasses import asdict, replace
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.filesystem import join
from starsift.models.encoder import Encoder, argmax_rating
from starsift.models.finetune import Schedule, fine_tune
from starsift.models.head import Epoch, fit_head, iter_head_epochs
from starsift.models.store import load_model, save_model
from starsift.operators.runs import ENCODER_FAMILY
from starsift.plans.experiments import RATING_EXPERIMENT
from starsift.plans.tracking import Run, RunLog
from starsift.plans.training import UNUSED, Options, split_by_rating
from starsift.runtime import checkpoint
from starsift.sources.reviews import open_reviews
from starsift.sources.tables import overwrite_table, write_report

CURVE_SCHEMA = (
    "epoch int, train_rows bigint, test_rows bigint, loss double, accuracy double"
)


class _TrainingResult(NamedTuple):
    encoder: Encoder
    run: Run
    history: list[Epoch]


def run_head_training(
    spark: SparkSession,
    source: str,
    output: str,
    encoder: Encoder,
    input_format: str = "parquet",
    options: Options = Options(),
    run_log: RunLog | None = None,
) -> DataFrame:
    """Fit a new head on the frozen encoder, and return its prediction for each labelled review.

    Writes the new ``checkpoint``, the ``predictions`` table and a report of per-epoch loss and
    accuracy to ``output``. The run and its model are appended to ``run_log``, which defaults to
    ``<output>/tracking``.
    """
    with open_reviews(spark, source, input_format) as reviews:
        split_df = split_by_rating(reviews, options)
        return _write_outputs(
            _train_head("encoder_head", encoder, split_df, options),
            split_df,
            output,
            run_log,
        )


def run_fine_tuning(
    spark: SparkSession,
    source: str,
    output: str,
    encoder: Encoder,
    input_format: str = "parquet",
    options: Options = Options(),
    run_log: RunLog | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Like :func:`run_head_training`, but fine-tune the whole encoder and its existing head."""
    with open_reviews(spark, source, input_format) as reviews:
        split_df = split_by_rating(reviews, options)
        tuned_encoder, history = fine_tune(encoder, split_df, schedule)
        run = _build_run("encoder_finetune", asdict(schedule), options, history[-1])
        return _write_outputs(
            _TrainingResult(tuned_encoder, run, history), split_df, output, run_log
        )


def log_encoder_run(
    run_log: RunLog, reviews: DataFrame, encoder: Encoder, options: Options = Options()
) -> Run:
    """Fit a new head on the frozen encoder and log the run as ``encoder``."""
    result = _train_head(
        ENCODER_FAMILY, encoder, split_by_rating(reviews, options), options
    )
    run_log.add([result.run], [result.encoder])
    return result.run


def training_curve(reviews: DataFrame, encoder: Encoder, epochs: int = 3) -> DataFrame:
    """Return a new head's training loss and test accuracy before training and after each epoch."""
    epoch_results = iter_head_epochs(
        _compute_embeddings(split_by_rating(reviews), encoder), encoder.width
    )
    curve = [metrics for metrics, _ in islice(epoch_results, epochs + 1)]
    return reviews.sparkSession.createDataFrame(curve, CURVE_SCHEMA)


def _compute_embeddings(split_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Compute and checkpoint the embeddings so that every epoch can reuse them."""
    embedding = encoder.embed(F.col("reviewtext")).alias("embedding")
    return checkpoint(
        split_df.filter(F.col("split") != UNUSED).select("rating", "split", embedding)
    )


def _train_head(
    name: str, encoder: Encoder, split_df: DataFrame, options: Options
) -> _TrainingResult:
    head, history = fit_head(_compute_embeddings(split_df, encoder), encoder.width)
    weights = encoder.weights._replace(head=head.weights, head_bias=head.bias)
    run = _build_run(name, {"epochs": history[-1].epoch}, options, history[-1])
    return _TrainingResult(replace(encoder, weights=weights), run, history)


def _build_run(name: str, params: dict, options: Options, last_epoch: Epoch) -> Run:
    params = params | {
        "test_size": options.test_size,
        "max_train_rows": options.max_train_rows,
    }
    metrics = {
        "accuracy": last_epoch.accuracy,
        "loss": last_epoch.loss,
        "train_samples": last_epoch.train_rows,
        "test_samples": last_epoch.test_rows,
    }
    return Run(
        RATING_EXPERIMENT,
        run_name=name,
        model_name=name,
        params=params,
        metrics=metrics,
    )


def _write_outputs(
    result: _TrainingResult, split_df: DataFrame, output: str, run_log: RunLog | None
) -> DataFrame:
    spark = split_df.sparkSession
    path = join(output, "checkpoint")
    encoder, run, history = result
    save_model(spark, encoder, path, run.params)
    prediction = argmax_rating(
        load_model(spark, Encoder, path).logits(F.col("reviewtext"))
    )
    predictions = split_df.select(
        "review_id", "rating", "split", prediction.alias("prediction")
    )
    saved_predictions = overwrite_table(predictions, join(output, "predictions"))
    (run_log or RunLog(spark, join(output, "tracking"))).add([run], [encoder])
    write_report(spark, output, {"epochs": [metrics._asdict() for metrics in history]})
    return saved_predictions
