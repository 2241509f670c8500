"""Promote the best run of each model family to production using only the run log."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.filesystem import join
from starsift.models.encoder import Encoder, max_probability, argmax_rating
from starsift.models.linear import TextModel
from starsift.models.store import load_model, load_params, save_model
from starsift.operators import runs as run_operators
from starsift.operators.runs import ENCODER_FAMILY, LINEAR_FAMILY
from starsift.plans.experiments import RATING_EXPERIMENT
from starsift.plans.tracking import RunLog
from starsift.runtime import checkpoint
from starsift.sources.tables import overwrite_table, write_report

log = logging.getLogger(__name__)

FAMILIES = {LINEAR_FAMILY: TextModel, ENCODER_FAMILY: Encoder}


class Promotion(NamedTuple):
    """The best run of a model family and the number of candidate runs."""

    family: str
    logged_runs: int
    run_id: str
    run_name: str
    test_samples: int | None
    accuracy: float


def promote_from_log(
    run_log: RunLog, output_dir: str, experiment: str = RATING_EXPERIMENT
) -> list[Promotion]:
    """Promote each family's most accurate run (latest on ties) to ``output_dir/<family>``.

    Also writes a ``leaderboard`` of all logged runs and a report to ``output_dir``. All selected
    models are loaded before any is saved, so a missing or malformed one raises :class:`ModelError`
    and leaves production unchanged. A family with no evaluated run keeps its current model.
    """
    spark = run_log.spark
    runs = checkpoint(run_log.runs.read())
    best_runs = [
        _select_best_run(run_log, runs, experiment, family) for family in FAMILIES
    ]
    if not (best_runs := [run for run in best_runs if run]):
        raise InputError(f"{run_log.folder} holds no evaluated run of {experiment!r}")
    paths = [run_log.model_path(run.run_id) for run in best_runs]
    models = [
        load_model(spark, FAMILIES[run.family], path)
        for run, path in zip(best_runs, paths)
    ]
    for run, model, path in zip(best_runs, models, paths):
        params = load_params(spark, path) | {"run_id": run.run_id}
        save_model(spark, model, join(output_dir, run.family), params)
    leaderboard = run_operators.leaderboard(runs).orderBy("experiment", "place")
    overwrite_table(leaderboard, join(output_dir, "leaderboard"))
    write_report(spark, output_dir, {run.family: run._asdict() for run in best_runs})
    return best_runs


def score_with_promoted_models(
    requests: DataFrame, promotions: Sequence[Promotion], production_dir: str
) -> DataFrame:
    """Reload promoted models and return one prediction per request and family, with run metadata.

    Null or empty text gets a null rating. All families are scored in one pass, and requests are
    deduplicated after scoring to avoid shuffling the text.
    """
    text = F.when(F.col("text") != "", F.col("text"))

    def score_family(family: str) -> Column:
        model = load_model(
            requests.sparkSession, FAMILIES[family], join(production_dir, family)
        )
        score_fn = model.logits if family == ENCODER_FAMILY else model.predict
        return score_fn(text).alias(family)

    def build_prediction(promotion: Promotion) -> Column:
        output = F.col(promotion.family)
        if promotion.family == ENCODER_FAMILY:
            rating = argmax_rating(output)
            confidence = max_probability(output)
        else:
            rating = output["label"]
            confidence = output["confidence"]
        columns = {
            "family": F.lit(promotion.family),
            "request_id": F.col("request_id"),
            "logged_runs": F.lit(promotion.logged_runs).cast("bigint"),
            "run_name": F.lit(promotion.run_name),
            "test_samples": F.lit(promotion.test_samples).cast("bigint"),
            "accuracy": F.lit(promotion.accuracy),
            "rating": rating.cast("double"),
            "confidence": confidence,
        }
        return F.struct(*(value.alias(name) for name, value in columns.items()))

    scored = requests.select(
        "request_id", *(score_family(promotion.family) for promotion in promotions)
    )
    return scored.dropDuplicates(["request_id"]).select(
        F.inline(F.array(*map(build_prediction, promotions)))
    )


def _select_best_run(
    run_log: RunLog, runs: DataFrame, experiment: str, family: str
) -> Promotion | None:
    candidates = run_operators.get_evaluated_runs(runs, experiment, family)
    if (best := candidates.orderBy(*run_operators.leaderboard_order()).first()) is None:
        log.warning("Experiment %r has no evaluated %s run", experiment, family)
        return None
    metric_filter = (F.col("run_id") == best.run_id) & (
        F.col("metric") == "test_samples"
    )
    metric_row = run_log.metrics.read().filter(metric_filter).first()
    test_samples = metric_row and int(metric_row.value)
    return Promotion(
        family,
        candidates.count(),
        best.run_id,
        best.run_name,
        test_samples,
        best.accuracy,
    )
