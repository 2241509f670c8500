"""Job that compares three rating classifiers and promotes the best one."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.filesystem import join
from starsift.models.catalog import PRODUCTION_MODEL_NAME
from starsift.models.linear import TextModel, predict_labels
from starsift.models.logistic import Objective
from starsift.models.store import load_model, save_model
from starsift.operators.metrics import metric_rows
from starsift.operators.runs import LINEAR_FAMILY
from starsift.operators.sampling import TEST, TRAIN
from starsift.operators.terms import RATING_VOCAB_SPEC
from starsift.plans import training
from starsift.plans.tracking import Run, RunLog
from starsift.plans.training import Options
from starsift.runtime import ensure_parallelism
from starsift.sources.reviews import open_reviews
from starsift.sources.tables import overwrite_table, write_report

RATING_EXPERIMENT = "rating_prediction"
VARIANTS = {
    "logistic_regression": training.RATING_L2,
    "logistic_regression_balanced": training.RATING_BALANCED,
    "logistic_regression_l1": training.RATING_L1,
}


class VariantResults(NamedTuple):
    """Rating models keyed by name, and their runs in the same order."""

    models: dict[str, TextModel]
    runs: list[Run]


def evaluate_variants(
    reviews: DataFrame,
    split_df: DataFrame,
    stop_words: Sequence[str],
    options: Options,
    variants: Mapping[str, Objective] = VARIANTS,
) -> VariantResults:
    """Fit and evaluate each variant on ``split_df``, the train/test split of labelled reviews."""
    spec = options.capped(RATING_VOCAB_SPEC)
    tfidf = training.fit_rating_tfidf(
        ensure_parallelism(reviews, "review_id"), stop_words, spec
    )
    train_df, test_df = (
        split_df.filter(F.col("split") == split) for split in (TRAIN, TEST)
    )
    models = dict(
        zip(variants, training.train_rating_models(train_df, tfidf, variants.values()))
    )

    metrics = defaultdict(dict)
    predictions = _predict(test_df, models).withColumnsRenamed(
        {"variant": "run_id", "rating": "label"}
    )
    for name, metric, value in metric_rows(predictions).collect():
        metrics[name][metric] = value
    runs = [
        Run(
            experiment=RATING_EXPERIMENT,
            run_name=(
                name if name.startswith(LINEAR_FAMILY) else f"{LINEAR_FAMILY}_{name}"
            ),
            model_name=name,
            params=options.params(spec, objective),
            metrics=metrics[name],
        )
        for name, objective in variants.items()
    ]
    return VariantResults(models, runs)


def log_linear_run(
    run_log: RunLog,
    reviews: DataFrame,
    stop_words: Sequence[str],
    options: Options = Options(),
) -> Run:
    """Train one L2 rating model and log the run as ``linear_<max_features>``."""
    variant = {f"{LINEAR_FAMILY}_{options.max_features}": training.RATING_L2}
    split_df = training.split_by_rating(reviews, options)
    models, runs = evaluate_variants(reviews, split_df, stop_words, options, variant)
    run_log.add(runs, list(models.values()))
    return runs[0]


def run_rating_experiments(
    spark: SparkSession,
    source: str,
    output: str,
    stop_words: Sequence[str],
    input_format: str = "parquet",
    options: Options = Options(),
    run_log: RunLog | None = None,
) -> DataFrame:
    """Fit all variants on the same split, and return their predictions for each labelled review.

    Writes the most accurate model (as ``production``), the ``predictions`` table and a report to
    ``output``. Ties go to the later variant. The runs and their models are appended to
    ``run_log``, which defaults to ``<output>/tracking``.
    """
    run_log = run_log or RunLog(spark, join(output, "tracking"))
    with open_reviews(spark, source, input_format) as reviews:
        split_df = training.split_by_rating(reviews, options)
        models, runs = evaluate_variants(reviews, split_df, stop_words, options)
        run_log.add(runs, list(models.values()))

        ranked_runs = sorted(reversed(runs), key=lambda run: -run.metrics["accuracy"])
        best_variant = ranked_runs[0].model_name
        save_model(
            spark,
            models[best_variant],
            join(output, PRODUCTION_MODEL_NAME),
            ranked_runs[0].params,
        )
        models[best_variant] = load_model(
            spark, TextModel, join(output, PRODUCTION_MODEL_NAME)
        )

        accuracies = {run.model_name: run.metrics["accuracy"] for run in ranked_runs}
        accuracy_map = F.map_from_arrays(
            F.lit(list(accuracies)), F.lit(list(accuracies.values()))
        )
        predictions = _predict(split_df, models).withColumns(
            {
                "accuracy": accuracy_map[F.col("variant")],
                "promoted": F.col("variant") == best_variant,
            }
        )
        saved_predictions = overwrite_table(predictions, join(output, "predictions"))
    write_report(spark, output, {"promoted": best_variant, "accuracy": accuracies})
    return saved_predictions


def _predict(df: DataFrame, models: Mapping[str, TextModel]) -> DataFrame:
    """Score every row with every model in a single pass over the texts."""
    classifiers_by_tfidf = defaultdict(dict)
    prediction_cols = []
    for name, model in models.items():
        classifiers_by_tfidf[model.tfidf][name] = model.classifier
    for tfidf, classifiers in classifiers_by_tfidf.items():
        labels = predict_labels(tfidf, list(classifiers.values()), F.col("reviewtext"))
        prediction_cols += [
            labels[index].alias(name) for index, name in enumerate(classifiers)
        ]
    id_cols = ["review_id", "rating", "split"]
    unpivoted = df.select(*id_cols, *prediction_cols).unpivot(
        id_cols, list(models), "variant", "prediction"
    )
    return unpivoted.select("variant", *id_cols, "prediction")
