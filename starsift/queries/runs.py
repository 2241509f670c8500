"""Queries over logged training runs and their predictions."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import metrics, runs
from starsift.plans.tracking import RunLog
from starsift.queries import inputs
from starsift.runtime import new_scratch_path
from starsift.sources.tables import load_table


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out accuracy and test set size of each run."""
    return metrics.accuracy(_load_predictions(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per rating for each run."""
    return metrics.classification_report(_load_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix of actual versus predicted ratings."""
    return metrics.confusion_matrix(_load_predictions(spark, data_dir))


def run_accuracy_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's held-out accuracy by review length for error analysis."""
    return metrics.accuracy_by_length(
        _load_predictions(spark, data_dir),
        _load_runs(spark, data_dir),
        inputs.reviews(spark, data_dir),
    )


def record_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the logged runs, upsert the metrics of their predictions and return the table."""
    run_log = RunLog(spark, new_scratch_path(spark, "tracking"))
    run_log.import_runs(_load_runs(spark, data_dir))
    run_log.evaluate(load_table(spark, data_dir, "run_predictions"))
    return run_log.overview()


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs of each experiment by accuracy."""
    return runs.leaderboard(_load_runs(spark, data_dir))


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most accurate run of each experiment and flag whether its model is linear."""
    return runs.get_best_runs(_load_runs(spark, data_dir))


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each saved model's type, classes, vocabulary size and registered runs."""
    models, terms = (
        load_table(spark, data_dir, name) for name in ("saved_models", "model_terms")
    )
    return runs.get_model_info(models, terms, _load_runs(spark, data_dir))


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_runs")


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_valid_predictions(load_table(spark, data_dir, "run_predictions"))
