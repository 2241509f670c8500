"""Queries over the training run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.ranking import with_group_row_number

LINEAR_FAMILY = "linear"
ENCODER_FAMILY = "encoder"


def logged_accuracy() -> Column:
    """Return a run's accuracy, or null for failed and unevaluated runs, which log null or NaN."""
    return F.nanvl("accuracy", F.lit(None))


def leaderboard_order() -> list[Column]:
    """Return the leaderboard sort order: highest accuracy, then latest start time, then run ID."""
    return [F.desc_nulls_last("accuracy"), F.desc("started_at"), F.asc("run_id")]


def leaderboard(runs_df: DataFrame) -> DataFrame:
    """Rank the runs within each experiment, with unevaluated runs last."""
    entries_df = runs_df.select(
        "run_id",
        "experiment",
        "run_name",
        logged_accuracy().alias("accuracy"),
        "started_at",
    )
    return with_group_row_number(entries_df, "experiment", leaderboard_order()).drop(
        "started_at"
    )


def get_best_runs(runs_df: DataFrame) -> DataFrame:
    """Return the most accurate run per experiment, flagging whether its model family is servable."""
    recency_key = F.to_timestamp_ntz(F.lit("1970-01-01")) - F.col("started_at")
    # The minimum struct is the top-ranked run; partial aggregation keeps one per experiment per task.
    sort_key = F.struct(
        -F.col("accuracy"), recency_key, "run_id", "run_name", "accuracy"
    )
    best_runs_df = (
        runs_df.filter(logged_accuracy().isNotNull())
        .groupBy("experiment")
        .agg(F.min(sort_key).alias("best"))
        .select("experiment", "best.run_id", "best.run_name", "best.accuracy")
    )
    is_linear = F.coalesce(F.col("run_name").contains(LINEAR_FAMILY), F.lit(False))
    return best_runs_df.withColumn("is_linear", is_linear)


def get_evaluated_runs(runs_df: DataFrame, experiment: str, family: str) -> DataFrame:
    """Return the runs with a logged accuracy for the given experiment and model family."""
    return runs_df.filter(
        (F.col("experiment") == experiment)
        & F.col("run_name").contains(family)
        & logged_accuracy().isNotNull()
    )


def get_best_servable_run(
    runs_df: DataFrame,
    models_df: DataFrame,
    experiment: str,
    family: str = LINEAR_FAMILY,
) -> DataFrame:
    """Return the model family's best evaluated run that has a saved model (at most one row)."""
    candidates_df = get_evaluated_runs(runs_df, experiment, family)
    servable_df = candidates_df.join(
        models_df.select("model_name"), "model_name", "left_semi"
    )
    return servable_df.orderBy(*leaderboard_order()).limit(1)


def get_model_info(
    models_df: DataFrame, terms_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Return each saved model with statistics on its vocabulary and registered runs."""
    vocab_stats_df = terms_df.groupBy("model_name").agg(
        F.count("*").alias("vocabulary_size"),
        F.count_if(F.exists("weights", lambda weight: weight != 0)).alias(
            "active_terms"
        ),
    )
    run_stats_df = runs_df.groupBy("model_name").agg(
        F.count("*").alias("run_count"), F.max(logged_accuracy()).alias("best_accuracy")
    )
    return (
        models_df.select("model_name", "kind", "classes", "max_features")
        .join(vocab_stats_df, "model_name", "left")
        .join(run_stats_df, "model_name", "left")
        .fillna(0, ["vocabulary_size", "active_terms", "run_count"])
    )
