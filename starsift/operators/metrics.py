"""Classification metrics over held-out predictions: ``run_id, review_id, label, prediction``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.numbers import share
from starsift.operators.joins import Lookup, join_lookups
from starsift.runtime import map_concurrently

# Exclusive upper bounds of the short and medium review length bands.
SHORT_BELOW, MEDIUM_BELOW = 100, 500


def get_valid_predictions(predictions_df: DataFrame) -> DataFrame:
    """Drop rows with a null label or prediction and deduplicate the rest."""
    valid_df = predictions_df.filter(
        F.col("label").isNotNull() & F.col("prediction").isNotNull()
    )
    return valid_df.select("run_id", "review_id", "label", "prediction").distinct()


def absolute_error(label: Column, prediction: Column) -> Column:
    """Return the absolute error between two integer classes, using bigint to avoid overflow."""
    return F.abs(label.cast("bigint") - prediction)


def accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compute test size, correct count and accuracy per run, for batch or streaming input."""
    correct_count = F.count_if(F.col("label") == F.col("prediction"))
    return predictions_df.groupBy("run_id").agg(
        F.count("*").alias("test_samples"),
        correct_count.alias("correct"),
        (correct_count / F.count("*")).alias("accuracy"),
    )


def confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Return each run's non-zero confusion matrix cells, as counts and normalised by label."""
    label_total = F.sum("review_count").over(Window.partitionBy("run_id", "label"))
    return _confusion_counts(predictions_df).withColumn(
        "label_share", F.col("review_count") / label_total
    )


def classification_report(predictions_df: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support for each class in a run's labels or predictions."""
    return _per_class_metrics(predictions_df).drop("hits")


def metric_rows(predictions_df: DataFrame) -> DataFrame:
    """Return each run's metrics in the metrics table's long format: ``run_id, metric, value``."""

    def build_metric(name: Column, amount_col: str, divisor: Column) -> Column:
        amount = F.col(amount_col).cast("double")
        return F.struct(
            name.alias("metric"), amount.alias("amount"), divisor.alias("divisor")
        )

    null_divisor = F.lit(None).cast("bigint")
    metric_structs = F.array(
        build_metric(F.lit("test_samples"), "support", null_divisor),
        build_metric(F.lit("accuracy"), "hits", F.col("support")),
        *(
            build_metric(
                F.format_string(f"{metric}_rating_%d", "rating"), metric, null_divisor
            )
            for metric in ("precision", "recall", "f1")
        ),
    )
    value = F.sum("amount") / F.coalesce(F.sum("divisor"), F.lit(1))
    return (
        _per_class_metrics(predictions_df)
        .select("run_id", F.inline(metric_structs))
        .groupBy("run_id", "metric")
        .agg(value.alias("value"))
    )


def accuracy_by_length(
    predictions_df: DataFrame, runs_df: DataFrame, reviews_df: DataFrame
) -> DataFrame:
    """Compute accuracy and mean absolute error per experiment and review length band, across runs."""
    length = F.length("reviewtext")
    length_band = (
        F.when(length < SHORT_BELOW, "short")
        .when(length < MEDIUM_BELOW, "medium")
        .when(length.isNotNull(), "long")
    )
    lookup_dfs = {
        "run_id": runs_df.select("run_id", "experiment"),
        "review_id": reviews_df.select("review_id", length_band.alias("length_band")),
    }
    lookups = map_concurrently(
        runs_df.sparkSession, lambda key: Lookup.of(lookup_dfs[key], key), lookup_dfs
    )
    keyed_df = predictions_df.withColumn("row_id", F.xxhash64("run_id", "review_id"))
    return (
        join_lookups(keyed_df, lookups, "row_id")
        .fillna({"length_band": "unknown"})
        .groupBy("experiment", "length_band")
        .agg(
            F.count("*").alias("predictions"),
            share(F.col("label") == F.col("prediction")).alias("accuracy"),
            F.avg(absolute_error(F.col("label"), F.col("prediction"))).alias(
                "mean_abs_error"
            ),
        )
    )


def _confusion_counts(predictions_df: DataFrame) -> DataFrame:
    grouped = predictions_df.groupBy("run_id", "label", "prediction")
    return grouped.agg(F.count("*").alias("review_count"))


def _per_class_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute metrics per run and class, counting each row towards its true and predicted class."""
    is_actual = F.col("rating") == F.col("label")
    is_predicted = F.col("rating") == F.col("prediction")
    classes = F.explode(F.array_distinct(F.array("label", "prediction")))
    class_counts_df = (
        predictions_df.withColumn("rating", classes)
        .groupBy("run_id", "rating")
        .agg(
            F.count_if(is_actual).alias("support"),
            F.count_if(is_predicted).alias("guesses"),
            F.count_if(is_actual & is_predicted).alias("hits"),
        )
    )

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    true_positives = F.col("hits")
    support = F.col("support")
    predicted_positives = F.col("guesses")
    return class_counts_df.select(
        "run_id",
        "rating",
        divide_or_zero(true_positives, predicted_positives).alias("precision"),
        divide_or_zero(true_positives, support).alias("recall"),
        divide_or_zero(2 * true_positives, support + predicted_positives).alias("f1"),
        "support",
        "hits",
    )
