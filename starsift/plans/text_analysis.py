"""Job that profiles review text and evaluates a rating model on hashed TF-IDF features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.filesystem import join
from starsift.functions.ratings import RATINGS
from starsift.models.hashing import BUCKETS, HashedTfidf, fit_hashed_classifier
from starsift.operators.quality import usable
from starsift.operators.sampling import TEST, TRAIN, random_split
from starsift.operators.statistics import count_by_rating, summarize_lengths
from starsift.operators.text_features import TEXT_FEATURES, review_text_features
from starsift.plans.training import Options
from starsift.runtime import collect_bounded, map_concurrently, ensure_parallelism
from starsift.sources.csv_exports import write_csv
from starsift.sources.reviews import open_reviews
from starsift.sources.tables import overwrite_table, write_report

PREVIEW_ROWS = 1_000

_MAX_REPORT_ROWS = 100_000


def run_text_analysis(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    stop_words: Sequence[str],
    input_format: str = "parquet",
    options: Options = Options(max_features=BUCKETS),
) -> DataFrame:
    """Return each usable review's text features, ``split`` and predicted rating.

    Writes ``text_features``, their CSV ``preview``, ``predictions`` and a report to ``output_dir``.
    ``options.max_features`` sets the number of hash buckets.
    """
    with open_reviews(spark, input_path, input_format) as reviews:
        loaded_count = reviews.count()
        features = review_text_features(ensure_parallelism(reviews, "review_id"))
        features = overwrite_table(features, join(output_dir, "text_features"))
        write_csv(preview_rows(reviews), join(output_dir, "preview"))
    scored = _predict_ratings(features, stop_words, options)
    predictions = overwrite_table(scored, join(output_dir, "predictions"))
    write_report(
        spark, output_dir, {"loaded": loaded_count} | _build_report(predictions)
    )
    return predictions


def preview_rows(reviews: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return text features for the usable reviews with the lowest ``review_id``, in one partition.

    Each task emits only its local top N rows, and text is cleaned only after the limit is applied.
    """
    return review_text_features(
        usable(reviews).orderBy("review_id").limit(num_rows).coalesce(1)
    )


def _predict_ratings(
    features: DataFrame, stop_words: Sequence[str], options: Options
) -> DataFrame:
    is_labelled = F.col("rating").isin(*RATINGS)
    dataset = features.select("review_id", *TEXT_FEATURES)
    split = options.bounded(
        dataset.filter(is_labelled), random_split(test_share=options.test_size)
    )
    vectors = HashedTfidf.fit(dataset, stop_words, options.max_features).transform(
        dataset.withColumn("split", F.when(is_labelled, split))
    )
    model = fit_hashed_classifier(vectors.filter(F.col("split") == TRAIN), "rating")
    prediction = F.when(is_labelled, model.predict(F.col("features")))
    return vectors.withColumn("prediction", prediction).drop("features")


def _build_report(predictions: DataFrame) -> dict:
    is_test = F.col("split") == TEST
    is_correct = (F.col("prediction") == F.col("rating")).cast("int")
    metrics_df = predictions.agg(
        F.count("*").alias("cleaned"),
        F.count_if(F.col("split") == TRAIN).alias("trained_on"),
        F.count_if(is_test).alias("tested"),
        F.avg(F.when(is_test, is_correct)).alias("accuracy"),
    )
    (metrics,), (length_stats,), rating_counts = map_concurrently(
        predictions.sparkSession,
        lambda summary: collect_bounded(
            summary, _MAX_REPORT_ROWS, "The report"
        ).to_pylist(),
        [metrics_df, summarize_lengths(predictions), count_by_rating(predictions)],
    )
    return metrics | {"text_length": length_stats, "ratings": rating_counts}
