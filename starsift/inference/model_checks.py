"""Evaluation and diagnostics for saved models on stored reviews and live requests."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import finite, share
from starsift.functions.ratings import RATINGS, sentiment
from starsift.functions.tokens import extract_terms
from starsift.models.catalog import ModelCatalog
from starsift.models.encoder import Encoder, argmax_rating
from starsift.models.linear import TextModel, predict_per_model
from starsift.operators.joins import Lookup, join_lookups, build_group_lookups
from starsift.operators.metrics import absolute_error
from starsift.operators.quality import labelled, with_text
from starsift.runtime import checkpoint, ensure_parallelism

CONFIDENCE_BINS = 10

_COMPARISON_SCHEMA = (
    "model_name string, review_count bigint, "
    "accuracy double, mean_abs_error double, avg_confidence double"
)


def compare_models(reviews: DataFrame, models: Mapping[str, TextModel]) -> DataFrame:
    """Compute each model's accuracy, mean absolute error and mean confidence in a single pass."""
    if not models:
        return reviews.sparkSession.createDataFrame([], _COMPARISON_SCHEMA)

    def build_summary(name: str, prediction: Column) -> Column:
        return F.struct(
            F.lit(name).alias("model_name"),
            F.count("*").alias("review_count"),
            share(prediction["label"] == F.col("rating")).alias("accuracy"),
            F.avg(absolute_error(F.col("rating"), prediction["label"])).alias(
                "mean_abs_error"
            ),
            F.avg(prediction["confidence"]).alias("avg_confidence"),
        )

    predictions = predict_per_model(list(models.values()), F.col("reviewtext"))
    summaries = [
        build_summary(name, F.col("answers")[index])
        for index, name in enumerate(models)
    ]
    scored = labelled(reviews).select("rating", predictions.alias("answers"))
    return scored.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def compare_catalog_models(reviews: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Run :func:`compare_models` on all five-class models, loading one group at a time."""
    model_groups = catalog.load_in_groups(F.col("classes") == F.lit(list(RATINGS)))
    comparisons = (checkpoint(compare_models(reviews, group)) for group in model_groups)
    return reduce(DataFrame.union, comparisons, compare_models(reviews, {}))


def compare_families(
    reviews: DataFrame, linear: TextModel, encoder: Encoder
) -> DataFrame:
    """Compute per-rating accuracy for a linear model and an encoder, and their agreement rate."""
    text = F.col("reviewtext")
    rating = F.col("rating")
    outputs = linear.predict(text)["label"].alias("linear"), encoder.logits(text).alias(
        "logits"
    )
    linear_prediction = F.col("linear")
    encoder_prediction = argmax_rating(F.col("logits"))
    return (
        labelled(reviews)
        .select("rating", *outputs)
        .groupBy("rating")
        .agg(
            F.count("*").alias("review_count"),
            share(linear_prediction == rating).alias("linear_accuracy"),
            share(encoder_prediction == rating).alias("encoder_accuracy"),
            share(linear_prediction == encoder_prediction).alias("agreement"),
        )
    )


def confidence_calibration(reviews: DataFrame, model: TextModel) -> DataFrame:
    """Compute mean confidence and accuracy in ten equal-width confidence bins."""
    bin_index = F.floor(F.col("answer.confidence") * CONFIDENCE_BINS).cast("int")
    return (
        _score_reviews(labelled(reviews), model)
        .groupBy(F.least(bin_index, F.lit(CONFIDENCE_BINS - 1)).alias("band"))
        .agg(
            F.count("*").alias("review_count"),
            F.avg("answer.confidence").alias("avg_confidence"),
            share(F.col("answer.label") == F.col("rating")).alias("accuracy"),
        )
    )


def rating_text_mismatch(
    reviews: DataFrame, model: TextModel, min_error: int = 2
) -> DataFrame:
    """Return reviews mispredicted by at least ``min_error`` stars, with the item's mean rating."""
    item_mean = F.avg(finite(F.col("overall"))).alias("asin_overall_avg")
    mismatches = (
        _score_reviews(labelled(ensure_parallelism(reviews, "review_id")), model)
        .select("review_id", "asin", "rating", "answer.*")
        .withColumnRenamed("label", "predicted_rating")
        .filter(absolute_error(F.col("rating"), F.col("predicted_rating")) >= min_error)
    )
    return join_lookups(
        mismatches, build_group_lookups(reviews, {"asin": [item_mean]}), "review_id"
    )


def item_sentiment_rollup(reviews: DataFrame, model: TextModel) -> DataFrame:
    """Compute each item's predicted and rating-based positive rates, and the agreement rate."""
    is_text_positive = F.col("answer.label") == 1
    is_rating_positive = sentiment(F.col("overall")) == 1
    return (
        _score_reviews(with_text(reviews).filter(F.col("asin").isNotNull()), model)
        .groupBy("asin")
        .agg(
            F.count("*").alias("review_count"),
            share(is_text_positive).alias("text_positive_share"),
            share(is_rating_positive).alias("stars_positive_share"),
            share(is_text_positive == is_rating_positive).alias("agreement"),
        )
    )


def vocabulary_coverage(
    requests: DataFrame, terms: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Compute daily coverage of request tokens by the ``term`` column of ``terms``.

    Each task pre-aggregates its tokens to one row of counts per request. Identical redeliveries
    multiply the counts, so dividing by the delivery count deduplicates without shuffling text.
    """
    vocabulary = Lookup.of(terms.select("term", F.lit(True).alias("is_known")), "term")
    tokens = requests.filter(F.col("text") != "").select(
        "request_id",
        F.col("received_at").cast("date").alias("request_date"),
        F.posexplode_outer(extract_terms(F.col("text"), stop_words, 1)).alias(
            "position", "term"
        ),
    )
    delivery_count = F.count_if(F.coalesce("position", F.lit(0)) == 0)
    counts = (
        vocabulary.attach_to(tokens, "request_id")
        .groupBy("request_id", "request_date")
        .agg(
            (F.count("term") / delivery_count).cast("bigint").alias("tokens"),
            (F.count("is_known") / delivery_count).cast("bigint").alias("known"),
        )
    )
    return counts.groupBy("request_date").agg(
        F.count("*").alias("requests"),
        F.sum("tokens").alias("tokens"),
        F.sum("known").alias("known_tokens"),
        F.try_divide(F.sum("known"), F.sum("tokens")).alias("coverage"),
        F.count_if(F.col("known") == 0).alias("blind_requests"),
    )


def _score_reviews(reviews: DataFrame, model: TextModel) -> DataFrame:
    return reviews.withColumn("answer", model.predict(F.col("reviewtext")))
