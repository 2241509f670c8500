"""Rating prediction for inference requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.models.encoder import Encoder, argmax_rating
from starsift.models.linear import TextModel

MAX_BATCH_TEXTS = 100


def with_prediction(df: DataFrame, model: TextModel, text: Column) -> DataFrame:
    """Add the predicted ``rating`` and its ``confidence``; both are null for null text."""
    return df.withColumn("answer", model.predict(text)).select(
        *df.columns,
        F.col("answer.label").cast("double").alias("rating"),
        "answer.confidence"
    )


def score_requests(requests: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``text`` with ``rating, confidence, error`` in a batch or streaming DataFrame.

    Requests with null or empty text are rejected rather than scored.
    """
    text = F.col("text")
    error = F.when(text.isNull(), "missing_text").when(text == "", "empty_text")
    predictions = with_prediction(requests, model, F.when(text != "", text))
    return predictions.withColumn("error", error).drop("text")


def score_unique_requests(requests: DataFrame, model: TextModel) -> DataFrame:
    """Return ``request_id, rating, confidence``, deduplicated by ``request_id``.

    Redelivered requests get identical predictions, so deduplication runs after scoring. The
    shuffle then carries three numbers per request instead of its text.
    """
    predictions = score_requests(requests.select("request_id", "text"), model)
    return predictions.drop("error").dropDuplicates(["request_id"])


def score_with_encoder(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """Return ``logits`` and ``rating`` per unique ``request_id``; both are null for null text."""
    scored = requests.select(
        "request_id", encoder.logits(F.col("text")).alias("logits")
    )
    return scored.dropDuplicates(["request_id"]).withColumn(
        "rating", argmax_rating(F.col("logits"))
    )


def score_batches(
    batches: DataFrame, model: TextModel, max_texts: int = MAX_BATCH_TEXTS
) -> DataFrame:
    """Score each text of a valid batch by position; return one ``error`` row per rejected batch."""
    texts = F.col("texts")
    is_invalid = texts.isNull() | F.exists(texts, lambda text: text.isNull())
    error = F.when(is_invalid, "invalid").when(F.size(texts) > max_texts, "too_many")
    accepted_texts = F.when(F.col("error").isNull(), texts)
    exploded = (
        batches.withColumn("error", error)
        .select(
            "batch_id",
            "error",
            F.posexplode_outer(accepted_texts).alias("position", "text"),
        )
        .filter(F.col("error").isNotNull() | F.col("position").isNotNull())
    )
    predictions = with_prediction(exploded, model, F.col("text"))
    responses = predictions.select(
        "batch_id", "position", "rating", "confidence", "error"
    )
    return responses.dropDuplicates(["batch_id", "position", "error"])
