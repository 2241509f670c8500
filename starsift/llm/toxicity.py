"""Toxicity scoring with a convolutional classifier, and thresholds calibrated by language."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.frames import join_lookup, hash_fraction, checkpoint_and_cleanup
from starsift.llm.text_cnn import TrainingConfig, TextCnn, encode, sigmoid
from starsift.llm.words import CHUNK_BYTES, iter_chunks, map_text_chunks
from starsift.operators.joins import Lookup

CALIBRATION_FRACTION = 0.2
DEFAULT_THRESHOLD = 0.5

# Bin width and clipping limit for the logit histogram, capping it at a few thousand rows.
_BIN, _LIMIT = 0.05, 50.0
_THRESHOLD_STEPS = 100


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    model: TextCnn | None = None,
    min_examples: int = 20,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``is_toxic`` for every document.

    ``labels`` marks a subset of ids as ``toxic`` (1) or not (0). Unless a ``model`` is given, 80%
    of the labels are passed to :func:`train_network`. The remaining 20% are all used to calibrate
    ``score``, a probability that depends only on the text, and to select the ``threshold`` that
    maximizes F1 for each ``lang``. A language (including null) with fewer than ``min_examples``
    calibration examples of either class defaults to 0.5. A score equal to its threshold is toxic.

    Null texts are scored as empty, and long texts are not truncated. Every row is scored, even
    with a duplicate or null id. Null labels are ignored, conflicting labels resolve to toxic, and
    without labels all scores are 0.5. Other columns are ignored. Empty input produces empty output.
    """
    targets = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    targets = checkpoint_and_cleanup(
        targets.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    is_calibration = (
        hash_fraction(F.lit("calibration"), "doc_id") < CALIBRATION_FRACTION
    )
    model = model or train_network(docs, targets.filter(~is_calibration))

    def predict_logits(texts: pa.Array) -> pa.Array:
        return pa.array(model.log_odds(*encode(texts)), pa.float64())

    logits = map_text_chunks(
        docs, predict_logits, "double", chunk_bytes=CHUNK_BYTES // 4
    )
    predictions = checkpoint_and_cleanup(
        docs.select("doc_id", "lang", logits.alias("odds"))
    )
    held_out = checkpoint_and_cleanup(
        predictions.join(targets.filter(is_calibration), "doc_id")
    )
    score = _fit_platt_scaling(held_out).alias("score")
    thresholds = fit_language_thresholds(
        held_out.select("lang", "toxic", score), min_examples
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)).alias("threshold")
    scored = Lookup.of(thresholds, "lang").attach_to(predictions, "doc_id")
    return scored.select(
        "doc_id", "lang", score, threshold, (score >= threshold).alias("is_toxic")
    )


def train_network(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 10_000,
    max_bytes: int = 32 * 2**20,
    config: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Fit the classifier on untruncated texts, sampled deterministically by a hash of ``doc_id``.

    The sample is limited to ``rows_per_class`` ids per label and ``max_bytes`` of text in total.
    """
    id_hash = hash_fraction(F.lit(config.seed), "doc_id")
    non_toxic, toxic = (
        labels.filter(F.col("toxic") == label).orderBy(id_hash).limit(rows_per_class)
        for label in (0, 1)
    )
    pool = docs.select("doc_id", "text").join(
        F.broadcast(non_toxic.union(toxic)), "doc_id"
    )
    pool = checkpoint_and_cleanup(
        pool.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sizes = pool.select(id_hash.alias("draw"), size.alias("size")).filter(
        F.col("size") <= max_bytes
    )
    id_hashes, sizes = (
        column.to_numpy() for column in sizes.toArrow().sort_by("draw").columns
    )
    cutoff = id_hashes[np.cumsum(sizes) <= max_bytes].max(initial=-1.0)
    train = (
        pool.filter((id_hash <= float(cutoff)) & (size <= max_bytes))
        .toArrow()
        .sort_by("doc_id")
    )
    return TextCnn.fit(list(_encode_texts(train)), train["toxic"].to_numpy(), config)


def fit_language_thresholds(held_out: DataFrame, min_examples: int) -> DataFrame:
    """Find the score ``threshold`` per ``lang``, in steps of 0.01, that maximizes F1 on ``toxic``.

    Ties go to the threshold closest to 0.5. Scores are binned first, so each language has about
    100 rows regardless of its document count.
    """
    step = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    counts = F.sum("toxic").alias("hits"), F.count("*").alias("rows")
    bins = held_out.groupBy("lang", step).agg(*counts)
    totals = bins.groupBy("lang").agg(
        F.sum("hits").alias("toxic"), F.sum("rows").alias("all")
    )
    has_min_examples = F.least("toxic", F.col("all") - F.col("toxic")) >= max(
        min_examples, 1
    )
    steps = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(_THRESHOLD_STEPS)))
    grid = join_lookup(
        totals.filter(has_min_examples).withColumn("step", steps),
        bins,
        ["lang", "step"],
    )
    window = Window.partitionBy("lang").orderBy(F.desc("step"))
    f1 = 2 * F.sum("hits").over(window) / (F.sum("rows").over(window) + F.col("toxic"))
    rank = F.struct(
        F.coalesce(f1, F.lit(0)), -F.abs(2 * F.col("step") - _THRESHOLD_STEPS), "step"
    )
    best_threshold = (F.max_by("step", "merit") / _THRESHOLD_STEPS).alias("threshold")
    return grid.withColumn("merit", rank).groupBy("lang").agg(best_threshold)


def _encode_texts(sample: pa.Table) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(sample.to_batches(), CHUNK_BYTES // 4):
        ids, starts = encode(chunk["text"])
        yield from np.split(ids, starts[1:], axis=1)


def _fit_platt_scaling(held_out: DataFrame) -> Column:
    """Fit Platt scaling to a histogram of the logits, regularized towards the identity."""
    clipped = F.greatest(F.lit(-_LIMIT), F.least("odds", F.lit(_LIMIT)))
    bins = held_out.groupBy((F.round(clipped / _BIN) * _BIN).alias("odds"))
    histogram = bins.agg(F.sum("toxic"), F.count("*")).toArrow().sort_by("odds")
    logits, n_toxic, n_rows = (column.to_numpy() for column in histogram.columns)
    inputs = np.stack([logits, np.ones_like(logits)])
    prior = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian of the loss so that updates never overshoot.
    step = np.linalg.inv((inputs * n_rows / 4) @ inputs.T + np.eye(2))
    coef = prior
    for _ in range(5000):
        coef = coef - step @ (
            inputs @ (n_rows * sigmoid(coef @ inputs) - n_toxic) + coef - prior
        )
    slope = max(float(coef[0]), 1e-3)
    intercept = float(coef[1])
    return 1 / (1 + F.exp(-(slope * F.col("odds") + intercept)))
