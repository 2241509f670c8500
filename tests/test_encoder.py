"""Tests for subword encoder training and parity with the row-by-row reference encoder."""

import math
import sys
import unicodedata
from collections import defaultdict
from itertools import pairwise
from statistics import fmean
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsift.errors import ModelError
from starsift.models.encoder import Encoder, Weights
from starsift.models.finetune import Schedule, fine_tune, loss_and_gradient
from starsift.models.head import fit_head
from starsift.models.store import load_model
from starsift.models.subwords import END, PAD, START, UNKNOWN, Subwords
from starsift.plans.encoder_training import run_fine_tuning, run_head_training
from starsift.plans.training import split_by_rating
from starsift.queries import encoder, scoring
from starsift.queries.scoring_sql import REVIEW_SCORES
from starsift.runtime import configured
from starsift.sources.tables import load_table, table_path
from tests import plain_python
from tests.plain_python import ReferenceEncoder
from tests.support import (
    assert_same_rows,
    assert_stratified,
    compute_test_accuracy,
    compute_majority_baseline,
    read_report,
    read_rows,
    collect_rows,
    run_sql,
)


def test_tokenizes_text_into_padded_subword_ids(spark, any_dir):
    reference = ReferenceEncoder(any_dir)
    expected = {}
    for review in plain_python.read_reviews_with_text(any_dir):
        ids = reference.column(review["reviewtext"], "token_id")
        padding = 512 - len(ids)
        pad_id = reference.vocabulary["[PAD]"]["token_id"]
        expected[review["review_id"]] = (
            ids + [pad_id] * padding,
            [1] * len(ids) + [0] * padding,
        )
    rows = collect_rows(encoder.encode_fixed_length(spark, any_dir))
    assert len(rows) == len(expected)
    for row in rows:
        assert (row["input_ids"], row["attention_mask"]) == expected[row["review_id"]]


def test_tokenizer_handles_all_punctuation_cjk_and_nonspacing_marks():
    tokens = [PAD, UNKNOWN, START, END, "good", "book", "goodbook"]
    expected = {}
    for character in map(chr, range(sys.maxunicode + 1)):
        category = unicodedata.category(character)
        if category == "Mn":
            expected[character] = [START, "goodbook", END]
        elif (
            category[0] == "P"
            or category == "Lo"
            and "CJK" in unicodedata.name(character, "")
        ):
            expected[character] = [START, "good", UNKNOWN, "book", END]
    texts = pa.array([f"good{character}book" for character in expected])
    indices, lengths = Subwords(tokens, np.arange(len(tokens))).encode(texts, 512)
    actual = np.split(np.array(tokens)[indices], np.cumsum(lengths)[:-1])
    assert not [
        key
        for key, sequence in zip(expected, actual)
        if sequence.tolist() != expected[key]
    ]


def test_normalizer_runs_only_on_distinct_non_ascii_words(monkeypatch):
    tokens = [PAD, UNKNOWN, START, END, "cafe", "plot", "##s", "!", ","]
    subwords = Subwords(tokens, np.arange(len(tokens)))
    tokenizer = Mock(wraps=subwords._tokenizer())
    monkeypatch.setattr(Subwords, "_tokenizer", lambda _: tokenizer)
    indices, lengths = subwords.encode(
        pa.array(["Café, PLOTS!", None, "café! plot"]), 512
    )
    assert indices.tolist() == [2, 4, 8, 5, 6, 7, 3, 2, 3, 2, 4, 7, 5, 3]
    assert lengths.tolist() == [7, 2, 5]
    tokenizer.encode.assert_called_once_with(["café"], is_pretokenized=True)


def test_embeddings_match_first_token_hidden_state(spark, any_dir):
    reference = ReferenceEncoder(any_dir)
    expected = [
        {
            "review_id": row["review_id"],
            "embedding": reference.state(row["reviewtext"]).tolist(),
        }
        for row in plain_python.read_reviews_with_text(any_dir)
    ]
    assert_same_rows(collect_rows(encoder.embed_text(spark, any_dir)), expected)


def test_embeddings_are_identical_across_batch_sizes(spark, awkward_dir):
    expected = sorted(encoder.embed_text(spark, awkward_dir).collect())
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert sorted(encoder.embed_text(spark, awkward_dir).collect()) == expected


def test_scores_each_request_once_with_saved_head(spark, any_dir):
    reference = ReferenceEncoder(any_dir)
    expected = {}
    for row in read_rows(any_dir, "predict_requests"):
        logits = None if row["text"] is None else reference.logits(row["text"]).tolist()
        prediction = {
            "logits": logits,
            "rating": logits and logits.index(max(logits)) + 1,
        }
        expected[row["request_id"]] = {"request_id": row["request_id"]} | prediction
    assert_same_rows(
        collect_rows(encoder.score_encoder(spark, any_dir)), list(expected.values())
    )


def test_compares_model_families_on_same_reviews(spark, any_dir):
    reference = ReferenceEncoder(any_dir)
    preds_by_rating = defaultdict(list)
    linear_preds = {
        r["review_id"]: r["rating"] for r in run_sql(any_dir, REVIEW_SCORES).to_pylist()
    }
    for review in plain_python.read_labelled_reviews(any_dir):
        encoder_pred = reference.logits(review["reviewtext"]).argmax() + 1
        preds_by_rating[review["rating"]].append(
            (linear_preds[review["review_id"]], encoder_pred)
        )
    expected = [
        {
            "rating": rating,
            "review_count": len(pairs),
            "linear_accuracy": fmean(linear_pred == rating for linear_pred, _ in pairs),
            "encoder_accuracy": fmean(
                encoder_pred == rating for _, encoder_pred in pairs
            ),
            "agreement": fmean(
                linear_pred == encoder_pred for linear_pred, encoder_pred in pairs
            ),
        }
        for rating, pairs in preds_by_rating.items()
    ]
    assert_same_rows(
        collect_rows(scoring.compare_model_families(spark, any_dir)), expected
    )


def test_supports_non_consecutive_token_ids(spark, tiny_dir):
    vocab_df = load_table(spark, tiny_dir, "subword_vocab")
    weights_df = load_table(spark, tiny_dir, "encoder_weights")
    remapped_df = vocab_df.withColumn("token_id", 2**40 - 3 * F.col("token_id"))
    model = Encoder.from_tables(remapped_df, weights_df)
    text = F.lit("A superb story")
    df = model.subwords.with_fixed_length(spark.range(1), text).withColumn(
        "x", model.embed(text)
    )
    reference = ReferenceEncoder(tiny_dir)
    actual = df.first()
    ids = [
        2**40 - 3 * token_id
        for token_id in reference.column("A superb story", "token_id")
    ]
    assert actual["input_ids"][: len(ids)] == ids
    assert actual["x"] == pytest.approx(reference.state("A superb story"))


@pytest.mark.parametrize(
    ("table", "damage", "message"),
    [
        (
            "subword_vocab",
            lambda df: df.filter("token <> '[SEP]'"),
            r"special token.*SEP",
        ),
        (
            "subword_vocab",
            lambda df: df.withColumn("embedding", F.slice("embedding", 1, 8)),
            "shape",
        ),
        (
            "encoder_weights",
            lambda df: df.filter("tensor <> 'key'"),
            "'key' is missing",
        ),
        ("encoder_weights", lambda df: df.filter("row_no <> 100"), "'position'.*gaps"),
        (
            "encoder_weights",
            lambda df: df.filter("row_no < 500"),
            "'position' has the shape",
        ),
    ],
)
def test_malformed_checkpoint_raises_model_error(
    spark, tiny_dir, table, damage, message
):
    tables = {
        n: load_table(spark, tiny_dir, n) for n in ("subword_vocab", "encoder_weights")
    }
    tables[table] = damage(tables[table])
    with pytest.raises(ModelError, match=message):
        Encoder.from_tables(*tables.values())


@pytest.mark.parametrize("name", Weights._fields)
def test_gradient_matches_finite_differences(spark, tiny_dir, name):
    model = Encoder.open(spark, tiny_dir)
    rng = np.random.default_rng(0)
    tokens = model.subwords.encode(
        pa.array(["A superb, superb gem", "", "What a chore!"]), 512
    )
    batch = (*tokens, np.array([4, 2, 0]), (rng.random((3, 16)) > 0.3) / 0.7)
    matrix = getattr(model.weights, name)
    delta = 1e-6 * rng.normal(size=matrix.shape)
    loss_plus, loss_minus = (
        loss_and_gradient(model.weights._replace(**{name: perturbed}), *batch)[0]
        for perturbed in (matrix + delta, matrix - delta)
    )
    gradient = getattr(loss_and_gradient(model.weights, *batch)[1], name)
    assert (gradient * delta).sum() == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-5
    )


def test_head_converges_with_missing_rating_class(spark):
    rng = np.random.default_rng(1)
    ratings = rng.choice([1, 2, 4, 5], 600)
    embeddings = rng.normal(size=(600, 3)) + ratings[:, None] / 3
    table = pa.table(
        {"embedding": list(embeddings), "rating": ratings, "split": ["train"] * 600}
    )
    head, history = fit_head(spark.createDataFrame(table), 3, tolerance=1e-9)
    errors = (
        plain_python.softmax(embeddings @ head.weights.T + head.bias)
        - np.eye(5)[ratings - 1]
    )
    assert np.abs(errors.T @ embeddings / 600).max() < 1e-5
    assert history[-1].accuracy is None


def test_training_loss_decreases_from_uniform_baseline(spark, any_dir):
    labelled = plain_python.read_labelled_reviews(any_dir)
    curve = collect_rows(encoder.training_curve(spark, any_dir))
    test_size = math.ceil(len(labelled) / 5)
    assert [tuple(row.values())[:3] for row in curve] == [
        (epoch, len(labelled) - test_size, test_size) for epoch in range(4)
    ]
    assert curve[0]["loss"] == pytest.approx(math.log(5))
    assert curve[1]["loss"] < curve[0]["loss"]
    assert all(
        current["loss"] <= previous["loss"] for previous, current in pairwise(curve)
    )
    if len(labelled) >= 5_000:
        assert (
            curve[-1]["accuracy"] >= compute_majority_baseline(labelled, "rating") + 0.1
        )


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (run_head_training, {"head", "head_bias"}),
        (run_fine_tuning, set(Weights._fields)),
    ],
)
def test_training_beats_baseline_and_saves_checkpoint(
    spark, data_dir, tmp_path, job, changed
):
    base_model = Encoder.open(spark, data_dir)
    rows = collect_rows(
        job(spark, table_path(data_dir, "reviews"), str(tmp_path), base_model)
    )

    assert len(rows) == len(plain_python.read_labelled_reviews(data_dir))
    assert_stratified(rows, "rating")
    assert (
        compute_test_accuracy(rows, "rating")
        >= compute_majority_baseline(rows, "rating") + 0.1
    )
    epochs = read_report(tmp_path)["epochs"]
    assert epochs[-1]["accuracy"] == pytest.approx(
        compute_test_accuracy(rows, "rating")
    )
    assert epochs[-1]["loss"] < epochs[0]["loss"]
    saved_model = load_model(spark, Encoder, str(tmp_path / "checkpoint"))
    tensors = zip(Weights._fields, base_model.weights, saved_model.weights)
    assert {
        name for name, before, after in tensors if (before != after).any()
    } == changed


@pytest.mark.parametrize(
    "query", [encoder.encoder_rating_job, encoder.encoder_finetune_job]
)
def test_training_is_deterministic_on_edge_case_data(spark, awkward_dir, query):
    rows = collect_rows(query(spark, awkward_dir))
    assert_stratified(rows, "rating")
    assert {row["prediction"] for row in rows} <= {1, 2, 3, 4, 5}
    assert_same_rows(collect_rows(query(spark, awkward_dir)), rows)


def test_fine_tuning_is_independent_of_parallelism_and_partitioning(
    spark, tiny_dir, monkeypatch
):
    base_model = Encoder.open(spark, tiny_dir)
    reviews_df = load_table(spark, tiny_dir, "reviews")

    def fit_weights(parallelism: int) -> Weights:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        settings = {
            "spark.sql.shuffle.partitions": str(parallelism),
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(3 * parallelism),
        }
        with configured(spark, settings):
            split_df = split_by_rating(reviews_df.repartition(parallelism))
            return fine_tune(base_model, split_df, Schedule(epochs=1, shards=4))[
                0
            ].weights

    assert all(map(np.array_equal, fit_weights(2), fit_weights(8)))
