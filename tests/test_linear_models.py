"""Tests for linear model fits against an independent solver, and for model persistence."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from starsift.errors import ConvergenceError, InputError, ModelError
from starsift.inference.model_checks import compare_catalog_models, compare_models
from starsift.models.catalog import ModelCatalog
from starsift.models.encoder import Encoder
from starsift.models.hashing import fit_hashed_classifier
from starsift.models.linear import Classifier, TextModel, predict_per_model
from starsift.models.log_loss import to_blocks
from starsift.models.logistic import Objective
from starsift.models.store import load_model, save_model
from starsift.models.tfidf import Tfidf
from starsift.plans import serving
from starsift.plans.training import train_rating_model, train_sentiment_model
from starsift.queries import encoder, inputs, scoring, training
from starsift.sources.keyed_table import KeyedTable
from tests import plain_python
from tests.plain_python import ReferenceLogisticRegression, TfidfVectorizer
from tests.support import create_df, get_physical_plan, read_rows, collect_rows

MODEL_HEADER_ROW = {
    "model_name": "production",
    "kind": "softmax",
    "ngram_max": 1,
    "max_features": 9,
    "classes": [4, 2],
    "intercepts": [0.0, 0.0],
}
MODEL_TERM_ROW = {
    "model_name": "production",
    "term": "dull",
    "idf": 2.0,
    "weights": [-900.0, -800.0],
}


def build_weight_matrix(
    rows: list[dict],
    feature_col: str,
    feature_names: list,
    label_col: str,
    classes: list,
) -> np.ndarray:
    weights = {(row[feature_col], row.get(label_col)): row["weight"] for row in rows}
    assert len(rows) == len(weights) == len(feature_names) * len(classes)
    return np.array(
        [[weights[name, label] for label in classes] for name in feature_names]
    )


def assert_near_minimum(
    reference: ReferenceLogisticRegression, weights: np.ndarray, rel_tol: float
) -> None:
    assert reference.objective(weights) == pytest.approx(
        reference.objective(reference.solve()), rel=rel_tol
    )


def prepare_rating_data(data_dir: str, cap: int = 5_000, with_pairs: bool = True):
    texts = [
        review["reviewtext"] for review in plain_python.read_usable_reviews(data_dir)
    ]
    vectorizer = TfidfVectorizer(
        texts, plain_python.stop_words(data_dir), cap, with_pairs
    )
    labelled = plain_python.read_labelled_reviews(data_dir)
    targets = np.eye(5)[[review["rating"] - 1 for review in labelled]]
    return (
        vectorizer,
        vectorizer([review["reviewtext"] for review in labelled]),
        targets,
    )


def build_rating_weight_matrix(weights_df, vectorizer: TfidfVectorizer) -> np.ndarray:
    feature_names = ["(intercept)", *vectorizer.terms]
    return build_weight_matrix(
        collect_rows(weights_df), "term", feature_names, "rating", [1, 2, 3, 4, 5]
    )


def answers(spark, model: TextModel, *texts: str | None) -> list[tuple]:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [tuple(row[0]) for row in df.select(model.predict(F.col("text"))).collect()]


def catalog(spark, header_overrides: dict, term_overrides: dict) -> ModelCatalog:
    models_df = create_df(spark, "saved_models", [MODEL_HEADER_ROW | header_overrides])
    return ModelCatalog(
        models_df,
        create_df(spark, "model_terms", [MODEL_TERM_ROW | term_overrides]),
        [],
    )


def test_sentiment_model_minimizes_objective(spark, any_dir):
    reviews = plain_python.read_reviews_with_text(any_dir)
    texts = [review["reviewtext"] for review in reviews]
    vectorizer = TfidfVectorizer(
        texts, plain_python.stop_words(any_dir), 5_000, with_pairs=False
    )
    ratings = np.array([[review["overall"]] for review in reviews], float)
    targets = np.isfinite(ratings) & (ratings >= 4)
    rows = collect_rows(training.train_sentiment(spark, any_dir))
    weights = build_weight_matrix(
        rows, "term", ["(intercept)", *vectorizer.terms], "rating", [None]
    )
    assert_near_minimum(
        ReferenceLogisticRegression(vectorizer(texts), targets, "sigmoid"),
        weights,
        1e-3,
    )


def test_l2_rating_model_minimizes_objective(spark, any_dir):
    vectorizer, features, targets = prepare_rating_data(any_dir)
    weights = build_rating_weight_matrix(
        training.train_rating_l2(spark, any_dir), vectorizer
    )
    assert_near_minimum(ReferenceLogisticRegression(features, targets), weights, 1e-3)


def test_balanced_rating_model_minimizes_objective(spark, any_dir):
    vectorizer, features, targets = prepare_rating_data(any_dir)
    weights = build_rating_weight_matrix(
        training.train_rating_balanced(spark, any_dir), vectorizer
    )
    sample_weights = targets @ (len(targets) / (5 * targets.sum(axis=0)))
    assert_near_minimum(
        ReferenceLogisticRegression(features, targets, row_weights=sample_weights),
        weights,
        1e-3,
    )


def test_l1_rating_models_minimize_objective_and_are_sparse(spark, any_dir):
    vectorizer, features, targets = prepare_rating_data(any_dir)
    weights = build_rating_weight_matrix(
        training.train_rating_l1(spark, any_dir), vectorizer
    )
    assert (weights == 0).mean() > 0.8
    for class_idx in range(5):
        reference = ReferenceLogisticRegression(
            features, targets[:, [class_idx]], "sigmoid", "l1"
        )
        assert_near_minimum(reference, weights[:, [class_idx]], 1e-3)


def test_embedding_head_minimizes_objective(spark, any_dir):
    rows = [
        row
        for row in read_rows(any_dir, "embeddings")
        if row["label"] is not None
        and len(row["embedding"] or []) == 64
        and all(map(plain_python.is_finite, row["embedding"]))
    ]
    classes = sorted({row["label"] for row in rows})
    targets = np.array([[row["label"] == label for label in classes] for row in rows])
    weight_rows = collect_rows(encoder.train_embedding_head(spark, any_dir))
    weights = build_weight_matrix(
        weight_rows, "dimension", list(range(-1, 64)), "label", classes
    )
    assert_near_minimum(
        ReferenceLogisticRegression([row["embedding"] for row in rows], targets),
        weights,
        1e-4,
    )


def test_serving_model_predictions_match_reference(spark, any_dir):
    vectorizer, features, targets = prepare_rating_data(
        any_dir, cap=1_000, with_pairs=False
    )
    reference_weights = ReferenceLogisticRegression(features, targets).solve()
    texts = {
        row["request_id"]: row["text"] for row in read_rows(any_dir, "predict_requests")
    }
    rows = collect_rows(training.train_serving_model(spark, any_dir))
    assert sorted(row["request_id"] for row in rows) == sorted(texts)
    for row in rows:
        if text := texts[row["request_id"]]:
            probs = plain_python.softmax(
                reference_weights[0] + vectorizer([text])[0] @ reference_weights[1:]
            )
            assert row["confidence"] == pytest.approx(probs.max(), abs=0.01)
            assert probs[int(row["rating"]) - 1] == pytest.approx(probs.max(), abs=0.02)
        else:
            assert row["rating"] is row["confidence"] is None


def test_training_handles_single_class_or_empty_vocabulary(spark):
    single_class_df = create_df(
        spark, "reviews", [{"overall": 5.0, "reviewtext": "a superb story"}] * 3
    )
    no_tokens_df = create_df(
        spark,
        "reviews",
        [{"overall": rating, "reviewtext": "?" * 11} for rating in (2, 2, 4)],
    )
    assert answers(spark, train_rating_model(single_class_df, []), "dull") == [(5, 1.0)]
    assert answers(spark, train_sentiment_model(single_class_df, []), "dull")[0][0] == 1
    assert answers(spark, train_rating_model(no_tokens_df, []), "dull") == [
        (2, pytest.approx(2 / 3))
    ]


def test_training_on_empty_input_raises_input_error(spark, empty_dir):
    with pytest.raises(InputError, match="at least one row"):
        training.train_rating_l2(spark, empty_dir)


@pytest.mark.parametrize(
    ("kind", "tied", "extreme"),
    [("softmax", 0.5, 1.0), ("one_vs_rest", 0.5, 1.0), ("x", 0.8, 0.8)],
)
def test_ties_resolve_to_first_class_and_extreme_scores_stay_finite(
    spark, kind, tied, extreme
):
    model = catalog(spark, {"kind": kind}, {}).load()
    assert answers(spark, model, "", "DULL", None) == [
        (4, tied),
        (2, extreme),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("header", "term", "message"),
    [
        ({"model_name": "other"}, {}, "No saved model is named 'production'"),
        ({"intercepts": [0.0]}, {}, "misshapen"),
        ({"intercepts": [0.0, None]}, {}, "misshapen"),
        ({"classes": []}, {}, "misshapen"),
        ({"classes": [1, 1]}, {}, "misshapen"),
        ({"ngram_max": 3}, {}, "misshapen"),
        ({}, {"weights": [1.0]}, "misshapen"),
        ({}, {"weights": [1.0, float("nan")]}, "misshapen"),
        ({}, {"idf": None}, "misshapen"),
    ],
)
def test_missing_or_malformed_model_raises_model_error(spark, header, term, message):
    with pytest.raises(ModelError, match=message):
        catalog(spark, header, term).load()


def test_missing_model_tables_raise_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="saved_models"):
        scoring.confidence_calibration(spark, str(tmp_path))


def test_load_model_returns_latest_committed_version(spark, tmp_path):
    save_model(spark, catalog(spark, {}, {}).load(), str(tmp_path))
    save_model(spark, catalog(spark, {"classes": [7, 8]}, {}).load(), str(tmp_path))
    (tmp_path / "0000000003-full-").mkdir()
    assert answers(spark, load_model(spark, TextModel, str(tmp_path)), "dull") == [
        (8, 1.0)
    ]
    with pytest.raises(ModelError, match="does not hold a readable Encoder"):
        load_model(spark, Encoder, str(tmp_path))


def test_serving_trains_only_when_no_saved_model_loads(spark, tiny_dir, tmp_path):
    reviews_df = inputs.reviews(spark, tiny_dir)
    save_model(spark, catalog(spark, {}, {}).load(), str(tmp_path))
    assert serving.load_or_train(reviews_df, [], str(tmp_path)).tfidf.terms == ["dull"]

    for part_file in tmp_path.rglob("*.parquet"):
        part_file.write_text("made-up damage, not Parquet")
    retrained_model = serving.load_or_train(reviews_df, [], str(tmp_path))
    assert len(retrained_model.tfidf.terms) == 1_000
    assert (
        load_model(spark, TextModel, str(tmp_path)).tfidf.terms
        == retrained_model.tfidf.terms
    )


def test_storage_failure_does_not_overwrite_model(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def raise_timeout(_):
        raise PySparkException("java.net.SocketTimeoutException: Read timed out")

    save_model(spark, catalog(spark, {}, {}).load(), str(tmp_path))
    monkeypatch.setattr(KeyedTable, "read", raise_timeout)
    with pytest.raises(PySparkException, match="timed out"):
        serving.load_or_train(inputs.reviews(spark, tiny_dir), [], str(tmp_path))
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 1


def test_unconverged_fit_raises_only_when_convergence_is_required(spark, tiny_dir):
    reviews_df = inputs.reviews(spark, tiny_dir)
    with pytest.raises(ConvergenceError, match="after its 2 iterations"):
        train_rating_model(reviews_df, [], Objective(max_iter=2))
    assert train_rating_model(
        reviews_df, [], Objective(max_iter=2, must_converge=False)
    )


def test_comparison_supports_many_saved_models(spark):
    top_class_indices = {f"model {i}": i % 5 for i in range(101)}
    headers = [
        MODEL_HEADER_ROW
        | {
            "model_name": name,
            "classes": [1, 2, 3, 4, 5],
            "intercepts": np.eye(5)[class_idx],
        }
        for name, class_idx in top_class_indices.items()
    ]
    empty_terms_df = create_df(spark, "model_terms", [])
    model_catalog = ModelCatalog(
        create_df(spark, "saved_models", headers), empty_terms_df, []
    )
    reviews_df = create_df(
        spark, "reviews", [{"overall": 3.0, "reviewtext": "a middling story"}]
    )
    actual = (
        compare_catalog_models(reviews_df, model_catalog)
        .select("model_name", "accuracy")
        .collect()
    )
    assert sorted(actual) == sorted(
        (name, class_idx == 2) for name, class_idx in top_class_indices.items()
    )


def test_hashed_model_minimizes_mean_loss_with_standardized_penalty(spark):
    rng = np.random.default_rng(2)
    ratings = rng.choice([1, 3, 5], 300)
    counts = rng.poisson(ratings[:, None] * rng.random(6) + 1) * np.logspace(-2, 2, 6)
    rows = [(Vectors.dense(row), int(rating)) for row, rating in zip(counts, ratings)]
    model = fit_hashed_classifier(
        spark.createDataFrame(rows, ["features", "rating"]), "rating"
    )
    probs = plain_python.softmax(counts @ model.weights + model.intercepts)
    errors = probs - np.eye(3)[ratings // 2]
    scales = counts.std(axis=0, ddof=1)[:, None]
    gradient = counts.T @ errors / 300 / scales + 0.01 * model.weights * scales
    assert max(np.abs(gradient).max(), np.abs(errors.mean(axis=0)).max()) < 1e-5


def test_model_comparison_uses_one_udf_call_and_matches_individual_predictions(spark):
    rng = np.random.default_rng(3)
    terms = ["dull", "plot", "dull plot"]
    tfidf_configs = [(2, [], 2), (2, [], 1), (2, ["the"], 2), (2, [], 2), (5, [], 2)]
    models = [
        TextModel(
            Tfidf(terms, np.array([1.0, idf, 3.0]), stop_words, ngram_max),
            Classifier("softmax", [1, 5], np.zeros(2), rng.normal(size=(3, 2))),
        )
        for idf, stop_words, ngram_max in tfidf_configs
    ]
    texts = ["A dull plot", "dull, the plot", "", None]
    reviews_df = create_df(
        spark, "reviews", [{"overall": 1.0, "reviewtext": text} for text in texts]
    )
    text = F.col("reviewtext")
    individual_preds = F.array(*(model.predict(text) for model in models))
    for actual, expected in reviews_df.select(
        predict_per_model(models, text), individual_preds
    ).collect():
        assert actual == expected
    assert (
        get_physical_plan(compare_models(reviews_df, dict(zip("abcde", models)))).count(
            "predict_text"
        )
        == 1
    )


@pytest.mark.parametrize(("width", "index_bytes"), [(255, 1), (256, 2), (65_536, 4)])
def test_training_blocks_use_smallest_index_dtype(spark, width, index_bytes):
    tfidf = Tfidf([f"w{i}" for i in range(width)], np.ones(width), [], 1)
    features = tfidf.sparse_features(F.lit(tfidf.terms[-1]))
    (block,) = to_blocks(spark.range(0, 1, 1, 1), features, F.lit(1)).collect()
    assert np.frombuffer(block.indices, f"u{index_bytes}").tolist() == [0, width]
