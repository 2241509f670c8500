"""Tests for training options, run tracking, model promotion and the model registry."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starsift.errors import InputError, ModelError
from starsift.models import log_loss
from starsift.models.encoder import Encoder
from starsift.models.linear import TextModel
from starsift.models.store import load_model, load_params
from starsift.models.sums import sum_over_tasks
from starsift.operators.quality import labelled
from starsift.plans import training
from starsift.plans.experiments import VARIANTS, run_rating_experiments
from starsift.plans.promotion import score_with_promoted_models, promote_from_log
from starsift.plans.recommender import run_recommender_training
from starsift.plans.registry import Registry, register_rating_models
from starsift.plans.serving import load_or_train
from starsift.plans.text_analysis import run_text_analysis
from starsift.plans.tracking import Run, RunLog
from starsift.plans.training import Options, split_by_rating
from starsift.queries import inputs
from starsift.queries import training as training_queries
from starsift.queries.scoring_sql import MODEL_COMPARISON
from starsift.sources.tables import load_table
from tests.plain_python import ReferenceEncoder, read_labelled_reviews, softmax
from tests.support import compute_majority_baseline, read_rows, collect_rows, run_sql
from tests.test_linear_models import catalog


def make_run(name: str, accuracy: float | None) -> Run:
    return Run(
        "rating_prediction",
        name,
        name,
        {"c": 1},
        {"accuracy": accuracy, "test_samples": 9},
    )


def analysed(spark, source, output):
    return run_text_analysis(spark, source, output, [])


def compared(spark, source, output):
    return run_rating_experiments(spark, source, output, [])


def recommended(spark, source, output):
    return run_recommender_training(spark.read.parquet(source), output)


@pytest.mark.parametrize("job", [analysed, compared, recommended])
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tiny_dir, tmp_path, monkeypatch, job
):
    split_by_id = F.when(F.col("review_id") % 5 == 0, "test").otherwise("train")
    monkeypatch.setattr(training, "stratified_split", lambda *_, **__: split_by_id)

    def collect_predictions(reviews, name: str) -> list:
        reviews.write.parquet(f"{tmp_path}/{name}")
        result = job(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}-out")
        return sorted(
            result.select("review_id", "split", F.round("prediction", 9)).collect()
        )

    reviews = labelled(inputs.reviews(spark, tiny_dir)).filter("overall <= 5")
    before = collect_predictions(reviews, "before")
    is_test = F.col("review_id").isin(
        [row.review_id for row in before if row.split == "test"]
    )
    flipped_rating = F.when(is_test, 6 - F.col("overall")).otherwise(F.col("overall"))
    assert (
        collect_predictions(reviews.withColumn("overall", flipped_rating), "after")
        == before
    )


def test_options_set_test_size_and_cap_only_train_rows(spark, tiny_dir):
    options = Options(test_size=0.3, max_train_rows=70)
    split_df = split_by_rating(inputs.reviews(spark, tiny_dir), options)
    sizes = dict(split_df.groupBy("split").count().collect())
    total = len(read_labelled_reviews(tiny_dir))
    assert (sizes["train"], sizes["test"]) == (70, math.ceil(3 * total / 10))
    with pytest.raises(InputError, match="between 0 and 1"):
        Options(test_size=1)


def test_promotes_best_run_instead_of_latest(spark, data_dir):
    rows = collect_rows(training_queries.promote_from_run_log_job(spark, data_dir))
    reviews = read_labelled_reviews(data_dir)
    texts = {
        row["request_id"]: row["text"]
        for row in read_rows(data_dir, "predict_requests")
    }
    test_samples = math.ceil(len(reviews) / 5)
    assert (
        len(rows)
        == len({(row["family"], row["request_id"]) for row in rows})
        == 2 * len(texts)
    )
    assert {
        (r["family"], r["logged_runs"], r["run_name"], r["test_samples"]) for r in rows
    } == {
        ("linear", 2, "linear_5000", test_samples),
        ("encoder", 1, "encoder", test_samples),
    }
    assert (
        min(row["accuracy"] for row in rows)
        >= compute_majority_baseline(reviews, "rating") + 0.1
    )
    assert all(
        bool(texts[row["request_id"]]) == (row["rating"] in range(1, 6)) for row in rows
    )


def test_promotion_needs_only_run_log_and_fails_safely_on_missing_model(
    spark, tiny_dir, tmp_path
):
    run_log = RunLog(spark, f"{tmp_path}/log")
    production_dir = f"{tmp_path}/production"
    first, second = (
        catalog(spark, {}, {"term": term}).load() for term in ("first", "second")
    )
    encoder = Encoder.open(spark, tiny_dir)
    run_log.add([make_run("linear_a", 0.7), make_run("encoder", 0.6)], [first, encoder])
    run_log.add(
        [tied_run := make_run("linear_b", 0.7), make_run("linear_failed", None)],
        [second, first],
    )
    promoted = promote_from_log(RunLog(spark, f"{tmp_path}/log"), production_dir)
    ranking = (
        pq.read_table(f"{production_dir}/leaderboard")
        .sort_by("place")["run_name"]
        .to_pylist()
    )
    assert ranking == ["linear_b", "linear_a", "encoder", "linear_failed"]

    run_log.add(
        [make_run("linear_c", 0.8), unloadable_run := make_run("encoder_lost", 0.9)],
        [first, first],
    )
    with pytest.raises(ModelError, match=unloadable_run.run_id):
        promote_from_log(run_log, production_dir)
    assert load_model(spark, TextModel, f"{production_dir}/linear").tfidf.terms == [
        "second"
    ]
    assert load_params(spark, f"{production_dir}/linear") == {
        "c": 1,
        "run_id": tied_run.run_id,
    }

    requests = load_table(spark, tiny_dir, "predict_requests")
    reference = ReferenceEncoder(tiny_dir)
    predictions = score_with_promoted_models(requests, promoted, production_dir).filter(
        "family = 'encoder'"
    )
    for row in predictions.join(requests.filter("text <> ''"), "request_id").collect():
        probabilities = softmax(reference.logits(row.text))
        assert row.rating == np.argmax(probabilities) + 1
        assert row.confidence == pytest.approx(probabilities.max())


def test_registry_overview_lists_new_and_existing_models(spark, data_dir):
    overview = training_queries.register_models_job(spark, data_dir)
    rows = {row["model_name"]: row for row in collect_rows(overview)}
    reviews = read_labelled_reviews(data_dir)
    for existing_model in run_sql(data_dir, MODEL_COMPARISON).to_pylist():
        row = rows.pop(existing_model["model_name"])
        assert row["accuracy"] == pytest.approx(existing_model["accuracy"])
        assert list(row.values())[-5:] == [None] * 5
    assert [
        (row["kind"], row["penalty"], row["balanced"])
        for row in map(rows.get, VARIANTS)
    ] == [
        ("softmax", "l2", False),
        ("softmax", "l2", True),
        ("one_vs_rest", "l1", False),
    ]
    for row in rows.values():
        assert (row["max_iter"], row["test_samples"]) == (
            1_000,
            math.ceil(len(reviews) / 5),
        )
        assert row["vocabulary_size"] <= row["max_features"] == 5_000
        assert (
            min(row["accuracy"], row["test_accuracy"])
            >= compute_majority_baseline(reviews, "rating") + 0.1
        )


def test_reregistering_model_removes_stale_terms(spark, tiny_dir, tmp_path):
    registry = Registry(spark, str(tmp_path))
    model_key = {"model_name": "logistic_regression"}
    registry.replace(catalog(spark, model_key, model_key | {"term": "earlier term"}))
    (tmp_path / "edition-0000000002").mkdir()
    assert registry.edition() == 1
    register_rating_models(
        registry, inputs.reviews(spark, tiny_dir), Options(max_features=40)
    )
    stored = registry.catalog()
    assert sorted(row.model_name for row in stored.models.collect()) == list(VARIANTS)
    assert dict(stored.terms.groupBy("model_name").count().collect()) == dict.fromkeys(
        VARIANTS, 40
    )


def test_serving_model_trains_without_materialising_full_partition(
    spark, tmp_path, monkeypatch
):
    def sum_with_size_check(blocks, summarise, shapes):
        def check_batch_size(batch):
            assert batch.nbytes < 2 * 2**20
            return batch

        return sum_over_tasks(
            blocks, lambda batches: summarise(map(check_batch_size, batches)), shapes
        )

    monkeypatch.setattr(log_loss, "sum_over_tasks", sum_with_size_check)
    text = F.lit(" ".join(f"w{i}" for i in range(25))).alias("reviewtext")
    reviews = spark.range(0, 30_000, 1, 1).select(
        text, (F.col("id") % 2 + 1.0).alias("overall")
    )
    assert load_or_train(reviews, [], str(tmp_path)).classifier.classes == [1, 2]
