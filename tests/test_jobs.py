"""Tests for batch job results, persisted outputs and failure recovery."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.models.linear import TextModel
from starsift.models.store import load_model
from starsift.operators.enrich import utc_today
from starsift.operators.profiles import recommendation_features
from starsift.plans import end_to_end
from starsift.plans.enrichment import run_enrichment
from starsift.plans.experiments import VARIANTS, run_rating_experiments
from starsift.plans.sentiment import run_sentiment_features
from starsift.plans.text_analysis import run_text_analysis
from starsift.plans.tracking import RunLog
from starsift.queries import enrichment_sql, inputs, runs_sql, text_sql, training
from starsift.queries.inputs import AS_OF
from starsift.runtime import configured
from starsift.sources.csv_exports import export_reviews, read_csv
from starsift.sources.landing import land_exports
from starsift.sources.tables import load_table, table_path
from tests import plain_python
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_stratified,
    create_df,
    compute_test_accuracy,
    compute_majority_baseline,
    read_report,
    read_rows,
    collect_rows,
    count_plan_nodes_with_column,
)


def test_enrichment_reports_missing_path_table_or_column(spark, tiny_dir, tmp_path):
    output_path = f"{tmp_path}/out"
    with pytest.raises(InputError, match="Input is missing"):
        run_enrichment(spark, f"{tmp_path}/absent", output_path)
    with pytest.raises(InputError, match="No Parquet table"):
        run_enrichment(spark, str(tmp_path), output_path)
    inputs.reviews(spark, tiny_dir).drop("helpful").write.parquet(f"{tmp_path}/in")
    with pytest.raises(InputError, match="lacks .*helpful"):
        run_enrichment(spark, f"{tmp_path}/in", output_path)


def test_enrichment_rerun_overwrites_partial_output(spark, tiny_dir, tmp_path):
    input_path = table_path(tiny_dir, "reviews")
    row = (
        run_enrichment(spark, input_path, str(tmp_path))
        .dropna(subset="review_timestamp")
        .first()
    )
    assert (
        row["review_timestamp"] + dt.timedelta(row["days_since_review"]) == utc_today()
    )
    (tmp_path / "part-99999.parquet").write_text("a made-up, half-written file")
    enriched_df = run_enrichment(spark, input_path, str(tmp_path), AS_OF)
    assert_matches_sql(enriched_df, tiny_dir, enrichment_sql.ENRICHED_REVIEWS)


def test_text_analysis_writes_report_and_features(spark, any_dir, tmp_path):
    input_path = table_path(any_dir, "reviews")
    stop_words = inputs.stop_words(spark, any_dir)
    result_df = run_text_analysis(spark, input_path, str(tmp_path), stop_words)
    rows = collect_rows(result_df)
    report = read_report(tmp_path)

    assert_matches_sql(
        result_df.drop("split", "prediction"), any_dir, text_sql.DERIVED_TEXT_FEATURES
    )
    for row in rows:
        is_labelled = row["rating"] in range(1, 6)
        assert (
            is_labelled
            == (row["split"] is not None)
            == (row["prediction"] in range(1, 6))
        )
    split_counts = Counter(row["split"] for row in rows if row["split"])
    assert abs(split_counts["test"] - split_counts.total() / 5) <= 2 * math.sqrt(
        split_counts.total()
    )
    assert (report["loaded"], report["cleaned"]) == (
        len(read_rows(any_dir, "reviews")),
        len(rows),
    )
    assert (report["trained_on"], report["tested"]) == (
        split_counts["train"],
        split_counts["test"],
    )
    assert sum(entry["review_count"] for entry in report["ratings"]) == len(rows)
    assert report["text_length"]["max_length"] == max(
        row["text_length"] for row in rows
    )
    assert report["accuracy"] == pytest.approx(compute_test_accuracy(rows, "rating"))
    if len(rows) >= 5_000:
        assert report["accuracy"] >= compute_majority_baseline(rows, "rating") + 0.1

    features_df = spark.read.parquet(f"{tmp_path}/text_features")
    assert_matches_sql(features_df, any_dir, text_sql.REVIEW_TEXT_FEATURES)
    assert len(list(tmp_path.glob("preview/*.csv"))) == 1
    assert read_csv(spark, f"{tmp_path}/preview").count() == min(len(rows), 1_000)


def test_sentiment_job_logs_and_saves_evaluated_model(spark, data_dir, tmp_path):
    enriched_path = f"{tmp_path}/enriched"
    stop_words = inputs.stop_words(spark, data_dir)
    run_enrichment(spark, table_path(data_dir, "reviews"), enriched_path, AS_OF)
    features_df = run_sentiment_features(
        spark, enriched_path, str(tmp_path), stop_words
    )
    rows = collect_rows(features_df.filter(F.col("reviewtext").isNotNull()))

    base_features_df = features_df.drop("split", "probability", "prediction")
    assert_matches_sql(
        base_features_df, data_dir, enrichment_sql.REVIEW_RECOMMENDATION_FEATURES
    )
    assert_stratified(rows, "sentiment")
    accuracy = compute_test_accuracy(rows, "sentiment")
    assert accuracy >= compute_majority_baseline(rows, "sentiment") + 0.1

    run_log = RunLog(spark, f"{tmp_path}/tracking")
    test_size = math.ceil(len(rows) / 5)
    assert {"name": "max_features", "value": "5000"} in collect_rows(
        run_log.runs.read()
    )[0]["params"]
    assert dict(
        run_log.overview().select("metric", "value").collect()
    ) == pytest.approx(
        {
            "accuracy": accuracy,
            "train_samples": len(rows) - test_size,
            "test_samples": test_size,
        }
    )

    texts = [row["reviewtext"] for row in rows]
    vectorizer = plain_python.TfidfVectorizer(
        texts, set(stop_words), 5_000, with_pairs=False
    )
    vectors = vectorizer(texts)
    is_train = np.array([row["split"] == "train" for row in rows])
    targets = np.array([[row["sentiment"]] for row in rows])
    reference_weights = plain_python.ReferenceLogisticRegression(
        vectors[is_train], targets[is_train], "sigmoid"
    ).solve()[:, 0]
    expected_probs = 1 / (
        1 + np.exp(-reference_weights[0] - vectors @ reference_weights[1:])
    )
    assert [row["probability"] for row in rows] == pytest.approx(
        expected_probs, abs=0.01
    )
    saved_model = load_model(spark, TextModel, read_report(tmp_path)["model"])
    assert saved_model.tfidf.terms == vectorizer.terms


def test_reviews_without_text_get_features_but_no_sentiment_prediction(
    spark, awkward_dir
):
    rows = collect_rows(training.sentiment_features_job(spark, awkward_dir))
    ids_with_text = {
        row["review_id"] for row in plain_python.read_reviews_with_text(awkward_dir)
    }
    assert len(rows) == len(read_rows(awkward_dir, "reviews"))
    for row in rows:
        if row["review_id"] in ids_with_text:
            assert row["prediction"] == (row["probability"] > 0.5)
        else:
            assert row["split"] is row["probability"] is row["prediction"] is None


def test_experiments_log_all_variants_and_promote_best_model(spark, data_dir, tmp_path):
    input_path = table_path(data_dir, "reviews")
    stop_words = inputs.stop_words(spark, data_dir)
    result_df = run_rating_experiments(spark, input_path, str(tmp_path), stop_words)
    run_log = RunLog(spark, f"{tmp_path}/tracking")
    report = read_report(tmp_path)
    runs = collect_rows(run_log.runs.read())

    assert sorted(run["model_name"] for run in runs) == list(VARIANTS)
    assert list(report["accuracy"].values()) == sorted(
        (r["accuracy"] for r in runs), reverse=True
    )
    for run in runs:
        rows = collect_rows(result_df.filter(F.col("variant") == run["model_name"]))
        assert len(rows) == len(plain_python.read_labelled_reviews(data_dir))
        assert_stratified(rows, "rating")
        assert run["accuracy"] == pytest.approx(compute_test_accuracy(rows, "rating"))
        assert run["accuracy"] >= compute_majority_baseline(rows, "rating") + 0.1
        is_best = run["model_name"] == next(iter(report["accuracy"]))
        assert {(row["accuracy"], row["promoted"]) for row in rows} == {
            (run["accuracy"], is_best)
        }
        assert (
            run_log.metrics.read().filter(F.col("run_id") == run["run_id"]).count()
            == 2 + 3 * 5
        )
        load_model(spark, TextModel, f"{tmp_path}/tracking/models/{run['run_id']}")

    prediction = load_model(spark, TextModel, f"{tmp_path}/production").predict(
        F.col("reviewtext")
    )
    promoted_df = result_df.filter("promoted").join(
        inputs.reviews(spark, data_dir), "review_id"
    )
    assert promoted_df.filter(prediction["label"] != F.col("prediction")).isEmpty()


def test_experiments_read_csv_and_promote_last_variant_on_tie(spark, tmp_path):
    texts = {1.0: "a dreadful chore", 5.0: "a superb little gem"}
    reviews = [
        {"review_id": review_id, "overall": rating, "reviewtext": texts[rating]}
        for review_id, rating in enumerate([1.0, 5.0] * 25)
    ]
    export_reviews(create_df(spark, "reviews", reviews), f"{tmp_path}/csv")
    result_df = run_rating_experiments(
        spark, f"{tmp_path}/csv", f"{tmp_path}/out", [], "csv"
    )
    assert set(result_df.select("variant", "accuracy", "promoted").collect()) == {
        (variant, 1.0, variant == "logistic_regression_l1") for variant in VARIANTS
    }


def test_pipeline_resumes_from_failed_stage(spark, tiny_dir, tmp_path, monkeypatch):
    def run_pipeline():
        return end_to_end.run_end_to_end(
            spark, f"{tmp_path}/csv", str(tmp_path), ["the"], AS_OF
        )

    def simulate_failure(*_):
        raise InterruptedError

    def list_data_files():
        return [
            set(tmp_path.glob(f"{table}/*.parquet"))
            for table in ("enriched", "features")
        ]

    land_exports(load_table(spark, tiny_dir, "review_files"), f"{tmp_path}/csv")
    for stage in ("run_enrichment", "run_sentiment_features"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(end_to_end, stage, simulate_failure)
            run_pipeline()
    enriched_files, feature_files = list_data_files()
    assert enriched_files and not feature_files

    features_df = run_pipeline().drop("review_id", "split", "probability", "prediction")
    assert_matches_sql(
        features_df, tiny_dir, enrichment_sql.EXPORT_RECOMMENDATION_FEATURES
    )
    output_files = list_data_files()
    row_count = features_df.count()
    assert output_files[0] == enriched_files
    assert run_pipeline().count() == row_count and list_data_files() == output_files

    (tmp_path / "csv" / "late.csv").write_text("asin,overall\nA,5\n")
    assert run_pipeline().count() == row_count + 1


@pytest.mark.parametrize("records", ["", "5,\n", "5,superb\n", "5,superb\n" * 9])
def test_pipeline_builds_features_with_insufficient_training_data(
    spark, tmp_path, records
):
    (tmp_path / "few.csv").write_text("overall,reviewText\n" + records)
    features_df = end_to_end.run_end_to_end(
        spark, f"{tmp_path}/few.csv", f"{tmp_path}/out", []
    )
    assert features_df.count() == records.count("\n")


@pytest.mark.parametrize("ratings", [[4], [2, 4]])
def test_text_analysis_handles_missing_rating_classes(spark, tmp_path, ratings):
    reviews = [
        {
            "review_id": review_id,
            "overall": rating,
            "reviewtext": f"worth {rating} stars",
        }
        for review_id, rating in enumerate(ratings * 20)
    ]
    create_df(spark, "reviews", reviews).write.parquet(f"{tmp_path}/in")
    result_df = run_text_analysis(spark, f"{tmp_path}/in", f"{tmp_path}/out", [])
    assert set(result_df.select("rating", "prediction").collect()) == set(
        zip(ratings, ratings)
    )


def test_recording_runs_is_idempotent(spark, awkward_dir, tmp_path):
    run_log = RunLog(spark, str(tmp_path))
    runs_df = load_table(spark, awkward_dir, "model_runs")
    for _ in range(2):
        run_log.import_runs(runs_df)
        run_log.evaluate(load_table(spark, awkward_dir, "run_predictions"))
    run_log.import_runs(runs_df)
    expected_sql = f"SELECT * EXCLUDE (change) FROM ({runs_sql.RECORDED_METRICS})"
    assert_matches_sql(run_log.overview().drop("change"), awkward_dir, expected_sql)
    assert_same_rows(collect_rows(run_log.runs.read()), collect_rows(runs_df))


def test_non_broadcast_profile_join_shuffles_text_once_without_sorting(spark):
    enriched_df = spark.range(600).selectExpr(
        "id AS review_id",
        "string(nullif(id % 3, 0)) AS asin",
        "string(nullif(id % 50, 0)) AS reviewerid",
        "double(id % 5 + 1) AS overall",
        "id % 7 / 7 AS helpful_ratio",
        *(f"string(id) AS {name}" for name in ("reviewtext", "summary")),
        *(f"length(id) AS {name}_len" for name in ("reviewtext", "summary")),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features_df = recommendation_features(enriched_df)
        node_counts = count_plan_nodes_with_column(features_df, "reviewtext")
        actual = collect_rows(features_df)
    assert (node_counts["Exchange"], node_counts["Sort"]) == (1, 0)
    assert_same_rows(actual, collect_rows(recommendation_features(enriched_df)))
