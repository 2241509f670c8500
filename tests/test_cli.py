"""End-to-end tests that chain CLI commands into typical operator workflows."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starsift.cli import main
from starsift.models.store import load_params
from starsift.sources.tables import table_path
from tests.support import read_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object) -> None:
    assert main([str(arg) for arg in args]) == 0


def size(path: Path) -> int:
    return pq.read_table(path).num_rows


def count_distinct_requests(data_dir: str) -> int:
    return len({row["request_id"] for row in read_rows(data_dir, "predict_requests")})


def test_pipeline_builds_features_from_archives(data_dir, tmp_path):
    landing_dir, loaded_dir, enriched_dir = (
        tmp_path / name for name in ("landing", "loaded", "enriched")
    )
    for row in read_rows(data_dir, "review_archives"):
        (tmp_path / f"{row['archive_id']}.zip").write_bytes(row["content"])
    run("extract", tmp_path, landing_dir, tmp_path / "archive-report")
    run("load", landing_dir, loaded_dir, tmp_path / "load-report")
    run("validate", loaded_dir / "reviews", tmp_path / "validated")
    run(
        "enrich",
        tmp_path / "validated" / "accepted",
        enriched_dir,
        "--as-of",
        "2015-01-01",
    )
    run("sentiment", enriched_dir, tmp_path / "sentiment")
    run("end-to-end", landing_dir, tmp_path / "flow")

    assert size(tmp_path / "sentiment" / "features") == size(enriched_dir) > 0
    record_count = size(loaded_dir / "reviews") + size(loaded_dir / "quarantine")
    assert size(tmp_path / "flow" / "features") == record_count


def test_sample_round_trips_through_export_and_stream_ingest(tiny_dir, tmp_path):
    run("sample", table_path(tiny_dir, "reviews"), tmp_path / "sample", 50)
    run("export", tmp_path / "sample", tmp_path / "csv")
    run("stream-ingest", tmp_path / "csv", tmp_path / "ingested")
    assert size(tmp_path / "ingested" / "table") == 50


def test_promoted_model_scores_requests(tiny_dir, tmp_path):
    reviews_path = table_path(tiny_dir, "reviews")
    stop_words_path = table_path(tiny_dir, "stop_words")
    run("analyze-text", reviews_path, tmp_path / "analysis")
    run("experiments", reviews_path, tmp_path, "--stop-words", stop_words_path)
    requests_path = table_path(tiny_dir, "predict_requests")
    run("score", requests_path, tmp_path / "production", tmp_path / "one")
    run(
        "score-batches",
        table_path(tiny_dir, "batch_requests"),
        tiny_dir,
        tmp_path / "many",
    )
    assert size(tmp_path / "one") == count_distinct_requests(tiny_dir)
    assert size(tmp_path / "many") > 0


def test_fine_tuned_encoder_scores_requests(tiny_dir, tmp_path):
    reviews_path = table_path(tiny_dir, "reviews")
    requests_path = table_path(tiny_dir, "predict_requests")
    run("train-head", reviews_path, tiny_dir, tmp_path / "head")
    run(
        "fine-tune",
        reviews_path,
        tmp_path / "head" / "checkpoint",
        tmp_path / "tuned",
        "--epochs",
        1,
    )
    run(
        "score-encoder",
        requests_path,
        tmp_path / "tuned" / "checkpoint",
        tmp_path / "answers",
    )
    assert size(tmp_path / "answers") == count_distinct_requests(tiny_dir)


def test_promotes_best_models_from_shared_tracking_log(spark, tiny_dir, tmp_path):
    reviews_path = table_path(tiny_dir, "reviews")
    tracking_args = ["--tracking", tmp_path / "log"]
    training_args = ["--max-features", 50, "--test-size", 0.3, "--max-train-rows", 200]
    run(
        "experiments", reviews_path, tmp_path / "linear", *training_args, *tracking_args
    )
    run("train-head", reviews_path, tiny_dir, tmp_path / "head", *tracking_args)
    run("promote", tmp_path / "log", tmp_path / "production")
    params = load_params(spark, f"{tmp_path}/production/linear")
    assert (params["max_features"], params["test_size"], params["max_train_rows"]) == (
        50,
        0.3,
        200,
    )
    requests_path = table_path(tiny_dir, "predict_requests")
    run(
        "score-encoder",
        requests_path,
        tmp_path / "production" / "encoder",
        tmp_path / "answers",
    )
    assert size(tmp_path / "answers") == count_distinct_requests(tiny_dir)


def test_similar_items_returns_top_n(tiny_dir, tmp_path):
    run("similar-items", table_path(tiny_dir, "reader_ratings"), tmp_path, "--count", 2)
    assert set(pq.read_table(tmp_path)["place"].to_pylist()) == {1, 2}


def test_trained_recommender_returns_top_n(tiny_dir, tmp_path):
    reviews_path = table_path(tiny_dir, "reviews")
    run("train-recommender", reviews_path, tmp_path)
    run("recommend", reviews_path, tmp_path / "model", tmp_path / "picks", "--count", 2)
    assert set(pq.read_table(tmp_path / "picks")["place"].to_pylist()) == {1, 2}


@pytest.mark.parametrize(
    "command", [["merge-enriched", "2015-01-01"], ["merge-profiles"]]
)
def test_merge_is_idempotent(tiny_dir, tmp_path, command):
    for _ in range(2):
        run(command[0], table_path(tiny_dir, "reviews"), tmp_path, *command[1:])
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 1


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream-text-features", "reviews"),
        ("stream-item-profiles", "reviews"),
        ("stream-run-accuracy", "run_predictions"),
        ("stream-answers", "predict_requests"),
        ("stream-monitor", "predict_requests"),
    ],
)
def test_stream_processes_available_files_and_stops(tiny_dir, tmp_path, command, table):
    (tmp_path / "in").mkdir()
    shutil.copy(table_path(tiny_dir, table), tmp_path / "in")
    model_args = [tiny_dir] if table == "predict_requests" else []
    run(command, tmp_path / "in", *model_args, tmp_path / "out")
    assert size(tmp_path / "out" / "table") > 0


def test_runs_predefined_query_by_name(tiny_dir, tmp_path):
    run("query", "runs.leaderboard", tiny_dir, tmp_path)
    assert size(tmp_path) == len(read_rows(tiny_dir, "model_runs"))
    assert main(["query", "runs.unknown", tiny_dir, str(tmp_path)]) == 1


def test_missing_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert main(["stream-ingest", f"{tmp_path}/absent", str(tmp_path)]) == 1
    assert "Input is missing" in capsys.readouterr().err
