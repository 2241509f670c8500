"""Streams that are stopped, lose a commit and receive very late files still end up exact."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starsift.queries import (
    enrichment_sql,
    ingest_sql,
    inputs,
    runs_sql,
    scoring_sql,
    text_sql,
)
from starsift.schemas import TABLES
from starsift.sources.landing import landed_name, watch_exports
from starsift.sources.tables import table_path
from starsift.streaming import jobs
from starsift.streaming.sinks import RunningJob, Sink
from starsift.streaming.sources import replay_table, watch_table
from tests.support import assert_matches_sql, read_rows

TABLE_JOBS = {
    jobs.append_text_features: ("reviews", text_sql.DERIVED_TEXT_FEATURES),
    jobs.maintain_item_profiles: ("reviews", enrichment_sql.ITEM_PROFILES),
    jobs.maintain_run_accuracy: ("run_predictions", runs_sql.RUN_ACCURACY),
    jobs.answer_request_stream: ("predict_requests", scoring_sql.DELIVERY_PREDICTIONS),
    jobs.monitor_predictions: ("predict_requests", scoring_sql.HOURLY_PREDICTIONS),
}


def run_with_crash_recovery(
    start: Callable[[], RunningJob], deliver: Callable[[int], None], root: Path
):
    """Deliver half, crash between a batch's write and its commit, then deliver the rest late."""
    (root / "in").mkdir()
    deliver(0)
    start().wait()
    commits = root / "out" / "checkpoint" / "commits"
    last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
    for path in (commits / str(last), commits / f".{last}.crc"):
        path.unlink()

    earlier = set((root / "in").iterdir())
    deliver(1)
    for path in set((root / "in").iterdir()) - earlier:
        os.utime(path, (1e9, 1e9))
    return start().result()


@pytest.mark.parametrize("job", TABLE_JOBS, ids=lambda job: job.__name__)
def test_a_restart_neither_loses_nor_repeats_rows(spark, awkward_dir, tmp_path, job):
    name, sql = TABLE_JOBS[job]
    table = pq.read_table(table_path(awkward_dir, name))
    model = (
        [inputs.load_saved_model(spark, awkward_dir)]
        if name == "predict_requests"
        else []
    )

    def deliver(half: int) -> None:
        for part in (2 * half, 2 * half + 1):
            rows = table.take(list(range(part, len(table), 4)))
            pq.write_table(rows, tmp_path / "in" / f"{part}.parquet")

    def start() -> RunningJob:
        stream = watch_table(spark, f"{tmp_path}/in", TABLES[name], batch_bytes=1)
        return job(stream, *model, Sink(f"{tmp_path}/out", state_partitions=2))

    assert_matches_sql(
        run_with_crash_recovery(start, deliver, tmp_path), awkward_dir, sql
    )


def test_a_restart_loads_only_the_exports_not_yet_loaded(spark, awkward_dir, tmp_path):
    def deliver(half: int) -> None:
        for row in read_rows(awkward_dir, "review_files")[half::2]:
            name = landed_name(row["file_id"], row["file_name"])
            (tmp_path / "in" / name).write_bytes(row["content"].encode())

    def start() -> RunningJob:
        files = watch_exports(spark, f"{tmp_path}/in", files_per_batch=3)
        return jobs.ingest_exports(files, Sink(f"{tmp_path}/out"))

    loaded = run_with_crash_recovery(start, deliver, tmp_path)
    assert loaded.select("review_id").distinct().count() == loaded.count()
    assert_matches_sql(
        loaded.drop("review_id"), awkward_dir, ingest_sql.NAMED_EXPORT_RECORDS
    )


def test_a_live_stream_upserts_each_batch_and_leaves_the_session_alone(
    spark, tiny_dir, tmp_path
):
    settings = spark.conf.getAll
    reviews, _ = replay_table(spark, table_path(tiny_dir, "reviews"), TABLES["reviews"])
    job = jobs.maintain_item_profiles(
        reviews, Sink(str(tmp_path), "10 milliseconds", 1)
    )
    try:
        job.query.processAllAvailable()
        assert job.query.isActive and spark.conf.getAll == settings
        assert len(list(tmp_path.glob("table/*/_SUCCESS"))) > 1
        assert_matches_sql(job.read(), tiny_dir, enrichment_sql.ITEM_PROFILES)
    finally:
        job.query.stop()


@pytest.mark.parametrize("batch_bytes", [2**30, 30_000])
def test_a_replay_comes_in_several_batches_of_bounded_size(
    spark, tiny_dir, tmp_path, batch_bytes
):
    source = table_path(tiny_dir, "reviews")
    replay = replay_table(spark, source, TABLES["reviews"], batch_bytes)
    job = jobs.append_text_features(replay.stream, Sink(str(tmp_path)))
    assert_matches_sql(job.result(), tiny_dir, text_sql.DERIVED_TEXT_FEATURES)
    batches = sum(progress.numInputRows > 0 for progress in job.query.recentProgress)
    assert batches >= max(2, os.path.getsize(source) / batch_bytes)
