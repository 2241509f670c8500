"""Queries that replay a stored table through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import inputs
from starsift.runtime import configured, new_scratch_path
from starsift.schemas import TABLES
from starsift.session import FILE_LISTING_CONFIG
from starsift.sources.landing import watch_exports
from starsift.sources.tables import table_path
from starsift.streaming import jobs
from starsift.streaming.sinks import Sink
from starsift.streaming.sources import replay_table


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the landing directory and ingest each CSV export exactly once."""
    landing_dir, _ = inputs.stage_exports(spark, data_dir)
    files = watch_exports(spark, landing_dir)
    sink = Sink(new_scratch_path(spark, "ingested"))
    with configured(spark, FILE_LISTING_CONFIG):
        return jobs.ingest_exports(files, sink).result().drop("review_id")


def stream_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the text features of reviews as they arrive."""
    return jobs.append_text_features(
        *_prepare_replay(spark, data_dir, "reviews")
    ).result()


def stream_item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the item profiles incrementally as reviews arrive."""
    return jobs.maintain_item_profiles(
        *_prepare_replay(spark, data_dir, "reviews")
    ).result()


def stream_run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's accuracy incrementally as its predictions arrive."""
    return jobs.maintain_run_accuracy(
        *_prepare_replay(spark, data_dir, "run_predictions")
    ).result()


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests, rejecting those without text."""
    model = inputs.load_saved_model(spark, data_dir)
    requests, sink = _prepare_replay(spark, data_dir, "predict_requests")
    return jobs.answer_request_stream(requests, model, sink).result()


def stream_prediction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request and rejection counts and mean predicted rating and confidence."""
    model = inputs.load_saved_model(spark, data_dir)
    requests, sink = _prepare_replay(spark, data_dir, "predict_requests")
    return jobs.monitor_predictions(requests, model, sink).result()


def _prepare_replay(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, Sink]:
    stream, num_partitions = replay_table(
        spark, table_path(data_dir, table_name), TABLES[table_name]
    )
    return stream, Sink(
        new_scratch_path(spark, "stream"), state_partitions=num_partitions
    )
