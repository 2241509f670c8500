"""Streaming jobs. They reuse the batch operators, so batch and streaming results always match.

No job sets a watermark: late rows are still processed, and duplicates are detected no matter
how long after the original they arrive.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starsift.functions.dates import hour_start
from starsift.inference.scoring import score_requests
from starsift.models.linear import TextModel
from starsift.operators.metrics import accuracy, get_valid_predictions
from starsift.operators.profiles import ITEM, build_profiles
from starsift.operators.text_features import TEXT_FEATURES, review_text_features
from starsift.sources.csv_blocks import read_blocks
from starsift.sources.csv_exports import EXPORT_SCHEMA, record_id, to_typed_records
from starsift.streaming.sinks import RunningJob, Sink

INGESTED_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        *EXPORT_SCHEMA,
    ]
)


def ingest_exports(files_df: DataFrame, sink: Sink) -> RunningJob:
    """Ingest CSV files from :func:`starsift.sources.landing.watch_exports` into a review table."""

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        records_df = to_typed_records(read_blocks(batch_df)).withColumn(
            "review_id", record_id()
        )
        return records_df.select(*INGESTED_SCHEMA.names)

    return sink.append_batches(files_df, parse_batch, INGESTED_SCHEMA)


def append_text_features(reviews: DataFrame, sink: Sink) -> RunningJob:
    """Append the text features of each valid review."""
    return sink.append(
        review_text_features(reviews).select("review_id", *TEXT_FEATURES)
    )


def maintain_item_profiles(reviews: DataFrame, sink: Sink) -> RunningJob:
    """Incrementally update item profiles. State is limited to a few aggregates per item."""
    return sink.upsert(build_profiles(reviews, ITEM), [ITEM.key])


def answer_request_stream(
    requests: DataFrame, model: TextModel, sink: Sink
) -> RunningJob:
    """Append a prediction or an error for every incoming request. The job is stateless."""
    return sink.append(score_requests(requests, model))


def monitor_predictions(
    requests: DataFrame, model: TextModel, sink: Sink
) -> RunningJob:
    """Upsert hourly traffic, rejections, and mean rating and confidence for distinct requests."""
    # Score first to keep the request text out of the deduplication shuffle.
    scored_df = _deduplicate_within_batches(
        score_requests(requests, model)
    ).dropDuplicates(["request_id"])
    hourly_df = scored_df.groupBy(
        hour_start(F.col("received_at")).alias("hour_start")
    ).agg(
        F.count("*").alias("requests"),
        F.count("error").alias("rejected"),
        F.avg("rating").alias("avg_rating"),
        F.avg("confidence").alias("avg_confidence"),
    )
    return sink.upsert(hourly_df, ["hour_start"])


def maintain_run_accuracy(predictions: DataFrame, sink: Sink) -> RunningJob:
    """Incrementally update each run's accuracy as its held-out predictions arrive."""
    return sink.upsert(
        accuracy(get_valid_predictions(_deduplicate_within_batches(predictions))),
        ["run_id"],
    )


def _deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side step, so a row redelivered millions of times would
    otherwise be shuffled to a single task millions of times.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)
