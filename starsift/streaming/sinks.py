"""Streaming sinks and query startup."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starsift.filesystem import join, ensure_directory
from starsift.runtime import configured
from starsift.sources.keyed_table import KeyedTable

# These jobs have no watermark, so their state is unbounded. RocksDB keeps it on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningJob:
    """A running streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> None:
        """Block until the query terminates, stopping it if interrupted."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then return its output table."""
        self.wait()
        return self.read()


@dataclass(frozen=True)
class Sink:
    """An output directory containing a job's ``table`` and ``checkpoint``.

    Without a trigger ``interval`` such as ``"1 minute"``, the job processes all available input
    and stops. ``state_partitions`` is fixed by the first run and defaults to the number of
    shuffle partitions.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    @property
    def table_path(self) -> str:
        """The path of the job's output table."""
        return join(self.folder, "table")

    def append(self, stream: DataFrame) -> RunningJob:
        """Append each row to a Parquet table exactly once."""
        spark = stream.sparkSession
        writer = stream.writeStream.format("parquet").option("path", self.table_path)
        return RunningJob(
            self._start(spark, writer), self._reader(spark, stream.schema)
        )

    def append_batches(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType,
    ) -> RunningJob:
        """Apply ``transform`` to each micro-batch and append the result exactly once.

        Each micro-batch overwrites its own table partition, so retries are idempotent.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            partition_path = join(self.table_path, f"batch={batch_id}")
            transform(batch_df).write.mode("overwrite").parquet(partition_path)

        spark = stream.sparkSession
        query = self._start(spark, stream.writeStream.foreachBatch(write_batch))
        return RunningJob(query, self._reader(spark, schema))

    def upsert(self, aggregated_df: DataFrame, keys: Sequence[str]) -> RunningJob:
        """Upsert the rows of a streaming aggregation that change in each micro-batch.

        The rows contain running totals rather than increments, so retries are idempotent.
        """
        spark = aggregated_df.sparkSession
        table = KeyedTable(spark, self.table_path, keys, prune=True)
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: table.upsert(batch_df, f"batch-{batch_id}")
        )
        return RunningJob(self._start(spark, writer), table.read)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        ensure_directory(spark, self.table_path)
        settings = {
            name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # The query copies the session config at startup, so a temporary override is enough.
        with configured(spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=join(self.folder, "checkpoint")
            )

    def _reader(
        self, spark: SparkSession, schema: StructType
    ) -> Callable[[], DataFrame]:
        return (
            lambda: spark.read.schema(schema)
            .parquet(self.table_path)
            .select(*schema.names)
        )
