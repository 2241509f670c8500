"""Experiment tracking: training runs with their parameters, metrics and models."""

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.filesystem import join
from starsift.models.store import Storable, save_model
from starsift.operators.metrics import get_valid_predictions, metric_rows
from starsift.operators.runs import logged_accuracy
from starsift.runtime import map_concurrently
from starsift.schemas import TABLES
from starsift.sources.keyed_table import INSERTED, UPDATED, KeyedTable

_METRIC_KEY = ["run_id", "metric"]


@dataclass(frozen=True)
class Run:
    """A training run to record in the run log."""

    experiment: str
    run_name: str
    model_name: str
    params: Mapping[str, object]
    metrics: Mapping[str, float | None]
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.UTC))

    def to_row(self) -> dict:
        """Return the run as a dict matching the runs table schema."""
        return {
            "run_id": self.run_id,
            "experiment": self.experiment,
            "run_name": self.run_name,
            "started_at": self.started_at.astimezone(dt.UTC).replace(tzinfo=None),
            "params": [
                {"name": name, "value": str(value)}
                for name, value in self.params.items()
            ],
            "accuracy": self.metrics.get("accuracy"),
            "model_name": self.model_name,
        }


@dataclass(frozen=True)
class RunLog:
    """A tracking directory containing a runs table, a metrics table and each run's model."""

    spark: SparkSession
    folder: str

    @property
    def runs(self) -> KeyedTable:
        """The runs table: each run's logged experiment, name, start time, params and accuracy."""
        return KeyedTable(self.spark, join(self.folder, "runs"), ["run_id"])

    @property
    def metrics(self) -> KeyedTable:
        """The metrics table, with columns ``run_id, metric, value, change``."""
        return KeyedTable(self.spark, join(self.folder, "metrics"), _METRIC_KEY)

    def model_path(self, run_id: str) -> str:
        """Return the path of a run's saved model."""
        return join(self.folder, "models", run_id)

    def add(self, runs: Sequence[Run], models: Sequence[Storable]) -> None:
        """Log runs, writing their models and metrics first so every listed run is complete."""

        def save_run_model(index: int) -> None:
            run = runs[index]
            save_model(
                self.spark, models[index], self.model_path(run.run_id), run.params
            )

        map_concurrently(self.spark, save_run_model, range(len(runs)))
        metrics = [
            {
                "run_id": run.run_id,
                "metric": name,
                "value": float(value),
                "change": INSERTED,
            }
            for run in runs
            for name, value in run.metrics.items()
            if value is not None
        ]
        self.metrics.upsert(
            self.spark.createDataFrame(pa.Table.from_pylist(metrics)).coalesce(1)
        )
        run_rows = pa.Table.from_pylist([run.to_row() for run in runs])
        self.runs.upsert(
            self.spark.createDataFrame(run_rows, TABLES["model_runs"]).coalesce(1)
        )

    def import_runs(self, runs: DataFrame) -> None:
        """Upsert historical runs without overwriting accuracies already in the metrics table."""
        self.runs.upsert(runs)
        accuracies = runs.select(
            "run_id",
            F.lit("accuracy").alias("metric"),
            logged_accuracy().alias("value"),
        ).dropna(subset="value")
        if self.metrics.exists():
            accuracies = accuracies.join(self.metrics.read(), _METRIC_KEY, "left_anti")
        self.metrics.upsert(accuracies.withColumn("change", F.lit(INSERTED)))

    def evaluate(self, predictions: DataFrame) -> None:
        """Compute metrics from logged predictions and upsert them by run and metric."""
        updates = metric_rows(get_valid_predictions(predictions))
        change_type = F.lit(INSERTED)
        if self.metrics.exists():
            existing = self.metrics.read().select(
                *_METRIC_KEY, F.lit(UPDATED).alias("change")
            )
            updates = updates.join(existing, _METRIC_KEY, "left")
            change_type = F.coalesce("change", change_type)
        self.metrics.upsert(updates.withColumn("change", change_type))

    def overview(self) -> DataFrame:
        """Return each metric with its experiment, run name and change type from the last write."""
        run_info = self.runs.read().select("run_id", "experiment", "run_name")
        return (
            self.metrics.read_last_change()
            .join(run_info, "run_id", "left")
            .select("run_id", "metric", "value", "experiment", "run_name", "change")
        )
