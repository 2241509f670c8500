"""A versioned registry of trained models and their training runs."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.filesystem import glob_descending, join, write_text
from starsift.inference.model_checks import compare_catalog_models
from starsift.models.catalog import ModelCatalog
from starsift.operators.runs import get_model_info
from starsift.plans.experiments import evaluate_variants
from starsift.plans.tracking import RunLog
from starsift.plans.training import Options, split_by_rating
from starsift.runtime import checkpoint, map_concurrently
from starsift.sources.tables import overwrite_table, table_path

_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Registry:
    """Stores numbered versions (editions) of the model tables, each laid out as a data directory.

    A version becomes visible only after all its tables are written, so a model is never read with
    terms from another version. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    @property
    def run_log(self) -> RunLog:
        """The runs of the registered models, with their parameters and metrics."""
        return RunLog(self.spark, join(self.folder, "tracking"))

    def edition(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        marker = next(
            glob_descending(self.spark, join(self.folder, "edition-*", _COMPLETE)), None
        )
        return int(marker.split("/")[-2].removeprefix("edition-")) if marker else 0

    def catalog(self) -> ModelCatalog:
        """Open the current version of the model catalog."""
        if not (version := self.edition()):
            raise InputError(f"No models have been registered at {self.folder}")
        return ModelCatalog.open(self.spark, self._path(version))

    def replace(self, catalog: ModelCatalog) -> None:
        """Write ``catalog`` as the next version."""
        path = self._path(self.edition() + 1)
        stop_words = pa.table({"word": pa.array(catalog.stop_words, pa.string())})
        tables = {
            "saved_models": catalog.models,
            "model_terms": catalog.terms,
            "stop_words": self.spark.createDataFrame(stop_words),
        }
        map_concurrently(
            self.spark,
            lambda name: overwrite_table(tables[name], table_path(path, name)),
            tables,
        )
        write_text(self.spark, join(path, _COMPLETE), "")

    def overview(self, reviews: DataFrame) -> DataFrame:
        """Return each five-class model's metadata, accuracy on ``reviews`` and training details.

        The training columns come from the model's latest run, and are null if it has none.
        """
        catalog = self.catalog()
        runs = checkpoint(self.run_log.runs.read())
        model_info = get_model_info(catalog.models, catalog.terms, runs)
        scores = compare_catalog_models(reviews, catalog).select(
            "model_name", "review_count", "accuracy"
        )
        test_sizes = self.run_log.metrics.read().filter(
            F.col("metric") == "test_samples"
        )
        params = F.map_from_entries("params")
        run_details = F.struct(
            params["penalty"].alias("penalty"),
            params["balanced"].cast("boolean").alias("balanced"),
            params["max_iter"].cast("int").alias("max_iter"),
            F.col("value").cast("bigint").alias("test_samples"),
            F.col("accuracy").alias("test_accuracy"),
        )
        latest_run = F.max_by(run_details, "started_at").alias("run")
        training_info = (
            runs.join(test_sizes, "run_id", "left")
            .groupBy("model_name")
            .agg(latest_run)
        )
        return (
            model_info.select("model_name", "kind", "max_features", "vocabulary_size")
            .join(scores, "model_name")
            .join(training_info.select("model_name", "run.*"), "model_name", "left")
        )

    def _path(self, version: int) -> str:
        return join(self.folder, f"edition-{version:010d}")


def register_rating_models(
    registry: Registry, reviews: DataFrame, options: Options = Options()
) -> None:
    """Train and register the rating model variants, replacing any models with the same names."""
    catalog = registry.catalog()
    dataset = split_by_rating(reviews, options)
    models, runs = evaluate_variants(reviews, dataset, catalog.stop_words, options)
    registry.run_log.add(runs, list(models.values()))
    registry.replace(catalog.with_models(models, options.max_features))
