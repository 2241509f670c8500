"""A catalogue of linear models stored as tables, with one row per model and one per term."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import ModelError
from starsift.models.linear import TextModel
from starsift.operators.terms import MAX_VOCABULARY
from starsift.runtime import collect_bounded
from starsift.schemas import TABLES
from starsift.sources.tables import load_stop_words, load_table, table_path

log = logging.getLogger(__name__)

PRODUCTION_MODEL_NAME = "production"
MODELS_PER_GROUP = 32

_TERM_FIELDS = ("terms", "idf", "weights")


@dataclass(frozen=True)
class ModelCatalog:
    """Named models, backed by a model table and a term table."""

    models: DataFrame
    terms: DataFrame
    stop_words: Sequence[str]

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "ModelCatalog":
        """Load the catalogue from the ``saved_models`` and ``model_terms`` tables."""
        return cls(
            load_table(spark, data_dir, "saved_models"),
            load_table(spark, data_dir, "model_terms"),
            load_stop_words(spark, table_path(data_dir, "stop_words")),
        )

    def load(self, name: str = PRODUCTION_MODEL_NAME) -> TextModel:
        """Load a model by name; raise :class:`ModelError` if it is missing or malformed."""
        for group in self.load_in_groups(F.col("model_name") == name):
            return group[name]
        raise ModelError(f"No saved model is named {name!r}")

    def load_in_groups(self, condition: Column) -> Iterator[dict[str, TextModel]]:
        """Yield batches of models, keyed by name, that match a condition on the model table."""
        remaining = self.models.filter(condition)
        while (
            model_rows := remaining.orderBy("model_name")
            .limit(MODELS_PER_GROUP)
            .collect()
        ):
            terms_df = self.terms.filter(
                F.col("model_name").isin([row.model_name for row in model_rows])
            )
            terms = collect_bounded(
                terms_df, len(model_rows) * MAX_VOCABULARY, "The models' vocabulary"
            )
            yield {
                row.model_name: self._assemble(row.asDict(), terms)
                for row in model_rows
            }
            if len(model_rows) < MODELS_PER_GROUP:
                return
            is_after_group = F.col("model_name") > model_rows[-1].model_name
            remaining = self.models.filter(condition & is_after_group)

    def with_models(
        self, new_models: Mapping[str, TextModel], max_features: int
    ) -> "ModelCatalog":
        """Return a new catalogue with these models and their terms upserted by model name."""
        model_rows, term_tables = [], []
        for name, model in new_models.items():
            record = model.to_record()
            list_fields = {
                key: record[key].to_pylist() for key in ("classes", "intercepts")
            }
            model_row = (
                record
                | list_fields
                | {"model_name": name, "max_features": max_features}
            )
            model_rows.append(
                {key: model_row[key] for key in TABLES["saved_models"].names}
            )
            columns = [
                pa.repeat(name, len(record["terms"])),
                *map(record.get, _TERM_FIELDS),
            ]
            term_tables.append(pa.table(columns, TABLES["model_terms"].names))

        def upsert(
            existing_df: DataFrame, updates: pa.Table, table_name: str
        ) -> DataFrame:
            updates_df = existing_df.sparkSession.createDataFrame(
                updates, TABLES[table_name]
            )
            unchanged_df = existing_df.filter(
                ~F.col("model_name").isin(list(new_models))
            )
            return unchanged_df.select(*updates_df.columns).union(updates_df)

        models = upsert(self.models, pa.Table.from_pylist(model_rows), "saved_models")
        all_terms = upsert(self.terms, pa.concat_tables(term_tables), "model_terms")
        return replace(self, models=models, terms=all_terms)

    def _assemble(self, model_row: dict, all_terms: pa.Table) -> TextModel:
        name = model_row["model_name"]
        terms = all_terms.filter(pc.field("model_name") == name).sort_by("term")
        if not terms.num_rows:
            log.warning(
                "Model %r has no terms, so its intercepts decide every text", name
            )
        record = model_row | {
            "classes": pa.array(model_row["classes"] or [], pa.int32()),
            "intercepts": pa.array(model_row["intercepts"] or [], pa.float64()),
            "stop_words": pa.array(self.stop_words, pa.string()),
            "terms": terms["term"],
            "idf": terms["idf"],
            "weights": terms["weights"],
        }
        try:
            return TextModel.from_record(record)
        except ModelError as error:
            raise ModelError(f"Saved model {name!r} is misshapen: {error}") from error
