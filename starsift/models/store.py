"""Saving and loading fitted models.

A model is stored as one Parquet row with everything needed for inference, so a classifier can
never be paired with another model's vocabulary. Each save creates a new version: readers see the
previous version until the write completes, and it remains available afterwards.
"""

import json
import re
from collections.abc import Mapping
from typing import Protocol, Self, TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from starsift.errors import InputError, ModelError
from starsift.runtime import collect_bounded
from starsift.sources.keyed_table import KeyedTable

_PARAMS_KEY = "training_params"
# Spark error messages that indicate a corrupt file rather than a transient storage failure.
_CORRUPT_FILE_PATTERN = re.compile(
    "is not a Parquet file|ChecksumException|UNABLE_TO_INFER_SCHEMA"
)


class Storable(Protocol):
    """A model that can be serialised to a dict of Python scalars and Arrow arrays."""

    def to_record(self) -> dict: ...

    @classmethod
    def from_record(cls, record: dict) -> Self: ...


Model = TypeVar("Model", bound=Storable)


def save_model(
    spark: SparkSession,
    model: Storable,
    path: str,
    params: Mapping[str, object] | None = None,
) -> None:
    """Save ``model`` and its training ``params`` as the current version at ``path``."""
    record = model.to_record() | {
        _PARAMS_KEY: json.dumps(dict(params or {}), default=str)
    }
    columns = {
        name: (
            pa.ListArray.from_arrays([0, len(value)], value)
            if isinstance(value, pa.Array)
            else pa.array([value])
        )
        for name, value in record.items()
    }
    KeyedTable(spark, path, keys=()).replace(spark.createDataFrame(pa.table(columns)))


def load_model(spark: SparkSession, model_type: type[Model], path: str) -> Model:
    """Load the current model from ``path``; raise :class:`ModelError` if it is missing or invalid.

    Storage errors propagate unchanged, since the model itself may still be valid.
    """
    table = KeyedTable(spark, path, keys=())
    if not table.exists():
        raise ModelError(f"No model has been saved at {path}")
    try:
        arrow_table = collect_bounded(table.read(), 1, "A saved model")
        scalars = {name: arrow_table[name][0] for name in arrow_table.column_names}
        return model_type.from_record(
            {
                name: (
                    scalar.values
                    if isinstance(scalar, pa.ListScalar)
                    else scalar.as_py()
                )
                for name, scalar in scalars.items()
            }
        )
    except (InputError, LookupError, PySparkException, Py4JJavaError) as error:
        if isinstance(error, (InputError, LookupError)) or _CORRUPT_FILE_PATTERN.search(
            str(error)
        ):
            raise ModelError(
                f"{path} does not hold a readable {model_type.__name__}"
            ) from error
        raise


def load_params(spark: SparkSession, path: str) -> dict:
    """Load the training parameters of the current model at ``path``."""
    df = KeyedTable(spark, path, keys=()).read()
    return (
        json.loads(df.select(_PARAMS_KEY).first()[0])
        if _PARAMS_KEY in df.columns
        else {}
    )
