"""Adding up fixed-size NumPy results across tasks."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

SummariseFn = Callable[
    [Iterator[pa.RecordBatch]], Iterator[Sequence[np.ndarray | float]]
]

FAN_IN = 64

_TOTAL_SCHEMA = StructType([StructField("total", BinaryType())])


def pack(arrays: Sequence[np.ndarray | float]) -> np.ndarray:
    """Lay arrays and numbers end to end in one vector."""
    return np.concatenate([np.ravel(array) for array in arrays], dtype=np.float64)


def unpack(vector: np.ndarray, shapes: Sequence[tuple[int, ...]]) -> list[np.ndarray]:
    """Views into a packed vector, one per shape."""
    ends = np.cumsum([math.prod(shape) for shape in shapes])
    return [
        part.reshape(shape) for part, shape in zip(np.split(vector, ends[:-1]), shapes)
    ]


def sum_over_tasks(
    rows: DataFrame,
    summarise: SummariseFn,
    shapes: Sequence[tuple[int, ...]],
    fan_in: int = FAN_IN,
) -> list[np.ndarray]:
    """Add up everything that ``summarise`` yields for the batches of each stored partition.

    The tasks' totals are merged in a tree, so at most ``fan_in`` of them are ever collected.
    """
    size = sum(map(math.prod, shapes))

    def emit(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"total": [sum(vectors, np.zeros(size)).tobytes()]})

    def vectors_in(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(cell.as_py()) for batch in batches for cell in batch["total"]
        )

    totals = rows.mapInArrow(
        lambda batches: emit(map(pack, summarise(batches))), _TOTAL_SCHEMA
    )
    tasks = rows.rdd.getNumPartitions()
    while tasks > fan_in:
        tasks = math.ceil(tasks / fan_in)
        totals = totals.repartition(tasks).mapInArrow(
            lambda parts: emit(vectors_in(parts)), _TOTAL_SCHEMA
        )
    return unpack(
        sum(vectors_in(totals.toArrow().to_batches()), np.zeros(size)), shapes
    )
