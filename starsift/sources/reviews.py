"""A common reader for reviews stored as a Parquet table or as CSV exports."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starsift.errors import InputError
from starsift.runtime import staged
from starsift.schemas import REVIEW_FIELDS
from starsift.sources.csv_blocks import read_blocks
from starsift.sources.csv_exports import ROW_INDEX, record_id, to_typed_records
from starsift.sources.landing import require_exports
from starsift.sources.tables import read_validated

FORMATS = ("parquet", "csv")


@contextmanager
def open_reviews(
    spark: SparkSession, path: str, input_format: str
) -> Iterator[DataFrame]:
    """Yield a DataFrame of reviews in the declared schema, valid until the context exits.

    CSV exports are parsed once into a staging table, because every job reads its input more
    than once. CSV rows also include ``file_id`` and ``row_index``.
    """
    if input_format == "parquet":
        yield read_validated(spark, path, "reviews")
    elif input_format == "csv":
        records_df = to_typed_records(read_blocks(require_exports(spark, path)))
        columns = [record_id().alias("review_id"), "file_id", ROW_INDEX, *REVIEW_FIELDS]
        with staged(records_df.select(*columns)) as reviews_df:
            yield reviews_df
    else:
        raise InputError(f"Unknown input format {input_format!r}; use one of {FORMATS}")
