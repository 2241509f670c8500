"""Read Parquet tables by name or path, and write job output."""

import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from starsift.errors import InputError
from starsift.filesystem import count_glob_matches, exists, join, write_text
from starsift.runtime import collect_bounded
from starsift.schemas import TABLES

log = logging.getLogger(__name__)

MAX_STOP_WORDS = 100_000


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return join(data_dir, f"{table_name}.parquet")


def require_input(spark: SparkSession, path: str) -> None:
    """Raise :class:`InputError` if ``path`` does not exist."""
    if not exists(spark, path):
        raise InputError(f"Input is missing: {path}")


def require_columns(df: DataFrame, columns: Sequence[str], source_name: str) -> None:
    """Raise :class:`InputError` listing any ``columns`` missing from ``df``, ignoring its casing."""
    actual_columns = {name.lower() for name in df.columns}
    if missing := [name for name in columns if name not in actual_columns]:
        raise InputError(
            f"{source_name} lacks the required column(s): {', '.join(missing)}"
        )


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from ``data_dir`` with its declared schema."""
    path = table_path(data_dir, table_name)
    require_input(spark, path)
    return spark.read.schema(TABLES[table_name]).parquet(path)


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a Parquet table with an inferred schema and check that it contains ``columns``."""
    require_input(spark, path)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(f"No Parquet table can be read at {path}") from error
    require_columns(df, columns, path)
    return df


def read_validated(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a job's input, then validate it and cast it to the named table's declared schema."""
    schema = TABLES[table_name]
    return read_parquet(spark, path, schema.names).to(schema)


def load_stop_words(spark: SparkSession, path: str | None = None) -> tuple[str, ...]:
    """Return sorted stop words from the table at ``path``, defaulting to Spark's English list."""
    if path is None:
        return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))
    require_input(spark, path)
    df = spark.read.schema(TABLES["stop_words"]).parquet(path)
    words = collect_bounded(df, MAX_STOP_WORDS, "The stop list")["word"]
    if words.null_count:
        raise InputError(f"The stop list at {path} needs a column 'word' without nulls")
    return tuple(sorted(words.to_pylist()))


def require_safe_overwrite(spark: SparkSession, output_dir: str) -> None:
    """Raise if the directory contains more than Spark output, so a mistyped path loses no data."""
    num_entries = count_glob_matches(spark, join(output_dir, "[^_.]*"))
    if num_entries and num_entries != count_glob_matches(
        spark, join(output_dir, "part-*")
    ):
        raise InputError(
            f"{output_dir} holds more than earlier output and will not be replaced"
        )


def overwrite_table(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads the written data.

    ``files`` sets the number of data files. It is applied with a shuffle, so upstream stages
    keep their parallelism; omit it for large tables.
    """
    require_safe_overwrite(df.sparkSession, path)
    output_df = df if files is None else df.repartition(files)
    output_df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(
    spark: SparkSession, output_dir: str, report: Mapping[str, Any]
) -> None:
    """Log a job's summary metrics and write them to ``report.json`` in ``output_dir``."""
    report_json = json.dumps(report, indent=2, default=str)
    log.info("Report for %s:\n%s", output_dir, report_json)
    write_text(spark, join(output_dir, "report.json"), report_json + "\n")
