"""Queries that read, validate and write review files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.filesystem import join, size_in_bytes
from starsift.operators.text_features import review_text_features
from starsift.plans import ingest
from starsift.plans.compaction import TARGET_BYTES, compact_table
from starsift.plans.text_analysis import preview_rows
from starsift.queries import inputs
from starsift.runtime import new_scratch_path, ensure_parallelism
from starsift.sources import csv_exports
from starsift.sources.csv_blocks import read_blocks
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.tables import load_table, overwrite_table, table_path


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports with the declared schema, regardless of each file's column order."""
    _, files = inputs.stage_exports(spark, data_dir)
    return csv_exports.to_typed_records(read_blocks(files)).drop("file_name", "line")


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports with a schema inferred across all files."""
    _, files = inputs.stage_exports(spark, data_dir)
    return csv_exports.to_inferred_records(read_blocks(files)).drop("file_name", "line")


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export to detect schema drift."""
    _, files = inputs.stage_exports(spark, data_dir)
    return csv_exports.infer_column_types(read_blocks(files))


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid export records, quarantine malformed ones and count both per file."""
    _, files = inputs.stage_exports(spark, data_dir)
    return ingest.load_exports(files, new_scratch_path(spark, "loaded"))


def archive_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each archive's review CSV to a landing directory and return a per-archive report."""
    archives = load_table(spark, data_dir, "review_archives")
    output_dir = new_scratch_path(spark, "unpacked")
    report = ingest.extract_archives(
        archives, join(output_dir, "landing"), join(output_dir, "report")
    )
    return report.drop("reason")


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews from the archives without extracting them to disk."""
    archives = ensure_parallelism(
        load_table(spark, data_dir, "review_archives"), "archive_id"
    )
    return ingest.scan_archives(archives, new_scratch_path(spark, "failed-archives"))


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the review table as CSV and read it back."""
    export_dir = new_scratch_path(spark, "export")
    csv_exports.export_reviews(inputs.load_review_texts(spark, data_dir), export_dir)
    return csv_exports.import_reviews(spark, export_dir)


def parquet_compact_export(
    spark: SparkSession, data_dir: str, num_files: int = 1
) -> DataFrame:
    """Write the text features to ``num_files`` data files and return rows with their file name."""
    features = review_text_features(inputs.load_review_texts(spark, data_dir))
    table = overwrite_table(
        features, new_scratch_path(spark, "text-features"), num_files
    )
    data_file = F.col("_metadata.file_name").alias("data_file")
    return table.select("review_id", "rating", "clean_text", data_file)


def compact_feature_table_job(
    spark: SparkSession, data_dir: str, target_bytes: int = 4 * 2**20
) -> DataFrame:
    """Write the text features by month, compact the files and return rows with file metadata."""
    features = review_text_features(inputs.load_review_texts(spark, data_dir))
    files_per_month = (
        1 + size_in_bytes(spark, table_path(data_dir, "reviews")) // TARGET_BYTES
    )
    month = F.coalesce("review_month", F.lit(0))
    partition_id = month * files_per_month + F.pmod(
        F.hash("review_id"), F.lit(files_per_month)
    )
    table = KeyedTable(spark, new_scratch_path(spark, "text-features"), ["review_id"])
    table.replace(features.repartitionById((12 + 1) * files_per_month, partition_id))
    compacted = compact_table(table, target_bytes)
    table.remove_superseded()
    metadata_cols = {
        "data_file": F.col("_metadata.file_name"),
        "file_bytes": F.col("_metadata.file_size"),
    }
    return compacted.withColumns(metadata_cols).select(
        "review_id", "rating", "clean_text", *metadata_cols
    )


def csv_preview_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 1,000 rows of the text features as CSV, and read their text columns back."""
    features = preview_rows(inputs.reviews(spark, data_dir))
    preview_dir = new_scratch_path(spark, "preview")
    csv_exports.write_csv(features, preview_dir)
    columns = [
        "review_id",
        "reviewtext",
        "summary",
        "rating",
        "clean_text",
        "text_length",
    ]
    return csv_exports.read_csv(
        spark, preview_dir, features.select(*columns).schema
    ).select(*columns)


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the reviews, quarantine invalid ones and return each review's status."""
    return ingest.validate_reviews(
        inputs.reviews(spark, data_dir), new_scratch_path(spark, "validated")
    )
