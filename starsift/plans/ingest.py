"""Jobs that ingest reviews and quarantine invalid records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.filesystem import join, size_in_bytes
from starsift.operators.quality import ACCEPTED, review_status
from starsift.runtime import cached, checkpoint, new_scratch_path
from starsift.sources import archives as zips
from starsift.sources.csv_blocks import read_blocks
from starsift.sources.csv_exports import (
    EXPORT_SCHEMA,
    map_records_to_schema,
    damage,
    record_id,
    cast_columns,
    to_typed_records,
)
from starsift.sources.landing import list_exports
from starsift.sources.tables import overwrite_table

log = logging.getLogger(__name__)

LARGE_MEMBER_BYTES = 4 * 2**20


def extract_archives(
    archives: DataFrame, landing_folder: str, report_path: str
) -> DataFrame:
    """Extract each valid archive's CSV member and write one report row per archive."""
    return _write_archive_report(
        zips.extract_archives(archives, landing_folder), report_path
    )


def scan_archives(
    archives: DataFrame, report_path: str, large_bytes: int = LARGE_MEMBER_BYTES
) -> DataFrame:
    """Read reviews from the archives and write each archive's status to ``report_path``.

    Members are decompressed, validated and parsed in one pass. Compressed streams are not
    splittable, so large members are instead extracted to shared storage and parsed in parallel.
    """
    spark = archives.sparkSession
    staging_path = new_scratch_path(spark, "large-members")
    contents = checkpoint(zips.read_archives(archives, staging_path, large_bytes))
    _write_archive_report(
        contents.dropna(subset="report").select("report.*"), report_path
    )
    blocks = contents.dropna(subset="block").select("block.*")
    if size_in_bytes(spark, staging_path):
        blocks = blocks.unionByName(read_blocks(list_exports(spark, staging_path)))
    return to_typed_records(blocks).select(
        F.col("file_id").alias("archive_id"), *EXPORT_SCHEMA.names
    )


def load_exports(files: DataFrame, output_dir: str) -> DataFrame:
    """Load the listed CSV files into ``reviews`` and ``quarantine`` and return per-file counts."""
    with cached(read_blocks(files)) as blocks:
        records = map_records_to_schema(blocks).withColumn("reason", damage())
        is_valid = F.col("reason").isNull()
        review_cols = [record_id().alias("review_id"), "file_id", *cast_columns()]
        valid = overwrite_table(
            records.filter(is_valid).select(*review_cols), join(output_dir, "reviews")
        )
        quarantine_cols = ["file_id", "file_name", "line", "fields", "reason"]
        quarantined = overwrite_table(
            records.filter(~is_valid).select(*quarantine_cols),
            join(output_dir, "quarantine"),
        )

    reason = F.col("reason")
    counts = (
        valid.select("file_id")
        .unionByName(quarantined.select("file_id", "reason"), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(reason == "ragged").alias("ragged_records"),
            F.count_if(reason == "bad_value").alias("bad_value_records"),
            F.count_if(reason.isNull()).alias("good_records"),
        )
    )
    return (
        files.select("file_id", "file_name").join(counts, "file_id", "left").fillna(0)
    )


def validate_reviews(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``accepted`` and ``quarantine`` tables and return each review's ``status``."""
    with_status = reviews.withColumn("status", review_status())
    is_accepted = F.col("status") == ACCEPTED
    accepted = overwrite_table(
        with_status.filter(is_accepted).drop("status"), join(output_dir, "accepted")
    )
    quarantined = overwrite_table(
        with_status.filter(~is_accepted), join(output_dir, "quarantine")
    )
    return accepted.select("review_id", F.lit(ACCEPTED).alias("status")).unionByName(
        quarantined.select("review_id", "status")
    )


def _write_archive_report(archive_statuses: DataFrame, report_path: str) -> DataFrame:
    report = overwrite_table(archive_statuses, report_path)
    if failed_count := report.filter(F.col("status") != zips.OK).count():
        log.warning(
            "%d archive(s) failed; their reasons are in %s", failed_count, report_path
        )
    return report
