"""Tests for extracting and scanning ZIP archives."""

import hashlib
import io
import zipfile
import zlib

import pyarrow.parquet as pq

from starsift.plans.ingest import extract_archives, scan_archives
from starsift.queries import ingest
from starsift.queries.ingest_sql import EXPORT_RECORDS
from starsift.sources.archives import list_archives
from starsift.sources.tables import load_table
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
    read_rows,
    collect_rows,
)


def extract_first_csv(content: bytes) -> tuple[str, str | None, bytes | None]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            names = [
                name for name in archive.namelist() if name.lower().endswith(".csv")
            ]
            return (
                ("ok", names[0], archive.read(names[0]))
                if names
                else ("no_csv", None, None)
            )
    except (zipfile.BadZipFile, zlib.error, ValueError):
        return "unreadable", None, None


def run_archive_extraction(archives_df, output_dir):
    return extract_archives(
        archives_df, f"{output_dir}/landing", f"{output_dir}/report"
    )


def read_archive_members(data_dir: str) -> dict[int, tuple]:
    archives = read_rows(data_dir, "review_archives")
    return {row["archive_id"]: extract_first_csv(row["content"]) for row in archives}


def test_report_contains_extracted_member_metadata(spark, any_dir):
    expected = [
        {
            "archive_id": archive_id,
            "status": status,
            "member_name": name,
            "size_bytes": name and len(data),
            "sha256": name and hashlib.sha256(data).hexdigest(),
        }
        for archive_id, (status, name, data) in read_archive_members(any_dir).items()
    ]
    assert_same_rows(collect_rows(ingest.archive_extract_job(spark, any_dir)), expected)


def test_scan_matches_extracted_csv_records(spark, any_dir, tmp_path):
    files = [
        {"file_id": archive_id, "content": data.decode()}
        for archive_id, (status, _, data) in read_archive_members(any_dir).items()
        if status == "ok"
    ]
    extracted_dir = awkward_data.write_tables(
        any_dir, tmp_path, {"review_files": files}
    )
    records_df = ingest.zip_csv_scan(spark, any_dir).withColumnRenamed(
        "archive_id", "file_id"
    )
    assert_matches_sql(records_df, extracted_dir, EXPORT_RECORDS)


def test_parallel_scan_of_large_members_returns_same_records(
    spark, awkward_dir, tmp_path
):
    archives_df = load_table(spark, awkward_dir, "review_archives")
    sizes = sorted(
        {len(data) for _, _, data in read_archive_members(awkward_dir).values() if data}
    )
    records_df = scan_archives(archives_df, str(tmp_path), large_bytes=sizes[-1])
    assert "Union" in get_physical_plan(records_df)
    assert_same_rows(
        collect_rows(records_df), collect_rows(ingest.zip_csv_scan(spark, awkward_dir))
    )


def test_scan_reports_failure_reasons(spark, awkward_dir, tmp_path):
    scan_archives(load_table(spark, awkward_dir, "review_archives"), str(tmp_path))
    failures = [
        row for row in pq.read_table(tmp_path).to_pylist() if row["status"] != "ok"
    ]
    expected = {
        key: status
        for key, (status, *_) in read_archive_members(awkward_dir).items()
        if status != "ok"
    }
    assert {row["archive_id"]: row["status"] for row in failures} == expected
    assert all(row["reason"] for row in failures)


def test_restart_skips_extracted_files_and_leaves_no_partial_files(
    spark, awkward_dir, tmp_path
):
    archives_df = load_table(spark, awkward_dir, "review_archives")
    landing_dir = tmp_path / "landing"
    extract_archives(
        archives_df.filter("archive_id < 2"), str(landing_dir), f"{tmp_path}/report"
    )
    initial_inodes = {path: path.stat().st_ino for path in landing_dir.iterdir()}

    report_df = extract_archives(archives_df, str(landing_dir), f"{tmp_path}/report")

    assert len(initial_inodes) == 2
    assert all(path.stat().st_ino == inode for path, inode in initial_inodes.items())
    assert sorted(path.read_bytes() for path in landing_dir.iterdir()) == sorted(
        data
        for status, _, data in read_archive_members(awkward_dir).values()
        if status == "ok"
    )
    assert_same_rows(
        collect_rows(report_df.drop("reason")),
        collect_rows(ingest.archive_extract_job(spark, awkward_dir)),
    )


def test_directory_and_table_sources_produce_same_report(spark, tmp_path):
    archives = [row for row in awkward_data.review_archives() if row["content"]]
    for row in archives:
        (tmp_path / f"{row['archive_id']} a.ZIP").write_bytes(row["content"])
    dir_report_df = run_archive_extraction(
        list_archives(spark, str(tmp_path)), tmp_path / "by-path"
    )
    table_report_df = run_archive_extraction(
        create_df(spark, "review_archives", archives), tmp_path
    )
    assert_same_rows(
        *(
            collect_rows(df.drop("archive_id", "reason"))
            for df in (dir_report_df, table_report_df)
        )
    )


def test_single_byte_corruption_never_fails_job_or_yields_wrong_content(
    spark, tmp_path
):
    # Synthetic archives, each deliberately corrupted at one byte offset.
    text = "asin,overall\n" + "A,5\n" * 20
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    corrupt_zips = [
        valid_zip[:offset] + bytes([valid_zip[offset] ^ mask]) + valid_zip[offset + 1 :]
        for valid_zip in (
            awkward_data.to_zip({"a.csv": text}, method) for method in methods
        )
        for offset in range(len(valid_zip))
        for mask in (0x01, 0xFF)
    ]
    archives = [
        {"archive_id": index, "content": data}
        for index, data in enumerate(corrupt_zips)
    ]
    report = collect_rows(
        run_archive_extraction(create_df(spark, "review_archives", archives), tmp_path)
    )
    assert len(report) == len(corrupt_zips)
    assert {row["sha256"] for row in report} == {
        None,
        hashlib.sha256(text.encode()).hexdigest(),
    }
