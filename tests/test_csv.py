"""Tests for byte-range CSV reads, landing exports and writing tables."""

import csv
import io
import math
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.plans.ingest import load_exports, validate_reviews
from starsift.queries import ingest, streams
from starsift.queries.ingest_sql import EXPORT_RECORDS
from starsift.queries.text_sql import REVIEW_TEXT_FEATURES
from starsift.sources.csv_blocks import parse_records, read_blocks
from starsift.sources.csv_exports import (
    to_inferred_records,
    read_csv,
    cast_columns,
    to_typed_records,
)
from starsift.sources.landing import (
    land_exports,
    landed_name,
    list_exports,
    require_exports,
    with_empty_files,
)
from starsift.sources.tables import load_table, overwrite_table
from tests import awkward_data
from tests.awkward_data import HEADER, to_csv
from tests.support import assert_matches_sql, collect_rows

FIELDS = st.text(alphabet='ab,"\n\r\\ é\x00', max_size=6)
NOISE = ['"', '""', ",", "\n", "\r\n", "\r", "é", "word"]


def parse_to_tuples(content: bytes) -> list[tuple[int, list[str]]]:
    return [(row["line"], row["fields"]) for row in parse_records(content).to_pylist()]


def parse_with_stdlib(text: str) -> list[tuple[int, list[str]]]:
    """Parse records with ``csv.reader``, masking bare carriage returns so they are kept as data."""
    reader = csv.reader(io.StringIO(re.sub(r"\r(?!\n)", "\ud800", text), newline="\n"))
    records, line = [], 1
    for fields in reader:
        records += [(line, [field.replace("\ud800", "\r") for field in fields])] * bool(
            fields
        )
        line = reader.line_num + 1
    return records


@given(
    st.lists(st.lists(FIELDS, min_size=1, max_size=4)), st.sampled_from(["\n", "\r\n"])
)
@settings(database=None, deadline=None)
def test_records_round_trip(records, line_terminator):
    content = to_csv(records, line_terminator, csv.QUOTE_ALL).encode()
    assert [fields for _, fields in parse_to_tuples(content)] == records


@given(st.lists(st.sampled_from(NOISE)).map("".join))
@settings(database=None, deadline=None, max_examples=1_000)
def test_parser_matches_stdlib_on_fuzzed_input(text):
    assert parse_to_tuples(text.encode()) == parse_with_stdlib(text)


def test_parser_preserves_bare_carriage_return_and_strips_bom():
    assert parse_to_tuples(
        b'\xef\xbb\xbf"a",b\r\n\r\nx\ry,"two\nlines"\n5" disk,\xff'
    ) == [
        (1, ["a", "b"]),
        (3, ["x\ry", "two\nlines"]),
        (5, ['5" disk', "\ufffd"]),
    ]


@pytest.mark.parametrize("range_bytes", [1, 7, 64])
def test_byte_range_read_matches_sequential_read(spark, tmp_path, range_bytes):
    # Fuzz the input so that stray and unclosed quotes fall on every kind of range boundary.
    rng, expected = random.Random(range_bytes), []
    for file_id in range(25):
        fuzzed_text = "".join(rng.choices(NOISE, k=120))
        content = ("\ufeff" * (file_id % 2) + fuzzed_text).encode()
        (tmp_path / landed_name(file_id, "noise")).write_bytes(content)
        (_, header), *records = parse_with_stdlib(fuzzed_text)
        expected += [(file_id, line, header, fields) for line, fields in records]

    blocks = collect_rows(read_blocks(list_exports(spark, str(tmp_path)), range_bytes))
    actual = [
        (block["file_id"], line, block["header"], fields)
        for block in blocks
        for line, fields in zip(block["lines"], block["records"])
    ]
    assert sorted(actual) == expected


def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path):
    text = 'a line that looks like a record:\n7,A,"[1, 2]",5\n' * 3
    records = [[index, "A", "", 5, text] for index in range(30_000)]
    (tmp_path / "big.csv").write_text(HEADER + "\n" + to_csv(records))
    records_df = read_csv(spark, str(tmp_path / "big.csv")).withColumn(
        "task", F.spark_partition_id()
    )
    row_count, index_count, texts, partition_count = records_df.agg(
        F.count("*"),
        F.count_distinct("row_index"),
        F.collect_set("reviewtext"),
        F.count_distinct("task"),
    ).first()
    assert (row_count, index_count, texts) == (30_000, 30_000, [text])
    assert partition_count > 1


def test_unclosed_quote_does_not_affect_other_files(spark, tmp_path):
    (tmp_path / "broken.csv").write_text('asin,overall\n"never closed,5\nB,4\n')
    (tmp_path / "sound.CSV").write_text("overall,asin\n3,C\n")
    (tmp_path / "notes.txt").write_text("asin\nignored\n")
    records = collect_rows(
        read_csv(spark, str(tmp_path)).filter(F.col("file_name") != "broken.csv")
    )
    assert [(row["file_name"], row["asin"], row["overall"]) for row in records] == [
        ("sound.CSV", "C", 3.0)
    ]


def test_landing_prevents_path_traversal_and_preserves_content(
    spark, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "land ing"
    land_exports(load_table(spark, awkward_dir, "review_files"), str(landing_dir))
    written_paths = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert {path.parent for path in written_paths} == {landing_dir}
    assert sorted(path.read_bytes() for path in written_paths) == sorted(
        row["content"].encode() for row in awkward_data.review_files()
    )


def test_read_resumes_after_unclosed_quote_exceeds_max_record_bytes(spark, tmp_path):
    (tmp_path / "broken.csv").write_text(
        'asin,overall\n"never closed\n' + "B,4\n" * 1_000
    )
    blocks_df = read_blocks(
        list_exports(spark, str(tmp_path)), range_bytes=100, max_record_bytes=200
    )
    malformed_row, *valid_rows = collect_rows(
        to_typed_records(blocks_df).orderBy("line")
    )
    assert len(malformed_row["asin"]) < 400 and valid_rows[-1]["line"] == 1_002
    assert malformed_row["asin"].count("B") + len(valid_rows) == 1_000


def test_ingest_preserves_file_names_of_any_length(spark, tiny_dir, tmp_path):
    names = {
        -(2**63): "本" * 500,
        1: "я" * 64,
        2: "",
        3: "a+b--%41.csv",
        2**63 - 1: "x" * 200,
    }
    files = [
        {"file_id": file_id, "file_name": name, "content": "asin\nA"}
        for file_id, name in names.items()
    ]
    data_dir = awkward_data.write_tables(tiny_dir, tmp_path, {"review_files": files})
    ingested_df = streams.stream_csv_ingest(spark, data_dir)
    assert dict(ingested_df.select("file_id", "file_name").collect()) == names


def test_files_with_same_numeric_prefix_get_distinct_ids(spark, tmp_path):
    (tmp_path / "2014--jan.csv").write_text("asin\nA\n")
    (tmp_path / "2014--feb.csv").write_text("asin\nB\nC\n")
    report_df = load_exports(require_exports(spark, str(tmp_path)), f"{tmp_path}/out")
    counts = dict(report_df.select("file_name", "records").collect())
    assert counts == {"2014--jan.csv": 1, "2014--feb.csv": 2}
    assert len(pq.read_table(tmp_path / "out" / "reviews")["review_id"].unique()) == 3


def test_rejects_duplicate_file_ids(spark, tmp_path):
    for name in ("export.csv", "member.csv"):
        (tmp_path / landed_name(7, name)).write_text("asin\nA\n")
    with pytest.raises(InputError, match="with the id 7"):
        require_exports(spark, str(tmp_path))


def test_load_quarantines_malformed_records_with_raw_fields_and_reason(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("asin,overall\nA,5\nB,five\n\nC\n")
    (tmp_path / "in" / "empty 100%.csv").write_text("")
    files = with_empty_files(list_exports(spark, f"{tmp_path}/in"))
    report_df = load_exports(files, f"{tmp_path}/out")

    assert sorted(tuple(row)[1:] for row in report_df.collect()) == [
        ("a.csv", 3, 1, 1, 1),
        ("empty 100%.csv", 0, 0, 0, 0),
    ]
    assert pq.read_table(tmp_path / "out" / "reviews")["overall"].to_pylist() == [5.0]
    assert pq.read_table(tmp_path / "out" / "quarantine").drop(
        "file_id"
    ).to_pylist() == [
        {
            "file_name": "a.csv",
            "line": 3,
            "fields": ["B", "five"],
            "reason": "bad_value",
        },
        {"file_name": "a.csv", "line": 5, "fields": ["C"], "reason": "ragged"},
    ]


def test_validation_accepts_or_quarantines_every_review_unchanged(
    spark, awkward_dir, tmp_path
):
    reviews_df = load_table(spark, awkward_dir, "reviews")
    validate_reviews(reviews_df, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantined_df.filter("status = 'ok'").isEmpty()
    assert accepted_df.count() + quarantined_df.count() == reviews_df.count()
    assert reviews_df.exceptAll(
        accepted_df.union(quarantined_df.drop("status"))
    ).isEmpty()


@pytest.mark.parametrize("files", [1, 3])
def test_compact_export_writes_requested_file_count(spark, any_dir, files):
    exported_df = ingest.parquet_compact_export(spark, any_dir, files)
    assert exported_df.agg(F.count_distinct("data_file")).first()[0] == files
    sql = f"SELECT review_id, rating, clean_text FROM ({REVIEW_TEXT_FEATURES})"
    assert_matches_sql(exported_df.drop("data_file"), any_dir, sql)


def test_overwrite_replaces_existing_output(spark, tmp_path):
    overwrite_table(spark.range(100), str(tmp_path), files=3)
    assert overwrite_table(spark.range(5), str(tmp_path), files=1).count() == 5


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text(HEADER)
    with pytest.raises(InputError, match="will not be replaced"):
        overwrite_table(spark.range(5), str(tmp_path))
    assert (tmp_path / "reviews.csv").exists()


def test_schema_inference_merges_columns_and_widens_types(spark, tmp_path):
    (tmp_path / landed_name(1, "a")).write_text(",Stars,votes,a.`b\n0,4,1,\n1,5,2,\n")
    (tmp_path / landed_name(2, "b")).write_text(
        "VOTES,stars,,Line\n3000000000,4.5,7,N/A\n"
    )
    blocks_df = read_blocks(list_exports(spark, str(tmp_path)))
    records_df = to_inferred_records(blocks_df).orderBy("file_id", "line")
    assert records_df.dtypes[3:] == [
        ("row_index", "int"),
        ("stars", "double"),
        ("votes", "bigint"),
        ("a.`b", "string"),
        ("_c2", "int"),
        ("line_", "string"),
    ]
    assert [row[3:] for row in records_df.collect()] == [
        (0, 4.0, 1, None, None, None),
        (1, 5.0, 2, None, None, None),
        (None, 4.5, 3_000_000_000, None, 7, "N/A"),
    ]


def test_inferred_numeric_column_preserves_nan_and_infinity(spark, tmp_path):
    (tmp_path / "a.csv").write_text('stars\n NaN \n1e999\n""\n4.5\n')
    records_df = to_inferred_records(read_blocks(list_exports(spark, str(tmp_path))))
    first, *rest = (row["stars"] for row in collect_rows(records_df.orderBy("line")))
    assert math.isnan(first) and rest == [math.inf, None, 4.5]


def test_inferred_schema_preserves_values_rejected_by_declared_schema(spark, data_dir):
    records_df = ingest.csv_scan_inferred(spark, data_dir)
    assert not records_df.filter(F.col("overall") == "five").isEmpty()
    string_df = records_df.withColumns(
        {c: F.col(c).cast("string") for c in records_df.columns[1:]}
    )
    assert_matches_sql(
        string_df.select("file_id", *cast_columns()), data_dir, EXPORT_RECORDS
    )
