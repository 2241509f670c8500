"""Tests for compacting stored tables to a target file size."""

import random

import pytest

from starsift.plans.compaction import compact_table
from starsift.queries import ingest
from starsift.queries.text_sql import REVIEW_TEXT_FEATURES
from starsift.sources.keyed_table import KeyedTable
from tests.support import assert_matches_sql

FEATURES_SQL = f"SELECT review_id, rating, clean_text FROM ({REVIEW_TEXT_FEATURES})"


def assert_compacted(file_stats: list[tuple[int, int]], target_bytes: int) -> None:
    assert all(
        row_count == 1 or size <= 2 * target_bytes for size, row_count in file_stats
    )
    assert len(file_stats) <= 1 + 2 * sum(size for size, _ in file_stats) / target_bytes


def test_file_count_scales_with_data_volume(spark, empty_dir, tiny_dir, data_dir):
    file_counts = []
    for input_dir in (empty_dir, tiny_dir, data_dir):
        compacted_df = ingest.compact_feature_table_job(
            spark, input_dir, target_bytes=100_000
        )
        assert_matches_sql(
            compacted_df.drop("data_file", "file_bytes"), input_dir, FEATURES_SQL
        )
        file_stats = (
            compacted_df.groupBy("data_file", "file_bytes")
            .count()
            .drop("data_file")
            .collect()
        )
        assert_compacted(file_stats, 100_000)
        file_counts.append(len(file_stats))
    assert file_counts[0] == 0 and 1 < file_counts[1] < file_counts[2] / 4


@pytest.mark.parametrize("files", [1, 60])
def test_compaction_with_oversized_rows_is_idempotent_after_interruption(
    spark, tmp_path, files
):
    rng = random.Random(files)
    rows = [(key, rng.randbytes(200 if key > 1 else 150_000)) for key in range(1_000)]
    table = KeyedTable(spark, str(tmp_path), ["key"])
    input_df = spark.createDataFrame(rows, "key long, content binary")
    table.replace(input_df.repartition(files), "first")
    compact_table(table, 50_000)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    for _ in range(2):
        assert sorted(compact_table(table, 50_000).collect()) == rows
    assert_compacted(table.data_files().select("file_bytes", "rows").collect(), 50_000)
    assert len(list(table.history())) == 2 and table.has_label("first")
