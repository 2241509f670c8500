"""Tests for keyed tables and incremental merges."""

import datetime as dt
from statistics import stdev

import pytest
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.operators.enrich import enrich_reviews
from starsift.plans.incremental import EnrichedTable, ProfileTable, is_dated_on_or_after
from starsift.queries import enrichment_sql, inputs
from starsift.queries.inputs import AS_OF
from starsift.runtime import configured
from starsift.sources.keyed_table import KeyedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    count_plan_nodes_with_column,
)


def pairs(spark, **values: int):
    return spark.createDataFrame(list(values.items()), "key string, value int")


def simulate_incomplete_write(table_dir) -> None:
    """Delete the latest _SUCCESS marker to simulate a job failing just before commit."""
    max(table_dir.glob("*/_SUCCESS")).unlink()


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected = {}
    for updates in (
        {"a": 1, "b": 1},
        {"b": 2},
        {"b": 3, "c": 3},
        {},
        {"a": 5},
        {"d": 6},
    ):
        table.upsert(pairs(spark, **updates))
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert [version.kind for version in table.history()].count("compacted") == 2


def test_labels_are_preserved_by_compaction_and_cleared_by_replace(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=1)
    for label in ("first", "second", "third"):
        table.upsert(pairs(spark, a=1), label)
    assert table.has_label("second")
    table.replace(pairs(spark, b=2))
    assert not table.has_label("second")


def test_reading_missing_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="No table"):
        KeyedTable(spark, str(tmp_path), ["key"]).read()


def test_merge_recovers_from_incomplete_write_and_is_idempotent(
    spark, tiny_dir, tmp_path
):
    reviews_df = inputs.reviews(spark, tiny_dir)
    is_new = is_dated_on_or_after(dt.date(2014, 12, 1))
    table = EnrichedTable(spark, str(tmp_path), AS_OF)
    table.rebuild(reviews_df.filter(~is_new))
    table.merge(reviews_df.filter(is_new))
    simulate_incomplete_write(tmp_path)
    assert table.read().count() == reviews_df.filter(~is_new).count()
    for _ in range(2):
        table.merge(reviews_df.filter(is_new))
        assert_matches_sql(
            table.read(), tiny_dir, enrichment_sql.MERGED_ENRICHED_REVIEWS
        )
    assert len(list(table.table.history())) == 2


def test_upsert_recovers_from_incomplete_write_and_is_idempotent(
    spark, tiny_dir, tmp_path
):
    reviews_df = inputs.reviews(spark, tiny_dir)
    is_new = is_dated_on_or_after(dt.date(2014, 12, 1))
    table = ProfileTable(spark, str(tmp_path))
    table.rebuild(reviews_df.filter(~is_new))
    table.apply(reviews_df.filter(is_new))
    simulate_incomplete_write(tmp_path)
    for batch_df in (
        reviews_df.filter(is_new),
        reviews_df.filter(is_new).repartition(3),
    ):
        table.apply(batch_df)
        assert_matches_sql(
            table.read(), tiny_dir, enrichment_sql.UPSERTED_USER_PROFILES
        )


def test_overlapping_incremental_batches_match_full_rebuild(
    spark, awkward_dir, tmp_path
):
    enriched = EnrichedTable(spark, f"{tmp_path}/enriched", AS_OF)
    profiles = ProfileTable(spark, f"{tmp_path}/profiles")
    for bucket in range(3):
        batch_df = inputs.reviews(spark, awkward_dir).filter(
            F.pmod("review_id", F.lit(3)) <= bucket
        )
        enriched.merge(batch_df)
        profiles.apply(batch_df)
    assert_matches_sql(
        enriched.read().drop("change"), awkward_dir, enrichment_sql.ENRICHED_REVIEWS
    )
    assert_matches_sql(
        profiles.read().drop("change"), awkward_dir, enrichment_sql.USER_PROFILES
    )


def test_incremental_stddev_is_numerically_stable_for_large_values(spark, tmp_path):
    ratings = [1e9 + 1, 1e9 + 2, 1e9 + 5]
    table = ProfileTable(spark, str(tmp_path))
    for review_id, overall in enumerate(ratings):
        review = {"review_id": review_id, "reviewerid": "U", "overall": overall}
        table.apply(create_df(spark, "reviews", [review]))
    assert table.read().first()["user_rating_std"] == round(stdev(ratings), 3)


def test_writer_prunes_only_its_own_old_versions(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(pairs(spark, earlier=0))
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=1, prune=True)
    for value in range(6):
        table.upsert(pairs(spark, a=value))
    assert sorted(table.read().collect()) == [("a", 5), ("earlier", 0)]
    assert [version.number for version in table.history()] == [12, 11, 10, 9, 1]


def test_merge_rejects_mismatched_as_of_date(spark, tiny_dir, tmp_path):
    reviews_df = inputs.reviews(spark, tiny_dir)
    EnrichedTable(spark, str(tmp_path), AS_OF).rebuild(
        reviews_df.filter("review_id < 100")
    )
    with pytest.raises(
        InputError, match="counts ages to 2015-01-01, not to 2016-01-01"
    ):
        EnrichedTable(spark, str(tmp_path), dt.date(2016, 1, 1)).merge(reviews_df)


@pytest.mark.usefixtures("no_broadcasts")
def test_merge_shuffles_existing_text_at_most_once(
    spark, tiny_dir, tmp_path, monkeypatch
):
    reviews_df = inputs.reviews(spark, tiny_dir)
    table = EnrichedTable(spark, str(tmp_path), AS_OF)
    table.rebuild(reviews_df.filter("review_id < 500"))
    plans = []
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda _, df, label: plans.append(get_physical_plan(df))
    )
    table.merge(reviews_df)
    assert [plan.count("Join") for plan in plans] == [1]


def test_merge_avoids_text_shuffle_when_few_keys_match_many_rows(
    spark, tmp_path, monkeypatch
):
    rows = [
        {"review_id": n, "asin": "A", "reviewerid": "U", "overall": 1.0}
        for n in range(300)
    ]
    table = EnrichedTable(spark, str(tmp_path), AS_OF)
    upserted_dfs = []
    table.rebuild(create_df(spark, "reviews", rows[1:]))
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda _, df, label: upserted_dfs.append(df)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        table.merge(create_df(spark, "reviews", rows[:1]))
        assert (
            count_plan_nodes_with_column(upserted_dfs[0], "reviewtext")["Exchange"] == 0
        )
    assert upserted_dfs[0].count() == len(rows)


def test_read_avoids_row_shuffle_when_changed_keys_exceed_broadcast_threshold(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    keys_df = spark.range(0, 9_000, 1, 3)
    table.replace(keys_df.withColumn("text", F.lit("old")))
    table.upsert(
        keys_df.filter("id % 7 < 3 AND id > 1500").withColumn("text", F.lit("new"))
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        current_df = table.read()
        assert count_plan_nodes_with_column(current_df, "text")["Exchange"] == 0
    expected = [(n, "new" if n % 7 < 3 and n > 1_500 else "old") for n in range(9_000)]
    assert sorted(current_df.collect()) == expected


@pytest.mark.parametrize("limit", ["1k", "-1"])
def test_enrichment_shuffles_text_once_without_sorting(spark, limit):
    rows = [
        {
            "review_id": n % 9 or None,
            "asin": asin,
            "reviewerid": f"U{n}",
            "overall": n % 5 + 1.0,
        }
        for n in range(60)
        for asin in ("A", "A", None, "B")
    ]
    reviews_df = create_df(spark, "reviews", rows).localCheckpoint()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        enriched_df = enrich_reviews(reviews_df, AS_OF)
        node_counts = count_plan_nodes_with_column(enriched_df, "reviewtext")
        actual = collect_rows(enriched_df)
    assert (node_counts["Exchange"], node_counts["Sort"]) == (1, 0)
    assert_same_rows(actual, collect_rows(enrich_reviews(reviews_df, AS_OF)))
