"""Scalability tests for skew handling, bounded collects and efficient physical plans."""

import re
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starsift import runtime
from starsift.errors import ConfigurationError, InputError
from starsift.models.arrays import SparseFeatures
from starsift.models.logistic import Objective, training_set
from starsift.models.sums import sum_over_tasks
from starsift.operators.enrich import enrich_reviews
from starsift.operators.joins import Lookup, build_group_lookups
from starsift.operators.ranking import with_group_row_number
from starsift.plans.text_analysis import preview_rows
from starsift.queries import enrichment, inputs, sampling, summaries, text
from starsift.runtime import configured
from tests.support import get_physical_plan

FIXED_PARTITIONS = {"spark.sql.adaptive.enabled": "false"}


def create_skewed_df(spark, hot_key):
    """Return a DataFrame in which a third of the rows share the hot key."""
    uniform_key = (F.col("id") % 5_000).cast("string")
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(uniform_key)
    return spark.range(120_000).withColumn("key", key)


def get_max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("hot_key", ["HOT", None])
def test_lookup_join_balances_hot_key_and_matches_window_aggregate(spark, hot_key):
    df = create_skewed_df(spark, hot_key)
    with configured(spark, FIXED_PARTITIONS):
        (lookup,) = build_group_lookups(df, {"key": [F.sum("id").alias("total")]})
        joined = lookup.attach_to(df, "id")
        assert get_max_partition_fraction(joined) < 0.2
    expected = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert joined.count() == df.count() and expected.exceptAll(joined).isEmpty()


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_join_balances_unmatched_hot_key(spark):
    lookup = Lookup.of(
        spark.createDataFrame([("1", 7)], "key string, value int"), "key"
    )
    with configured(spark, FIXED_PARTITIONS):
        assert (
            get_max_partition_fraction(
                lookup.attach_to(create_skewed_df(spark, "HOT"), "id")
            )
            < 0.2
        )


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark):
    df = spark.range(100).withColumn("key", F.col("id"))

    def uses_salted_join(value_bytes: int) -> bool:
        lookup_df = df.select("key", F.repeat(F.lit("x"), value_bytes).alias("value"))
        return "salt" in get_physical_plan(
            Lookup.of(lookup_df, "key").attach_to(df, "id")
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert not uses_salted_join(10) and uses_salted_join(1_000)


@pytest.mark.parametrize("hot_key", ["HOT", None])
def test_group_row_number_balances_hot_key_and_matches_window(spark, hot_key):
    df = create_skewed_df(spark, hot_key)
    order = [F.desc(F.col("id") % 7), F.asc("id")]
    with configured(spark, FIXED_PARTITIONS | {"spark.sql.shuffle.partitions": "32"}):
        ranked = with_group_row_number(df, "key", order)
        assert get_max_partition_fraction(ranked.filter("place > 0")) < 0.2
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order))
    assert ranked.count() == df.count()
    assert df.withColumn("place", row_number).exceptAll(ranked).isEmpty()


def test_tree_aggregation_merges_partial_sums(spark):
    def summarise(batches):
        return (
            (batch.num_rows, np.bincount(batch["id"].to_numpy() % 2))
            for batch in batches
        )

    row_count, parity_counts = sum_over_tasks(
        spark.range(0, 1_000, 1, 10), summarise, [(), (2,)], fan_in=3
    )
    assert (row_count, parity_counts.tolist()) == (1_000, [500, 500])


def test_training_reads_one_block_per_batch_regardless_of_session_config(spark):
    def build_entries(ids):
        return *np.divmod(np.arange(len(ids) * 30), 30), np.ones(len(ids) * 30)

    def summarise(batches):
        return ((1, batch.num_rows) for batch in batches)

    df = spark.range(0, 50_000, 1, 1)
    features = SparseFeatures(F.col("id"), build_entries, 30)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with configured(spark, {config_key: "64m"}):
        with training_set(df, features, F.col("id") % 2) as examples:
            assert sum_over_tasks(examples.blocks, summarise, [(), ()]) == [5, 5]
        assert spark.conf.get(config_key) == "64m"


def test_single_partition_training_data_is_repartitioned_across_cores(spark):
    def build_entries(ids):
        return np.arange(len(ids)), np.zeros(len(ids), int), np.ones(len(ids))

    df = spark.range(0, 160_000, 1, 1)
    features = SparseFeatures(F.col("id"), build_entries, 1)
    with training_set(df, features, F.col("id") % 2) as examples:
        assert (
            examples.class_sizes == {0: 80_000, 1: 80_000}
            and examples.blocks.count() == 16
        )
        assert (
            get_max_partition_fraction(examples.blocks)
            <= 1 / spark.sparkContext.defaultParallelism + 1 / 16
        )
        assert examples.fit(Objective()).classes == [0, 1]


def test_enrichment_avoids_windows_python_udfs_and_sort_merge_joins(spark, data_dir):
    plan = get_physical_plan(enrich_reviews(inputs.reviews(spark, data_dir)))
    assert not re.search("Window|Python|Arrow|SortMergeJoin", plan)


@pytest.mark.usefixtures("no_broadcasts")
def test_recommendation_features_shuffle_raw_text_once_per_join_key(spark, tiny_dir):
    plan = get_physical_plan(enrichment.recommendation_features(spark, tiny_dir))
    assert plan.count("SortMergeJoin") == 2
    assert "reviewtext_clean" not in plan[plan.index("SortMergeJoin") :]


@pytest.mark.parametrize("query", [sampling.stratified_split, sampling.sample_exact])
def test_exact_sampling_avoids_shuffles_sorts_windows_and_joins(spark, data_dir, query):
    assert not re.search(
        "Exchange|Sort|Window|Join", get_physical_plan(query(spark, data_dir))
    )


def test_preview_avoids_global_sort(spark, data_dir):
    plan = get_physical_plan(preview_rows(inputs.reviews(spark, data_dir)))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (enrichment.item_profile, ["asin", "helpful", "overall"]),
        (summaries.rating_distribution, ["overall", "reviewtext"]),
        (text.word_ngrams, ["review_id", "reviewtext"]),
    ],
)
def test_scans_prune_unused_columns(spark, data_dir, query, columns):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>", get_physical_plan(query(spark, data_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == columns


@pytest.mark.parametrize(
    "query", [text.word_ngrams, text.tfidf_vocabulary, text.item_keywords]
)
def test_optimizer_does_not_duplicate_tokenizer_expression(spark, tiny_dir, query):
    assert get_physical_plan(query(spark, tiny_dir)).count("lower(reviewtext") == 1


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    scan = spark.range(100)
    assert runtime.ensure_parallelism(scan) is scan


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert runtime.collect_bounded(spark.range(3), 3, "It").num_rows == 3
    with pytest.raises(InputError, match="more than 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "It")


def test_staging_writes_to_shared_folder_and_cleans_up_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "someone else's").write_text("kept")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))
        with runtime.staged(spark.range(3)) as staged_df:
            assert staged_df.count() == 3 and list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "someone else's"
    ]


def test_shared_folder_is_required_outside_local_mode():
    def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
        context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
        return Mock(
            sparkContext=context, conf=Mock(get=Mock(return_value=checkpoint_dir))
        )

    assert (
        runtime.shared_folder(mock_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert Path(runtime.shared_folder(mock_session("local[2]", None))).is_dir()
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        runtime.shared_folder(mock_session("yarn", None))
