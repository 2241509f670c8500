"""Test that samples and splits are correctly sized, unbiased and deterministic."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starsift.operators import sampling
from starsift.queries import sampling as queries
from tests import plain_python
from tests.support import assert_stratified, read_rows, collect_rows


def ids(rows) -> list[int]:
    return sorted(row["review_id"] for row in rows)


def assert_unbiased_sample(
    population: list[dict], sampled_ids: list[int], fraction: float
) -> None:
    """Assert each predefined group's sample count is within five standard deviations of expected."""
    groups = [population, population[: len(population) // 3], population[::2]]
    groups += [
        [row for row in population if row["overall"] == rating]
        for rating in range(1, 6)
    ]
    for group in groups:
        observed = len(set(ids(group)) & set(sampled_ids))
        assert abs(observed - fraction * len(group)) <= 5 * math.sqrt(
            len(group) * fraction * (1 - fraction)
        )


def test_capped_sample_approximates_cap_or_keeps_all_rows(spark, any_dir):
    usable = plain_python.read_usable_reviews(any_dir)
    rows = collect_rows(queries.sample_capped(spark, any_dir))
    for cap in (1_000, 100_000):
        sampled_ids = ids(row for row in rows if row["cap"] == cap)
        assert len(sampled_ids) == len(set(sampled_ids) & set(ids(usable)))
        assert_unbiased_sample(usable, sampled_ids, min(1, cap / len(usable)))


def test_exact_sample_is_drawn_before_filtering(spark, any_dir):
    reviews = read_rows(any_dir, "reviews")
    rows = collect_rows(queries.sample_exact(spark, any_dir))
    usable_ids = set(ids(plain_python.read_usable_reviews(any_dir)))
    assert all(row["usable"] is (row["review_id"] in usable_ids) for row in rows)
    for size in (1_000, 50_000):
        sampled_ids = ids(row for row in rows if row["sample_size"] == size)
        assert len(sampled_ids) == len(set(sampled_ids)) == min(size, len(reviews))
        assert_unbiased_sample(reviews, sampled_ids, len(sampled_ids) / len(reviews))


def test_random_split_is_complete_unbiased_and_independent_of_sampling(spark, any_dir):
    usable = plain_python.read_usable_reviews(any_dir)
    rows = collect_rows(queries.random_split(spark, any_dir))
    test_ids = ids(row for row in rows if row["split"] == "test")
    assert ids(rows) == ids(usable)
    assert_unbiased_sample(usable, test_ids, 0.2)
    assert_unbiased_sample(
        collect_rows(queries.sample_capped(spark, any_dir, [1_000])), test_ids, 0.2
    )


def test_stratified_split_is_complete_exact_and_unbiased(spark, any_dir):
    labelled = plain_python.read_labelled_reviews(any_dir)
    rows = collect_rows(queries.stratified_split(spark, any_dir))
    assert ids(rows) == ids(labelled)
    assert_stratified(rows, "rating")
    assert_unbiased_sample(
        labelled, ids(row for row in rows if row["split"] == "test"), 0.2
    )


@pytest.mark.parametrize("rows", [0, 1, 7, 300_000])
def test_split_thresholds_match_per_class_window_ranking(spark, rows):
    label = F.expr("CASE WHEN id = 3 THEN 9 WHEN id % 11 > 0 THEN int(id % 3 = 0) END")
    df = spark.range(rows).select(F.col("id").alias("review_id"), label.alias("label"))
    quotas = sampling.allocate_holdout_quotas(
        dict(df.groupBy("label").count().collect()), 0.2
    )
    sort_key = sampling.draw("stratified split", 42, ["review_id"])
    window = Window.partitionBy("label").orderBy(sort_key)
    holdout_stats = (
        df.withColumn("rank", F.row_number().over(window))
        .filter(sampling.stratified_split(df, F.col("label")) == "test")
        .groupBy("label")
        .agg(F.count("*"), F.max("rank"))
    )
    assert set(map(tuple, holdout_stats.collect())) == {
        (stratum, n, n) for stratum, n in quotas.items() if n
    }


@pytest.mark.parametrize("size", [0, 1, 12_345_678])
def test_exact_sample_returns_requested_size_on_large_input(spark, size):
    assert (
        sampling.sample_exact(spark.range(20_000_000), size, key="id").count() == size
    )


@pytest.mark.parametrize("sample", [sampling.sample_capped, sampling.sample_exact])
def test_sample_depends_on_seed_not_row_order_or_partitioning(spark, sample):
    df = spark.range(5_000).toDF("review_id")
    sampled_ids = ids(collect_rows(sample(df, 500)))
    assert sampled_ids == ids(
        collect_rows(sample(df.orderBy(F.desc("review_id")).repartition(3), 500))
    )
    assert sampled_ids != ids(collect_rows(sample(df, 500, seed=7)))


@given(st.dictionaries(st.integers(), st.integers(1, 10**13), min_size=1))
@settings(database=None)
def test_quotas_sum_to_holdout_size_and_preserve_class_proportions(sizes):
    total = sum(sizes.values())
    quotas = sampling.allocate_holdout_quotas(sizes, 0.2)
    holdout_size = -(-total // 5)
    assert sum(quotas.values()) == holdout_size
    assert all(
        abs(quotas[stratum] * total - holdout_size * sizes[stratum]) < total
        for stratum in sizes
    )
