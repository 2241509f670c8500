"""Queries that sample and split the reviews."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import sampling
from starsift.operators.quality import is_usable, labelled, usable
from starsift.queries import inputs
from starsift.runtime import map_concurrently


def sample_capped(
    spark: SparkSession, data_dir: str, caps: Sequence[int] = (1_000, 100_000)
) -> DataFrame:
    """For each cap, draw a deterministic sample of approximately that many usable reviews."""
    reviews = usable(inputs.reviews(spark, data_dir))
    row_count = reviews.count()
    cap = _explode_samples(
        {cap: sampling.in_capped_sample(cap, row_count) for cap in caps}
    )
    return reviews.select(cap.alias("cap"), "review_id", "overall", "reviewtext")


def sample_exact(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (1_000, 50_000)
) -> DataFrame:
    """For each size, draw a deterministic sample of exactly that many raw reviews."""
    reviews = inputs.reviews(spark, data_dir)
    predicates = map_concurrently(
        spark, partial(sampling.in_exact_sample, reviews), sizes
    )
    size = _explode_samples(dict(zip(sizes, predicates)))
    usable_flag = F.coalesce(is_usable(), F.lit(False)).alias("usable")
    return reviews.select(
        size.alias("sample_size"), "review_id", "overall", "reviewtext", usable_flag
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the usable reviews into about 80% train and 20% test."""
    reviews = usable(inputs.reviews(spark, data_dir))
    return reviews.select("review_id", sampling.random_split().alias("split"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled reviews into exact 80/20 train and test sets, stratified by rating."""
    reviews = labelled(inputs.reviews(spark, data_dir))
    split = sampling.stratified_split(reviews, F.col("rating"))
    return reviews.select("review_id", "rating", split.alias("split"))


def _explode_samples(predicates_by_size: Mapping[int, Column]) -> Column:
    """Explode each row into one row per matching sample, so all samples share a single scan."""
    sizes = [F.when(in_sample, size) for size, in_sample in predicates_by_size.items()]
    return F.explode(F.array_compact(F.array(*sizes)))
