"""Exact top-k recommendations of unreviewed items, without scoring all reviewer-item pairs."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.models.offsets import OffsetModel
from starsift.operators.joins import Lookup
from starsift.operators.ranking import with_global_row_number


def recommend_items(
    reviews: DataFrame, model: OffsetModel, count: int = 10
) -> DataFrame:
    """Return each reviewer's top ``count`` unreviewed items.

    The output columns are ``reviewerid, place, asin, predicted_rating``. The model ranks items
    identically for all reviewers, so the recommendations are each reviewer's first unreviewed
    items in one global ranking. The cost scales with the number of reviews rather than with
    reviewers times items. Any review, even without a rating, excludes its item for that reviewer.
    """
    ranking = with_global_row_number(
        model.quality(), [F.desc("quality"), F.asc("asin")]
    )
    lookup_by_item = Lookup.of(
        ranking.select("asin", "quality", F.col("place").alias("rank")), "asin"
    )
    lookup_by_rank = replace(lookup_by_item, key="rank")

    interactions = reviews.dropna(subset="reviewerid").select(
        "review_id", "reviewerid", "asin"
    )
    candidates = _first_unreviewed_ranks(
        lookup_by_item.attach_to(interactions, "review_id"), count
    )
    with_reviewer_bias = candidates.join(model.leniency(), "reviewerid", "left")
    return (
        lookup_by_rank.attach_to(with_reviewer_bias, "reviewerid", like=candidates)
        .filter(F.col("asin").isNotNull())
        .select("reviewerid", "place", "asin", model.stars().alias("predicted_rating"))
    )


def _first_unreviewed_ranks(interactions: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` unreviewed item ranks (1-based) for each reviewer.

    Ranks are bucketed into pages of size ``count`` so that group size does not grow with a
    reviewer's history. One page with no reviewed items is enough to fill the result. The first
    such page is page 0 or follows a page with a reviewed item, so only page 0, pages with
    reviewed items and their immediate successors need to be checked.
    """
    page = F.floor((F.col("rank") - 1) / count)
    null_rank = F.lit(None).cast("bigint").alias("rank")
    page_entries = F.array(
        F.struct(page.alias("page"), "rank"),
        F.struct((page + 1).alias("page"), null_rank),
        F.struct(F.lit(0).cast("bigint").alias("page"), null_rank),
    )
    page_ranks = F.sequence(F.col("page") * count + 1, (F.col("page") + 1) * count)
    candidate_pages = (
        interactions.select("reviewerid", F.inline(page_entries))
        .filter(F.col("page").isNotNull())
        .groupBy("reviewerid", "page")
        .agg(F.collect_set("rank").alias("read"))
        .filter(F.size("read") < count)
        .withColumn(
            "nth", F.row_number().over(Window.partitionBy("reviewerid").orderBy("page"))
        )
        .filter(F.col("nth") <= count)
    )
    unreviewed_ranks = F.sort_array(
        F.flatten(F.collect_list(F.array_except(page_ranks, "read")))
    )
    return (
        candidate_pages.groupBy("reviewerid")
        .agg(F.slice(unreviewed_ranks, 1, count).alias("ranks"))
        .select("reviewerid", F.posexplode("ranks").alias("place", "rank"))
        .withColumn("place", F.col("place") + 1)
    )
