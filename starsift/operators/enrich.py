"""Enrich reviews with helpfulness, dates, normalised text, and item and reviewer statistics."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import epoch_to_date
from starsift.functions.numbers import finite
from starsift.functions.text import normalize_text
from starsift.functions.votes import helpful_ratio, total_votes
from starsift.operators.joins import join_lookups_to_wide_rows, build_group_lookups
from starsift.runtime import ensure_parallelism
from starsift.schemas import REVIEW_FIELDS

GROUP_COLUMNS = (
    "asin_overall_avg",
    "reviewerid_overall_avg",
    "asin_total_votes_count",
    "reviewerid_helpful_ratio_avg",
)
ENRICHED_COLUMNS = (
    "asin",
    "overall",
    "reviewtext",
    "reviewtime",
    "reviewerid",
    "summary",
    "helpful_ratio",
    "review_timestamp",
    "days_since_review",
    "reviewtext_clean",
    "reviewtext_len",
    "summary_clean",
    "summary_len",
    *GROUP_COLUMNS,
)


def utc_today() -> dt.date:
    """Return the current UTC date, used as the default as-of date."""
    return dt.datetime.now(dt.UTC).date()


def row_features(as_of: dt.date) -> dict[str, Column]:
    """Return the row-level feature expressions, keyed by column name."""
    review_date = epoch_to_date(F.col("unixreviewtime"))
    return {
        "overall": finite(F.col("overall")),
        "helpful_ratio": helpful_ratio(F.col("helpful")),
        "review_timestamp": review_date,
        "days_since_review": F.datediff(F.lit(as_of), review_date),
        "reviewtext_clean": normalize_text(F.col("reviewtext")),
        "reviewtext_len": F.length("reviewtext"),
        "summary_clean": normalize_text(F.col("summary")),
        "summary_len": F.length("summary"),
    }


def group_statistics(
    rating: Column, ratio: Column, vote_count_agg: Column
) -> dict[str, list[Column]]:
    """Return the item and reviewer aggregates. ``vote_count_agg`` must already be an aggregate."""
    return {
        "asin": [
            F.avg(rating).alias("asin_overall_avg"),
            vote_count_agg.alias("asin_total_votes_count"),
        ],
        "reviewerid": [
            F.avg(rating).alias("reviewerid_overall_avg"),
            F.avg(ratio).alias("reviewerid_helpful_ratio_avg"),
        ],
    }


def enrich_reviews(
    reviews_df: DataFrame,
    as_of: dt.date | None = None,
    extra_aggregates: Mapping[str, Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Return every review with its identifier columns followed by :data:`ENRICHED_COLUMNS`.

    Reviews with a null item or reviewer key form one group. ``asin_total_votes_count`` counts
    the item's reviews with parseable votes; it is not a sum of votes.

    ``extra_aggregates`` adds named aggregates per ``asin`` or ``reviewerid``, reusing the same joins.
    """
    votes = F.col("helpful")
    statistics = group_statistics(
        finite(F.col("overall")), helpful_ratio(votes), F.count(total_votes(votes))
    )
    extra_cols = []
    for key, aggregates in (extra_aggregates or {}).items():
        statistics[key] += [expr.alias(name) for name, expr in aggregates.items()]
        extra_cols += aggregates
    lookups = build_group_lookups(reviews_df, statistics)
    # Normalise text after the joins to avoid shuffling both the raw and the cleaned copy.
    joined_df = join_lookups_to_wide_rows(
        ensure_parallelism(reviews_df, "review_id"), lookups, "review_id"
    )
    id_cols = [name for name in reviews_df.columns if name.lower() not in REVIEW_FIELDS]
    features = row_features(as_of or utc_today())
    return joined_df.withColumns(features).select(
        *id_cols, *ENRICHED_COLUMNS, *extra_cols
    )
