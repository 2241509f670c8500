"""Reviewer and item profiles, and the recommendation features derived from them."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import finite, to_flag, round_half_even
from starsift.functions.ratings import is_extreme_rating, sentiment
from starsift.functions.votes import helpful_ratio
from starsift.operators.enrich import enrich_reviews
from starsift.operators.joins import join_lookups_to_wide_rows, build_group_lookups

PROFILE_DECIMALS = 3


@dataclass(frozen=True)
class Entity:
    """A profiled entity type, defined by its key column and feature name prefix."""

    key: str
    prefix: str

    def features(
        self, mean: Column, count: Column, spread: Column, ratio: Column
    ) -> dict:
        """Return the four profile columns keyed by name, rounded for output."""
        return {
            f"{self.prefix}_avg_rating": round_half_even(mean, PROFILE_DECIMALS),
            f"{self.prefix}_review_count": count,
            f"{self.prefix}_rating_std": round_half_even(spread, PROFILE_DECIMALS),
            f"{self.prefix}_helpful_ratio": round_half_even(ratio, PROFILE_DECIMALS),
        }


USER = Entity(key="reviewerid", prefix="user")
ITEM = Entity(key="asin", prefix="item")


def build_profiles(reviews_df: DataFrame, entity: Entity) -> DataFrame:
    """Compute rating mean, count and sample stddev, and mean helpfulness, per non-null key.

    ``reviews_df`` may be raw or enriched, and batch or streaming.
    """
    features = _profile_aggregates(entity, F.col("overall"), F.col("helpful_ratio"))
    aggregates = [expr.alias(name) for name, expr in features.items()]
    keyed_df = _with_numeric_measures(reviews_df).filter(F.col(entity.key).isNotNull())
    return keyed_df.groupBy(entity.key).agg(*aggregates)


def item_summary(reviews_df: DataFrame) -> DataFrame:
    """Compute the unrounded mean rating and review count per item, including the null key."""
    return reviews_df.groupBy("asin").agg(
        F.avg(finite(F.col("overall"))).alias("asin_overall_avg"),
        F.count("*").alias("asin_total_votes_count"),
    )


def recommendation_features(
    enriched_df: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Add sentiment, lengths, flags and user and item profiles to materialised, enriched reviews.

    Profiles are computed from ``history``, which defaults to ``enriched_df``. A review with a
    null key gets nulls for the corresponding profile.
    """
    aggregates = {
        key: [expr.alias(name) for name, expr in features.items()]
        for key, features in _user_and_item_aggregates(
            F.col("overall"), F.col("helpful_ratio")
        ).items()
    }
    profile_lookups = build_group_lookups(
        _with_numeric_measures(enriched_df if history is None else history), aggregates
    )
    return join_lookups_to_wide_rows(
        enriched_df.withColumns(_row_level_features()), profile_lookups, "review_id"
    )


def enrich_for_recommendation(
    reviews_df: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """Compute :func:`recommendation_features` directly from raw reviews, with one join per key."""
    aggregates = _user_and_item_aggregates(
        finite(F.col("overall")), helpful_ratio(F.col("helpful"))
    )
    profile_cols = [name for features in aggregates.values() for name in features]
    features_df = enrich_reviews(reviews_df, as_of, aggregates).withColumns(
        _row_level_features()
    )
    return features_df.select(*features_df.drop(*profile_cols).columns, *profile_cols)


def compute_profile_moments(reviews_df: DataFrame, entity: Entity) -> DataFrame:
    """Compute unrounded moments per key, so profiles can be updated incrementally without a rescan.

    ``squares`` is the sum of squared deviations from ``mean``.
    """
    keyed_df = _with_numeric_measures(reviews_df).filter(F.col(entity.key).isNotNull())
    zero = F.lit(0.0)
    return keyed_df.groupBy(entity.key).agg(
        F.count("overall").alias("ratings"),
        F.coalesce(F.avg("overall"), zero).alias("mean"),
        F.coalesce(F.var_pop("overall") * F.count("overall"), zero).alias("squares"),
        F.count("helpful_ratio").alias("ratios"),
        F.coalesce(F.sum("helpful_ratio"), zero).alias("ratio_sum"),
    )


def merge_moments(new_df: DataFrame, stored_df: DataFrame, entity: Entity) -> DataFrame:
    """Merge the moments of each key in ``new_df`` with its stored moments.

    ``was_stored`` indicates whether the key exists in ``stored_df``. Uses the parallel variance
    algorithm of Chan, Golub and LeVeque, which avoids the catastrophic cancellation of a naive
    sum of squares.
    """
    moment_cols = [name for name in new_df.columns if name != entity.key]
    previous_df = stored_df.select(entity.key, F.struct(*moment_cols).alias("stored"))
    previous = {
        name: F.coalesce(F.col("stored")[name], F.lit(0)) for name in moment_cols
    }
    rating_count = previous["ratings"] + F.col("ratings")
    mean_delta = F.col("mean") - previous["mean"]
    new_weight = F.coalesce(F.try_divide("ratings", rating_count), F.lit(0.0))
    between_group_squares = previous["ratings"] * new_weight * mean_delta * mean_delta
    return new_df.join(previous_df, entity.key, "left").select(
        entity.key,
        rating_count.alias("ratings"),
        (previous["mean"] + mean_delta * new_weight).alias("mean"),
        (previous["squares"] + F.col("squares") + between_group_squares).alias(
            "squares"
        ),
        (previous["ratios"] + F.col("ratios")).alias("ratios"),
        (previous["ratio_sum"] + F.col("ratio_sum")).alias("ratio_sum"),
        F.col("stored").isNotNull().alias("was_stored"),
    )


def features_from_moments(entity: Entity) -> dict[str, Column]:
    """Derive the profile columns from the output of :func:`compute_profile_moments`."""
    rating_count = F.col("ratings")
    return entity.features(
        mean=F.when(rating_count > 0, F.col("mean")),
        count=rating_count,
        spread=F.when(
            rating_count > 1, F.sqrt(F.try_divide("squares", rating_count - 1))
        ),
        ratio=F.try_divide("ratio_sum", "ratios"),
    )


def _with_numeric_measures(reviews_df: DataFrame) -> DataFrame:
    if "helpful_ratio" not in reviews_df.columns:
        reviews_df = reviews_df.withColumn(
            "helpful_ratio", helpful_ratio(F.col("helpful"))
        )
    return reviews_df.withColumn("overall", finite(F.col("overall")))


def _profile_aggregates(
    entity: Entity, rating: Column, ratio: Column
) -> dict[str, Column]:
    return entity.features(
        F.avg(rating), F.count(rating), F.stddev_samp(rating), F.avg(ratio)
    )


def _user_and_item_aggregates(
    rating: Column, ratio: Column
) -> dict[str, dict[str, Column]]:
    return {
        entity.key: {
            name: F.when(F.col(entity.key).isNotNull(), expr)
            for name, expr in _profile_aggregates(entity, rating, ratio).items()
        }
        for entity in (USER, ITEM)
    }


def _row_level_features() -> dict[str, Column]:
    return {
        "sentiment": sentiment(F.col("overall")),
        "review_length": F.coalesce("reviewtext_len", F.lit(0)),
        "summary_length": F.coalesce("summary_len", F.lit(0)),
        "has_summary": to_flag(F.col("summary").isNotNull()),
        "is_extreme_rating": is_extreme_rating(F.col("overall")),
    }
