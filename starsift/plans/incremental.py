"""Incremental jobs that merge new reviews into existing tables without a full rebuild."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.filesystem import join
from starsift.functions.votes import total_votes
from starsift.operators import profiles
from starsift.operators.enrich import (
    ENRICHED_COLUMNS,
    GROUP_COLUMNS,
    enrich_reviews,
    group_statistics,
    row_features,
)
from starsift.operators.joins import Lookup, join_lookups, hash_join
from starsift.operators.profiles import USER, Entity
from starsift.runtime import checkpoint, map_concurrently, estimate_size_bytes
from starsift.schemas import REVIEWS
from starsift.sources.keyed_table import INSERTED, KEPT, UPDATED, KeyedTable

log = logging.getLogger(__name__)

REFRESHED = "refreshed"


def is_dated_on_or_after(day: dt.date) -> Column:
    """Return whether a review is dated on or after ``day`` (UTC); false for a null timestamp."""
    midnight = dt.datetime.combine(day, dt.time(), dt.UTC)
    return F.coalesce(
        F.col("unixreviewtime") >= int(midnight.timestamp()), F.lit(False)
    )


class EnrichedTable:
    """Incrementally updated table of enriched reviews. Writes are labelled with the as-of date."""

    def __init__(self, spark: SparkSession, path: str, as_of: dt.date) -> None:
        self.table = KeyedTable(spark, path, ["review_id"])
        self.as_of = as_of

    def rebuild(self, reviews: DataFrame) -> None:
        """Enrich ``reviews`` and overwrite the table with the result."""
        enriched = enrich_reviews(reviews.select(*REVIEWS.names), self.as_of)
        self.table.replace(
            enriched.withColumn("change", F.lit(KEPT)), self.as_of.isoformat()
        )

    def merge(self, increment: DataFrame) -> None:
        """Insert new reviews and refresh existing rows that share an item or reviewer with them.

        Existing texts are not cleaned again and unaffected rows are not rewritten. The merge is
        a single atomic write, so it is safe to retry after an interruption.
        Raises ``InputError`` if the table has a different as-of date; rebuild it instead.
        """
        if not self.table.exists():
            self.rebuild(increment)
            return
        if other_dates := set(self.table.labels()) - {self.as_of.isoformat()}:
            raise InputError(
                f"{self.table.path} counts ages to {min(other_dates)}, not to {self.as_of}"
            )
        existing = self.table.read()
        unmatched = increment.join(
            existing.select("review_id"), "review_id", "left_anti"
        )
        new_reviews = checkpoint(unmatched.select(*REVIEWS.names))
        if new_reviews.isEmpty():
            log.info("%s already holds every review of the increment", self.table.path)
            return
        inserted = new_reviews.withColumns(
            row_features(self.as_of) | {"change": F.lit(INSERTED)}
        )
        all_reviews = inserted.unionByName(
            existing.withColumn("change", F.lit(REFRESHED)), allowMissingColumns=True
        )
        changed = _recompute_affected_rows(all_reviews, new_reviews).select(
            "review_id", *ENRICHED_COLUMNS, "change"
        )
        self.table.upsert(changed, self.as_of.isoformat())

    def read(self) -> DataFrame:
        """Return all enriched reviews, with the change type from the last merge in ``change``."""
        return self.table.read_last_change()


class ProfileTable:
    """Reviewer or item profiles, stored with unrounded aggregates for incremental updates."""

    def __init__(self, spark: SparkSession, path: str, entity: Entity = USER) -> None:
        self.table = KeyedTable(spark, path, [entity.key])
        self.entity = entity

    def rebuild(self, reviews: DataFrame) -> None:
        """Overwrite the table with profiles computed from ``reviews``."""
        moments = profiles.compute_profile_moments(reviews, self.entity)
        self.table.replace(
            self._with_features(moments, F.lit(KEPT)), self._note_ids(reviews)
        )

    def apply(self, increment: DataFrame) -> None:
        """Upsert the profiles affected by an increment, without rereading earlier reviews.

        Processed review ids are tracked, so increments may overlap or be replayed.
        """
        if not self.table.exists():
            self.rebuild(increment)
            return
        processed_ids = self.table.spark.read.parquet(
            *map(self._ids_path, self.table.labels())
        )
        incoming = increment.select("review_id", self.entity.key, "overall", "helpful")
        new_reviews = checkpoint(incoming.join(processed_ids, "review_id", "left_anti"))
        if new_reviews.isEmpty():
            log.info(
                "%s already includes every review of the increment", self.table.path
            )
            return
        label = self._note_ids(new_reviews)
        new_moments = profiles.compute_profile_moments(new_reviews, self.entity)
        moments = profiles.merge_moments(new_moments, self.table.read(), self.entity)
        change_type = F.when(F.col("was_stored"), UPDATED).otherwise(INSERTED)
        self.table.upsert(
            self._with_features(moments, change_type).drop("was_stored"), label
        )

    def read(self) -> DataFrame:
        """Return all profiles, with the change type from the last increment in ``change``."""
        features = profiles.features_from_moments(self.entity)
        return self.table.read_last_change().select(
            self.entity.key, *features, "change"
        )

    def _note_ids(self, reviews: DataFrame) -> str:
        """Write the review ids under a label and return that label.

        The ids only count as processed once a table write commits with the same label.
        """
        label = _fingerprint(reviews)
        reviews.select("review_id").write.mode("overwrite").parquet(
            self._ids_path(label)
        )
        return label

    def _ids_path(self, label: str) -> str:
        return join(self.table.path, "_review_ids", label)

    def _with_features(self, moments: DataFrame, change_type: Column) -> DataFrame:
        return moments.withColumns(
            profiles.features_from_moments(self.entity) | {"change": change_type}
        )


def _recompute_affected_rows(
    all_reviews: DataFrame, new_reviews: DataFrame
) -> DataFrame:
    """Return the rows that share an item or reviewer with ``new_reviews``, with updated statistics.

    Statistics are computed from key and numeric columns only. If they can be broadcast, no text is
    shuffled, however many rows are affected. Otherwise the text is fetched with a single join.
    """
    # Existing rows no longer have their raw votes, but they do have their item's running count.
    existing_vote_count = F.coalesce(F.max("asin_total_votes_count"), F.lit(0))
    vote_count = existing_vote_count + F.count(total_votes(F.col("helpful")))
    aggs_by_key = group_statistics(F.col("overall"), F.col("helpful_ratio"), vote_count)

    def build_stats_lookup(key: str) -> Lookup:
        flag_col = f"{key}_affected"
        affected_keys = Lookup.of(
            new_reviews.select(key, F.lit(True).alias(flag_col)).distinct(), key
        )
        matched = affected_keys.attach_to(all_reviews, "review_id").filter(flag_col)
        return Lookup.of(matched.groupBy(key, flag_col).agg(*aggs_by_key[key]), key)

    lookups = map_concurrently(
        all_reviews.sparkSession, build_stats_lookup, aggs_by_key
    )
    is_affected = F.col("asin_affected") | F.col("reviewerid_affected")
    previous_cols = {name: f"earlier_{name}" for name in GROUP_COLUMNS}
    stale = all_reviews.withColumnsRenamed(previous_cols)
    if all(lookup.fits_broadcast for lookup in lookups):
        affected = join_lookups(stale, lookups, "review_id").filter(is_affected)
    else:
        join_keys = ["review_id", *aggs_by_key]
        keys_with_stats = join_lookups(
            all_reviews.select(*join_keys), lookups, "review_id"
        )
        updates = checkpoint(
            keys_with_stats.filter(is_affected).select(*join_keys, *GROUP_COLUMNS)
        )
        affected = hash_join(
            stale, updates, join_keys, estimate_size_bytes(updates), "inner"
        )
    # New reviews cannot turn a statistic null, so a null here means the key was not affected.
    return affected.withColumns(
        {name: F.coalesce(name, previous) for name, previous in previous_cols.items()}
    )


def _fingerprint(reviews: DataFrame) -> str:
    """Return a fingerprint of the review ids that is independent of row order and partitioning."""
    row_count, digest = reviews.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("review_id")))
    ).first()
    return f"{row_count}-{digest or 0}"
