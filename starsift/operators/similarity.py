"""Item-to-item similarity from co-occurring ratings, for recommendations without user history."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.joins import KEY_ROWS, Lookup, build_group_lookups
from starsift.operators.ranking import with_global_row_number
from starsift.runtime import checkpoint, collect_bounded, choose_partition_count

POSITIVE_RATINGS = (4, 5)
MIN_COOCCURRENCE = 2

_TIE_DECIMALS = 9
# Items are grouped by fan count, so reaching this limit would take a trillion positive ratings.
_MAX_ITEM_GROUPS = 2_000_000
# Map tasks only forward user histories, so each can feed this many pair-counting reduce tasks.
_REDUCERS_PER_MAPPER = 8
_CANDIDATES_SCHEMA = "item bigint, other bigint, shared_fans bigint, similarity double"


def similar_items(
    ratings: DataFrame,
    count: int = 10,
    block_items: int = 256,
    task_pairs: int = 2_000_000,
) -> DataFrame:
    """Return ``asin, place, similar_asin, shared_fans, similarity`` for each item's top neighbours.

    A fan is a user who rated the item four to five stars at least once. Neighbours share at least
    two fans and are ranked by the cosine similarity of their fan sets, rounded to nine decimals,
    with ties broken by ``similar_asin``. Rows with a null user or item are skipped.

    Each item receives its fans' histories as arrays of item indices. Pairs are counted on the
    reduce side, about ``task_pairs`` per task, and only the top candidates are shuffled again.
    """
    interactions = _get_positive_interactions(ratings)
    item_index = _build_item_index(interactions)
    group_stats = item_index.table.groupBy("fans", "by_keenest").agg(
        F.min("item").alias("first_item"), F.sum("pairs").alias("pairs")
    )
    item_groups = collect_bounded(
        group_stats, _MAX_ITEM_GROUPS, "The set of fan counts"
    ).sort_by("first_item")
    total_pairs = sum(item_groups["pairs"].to_pylist())
    num_reducers = choose_partition_count(
        ratings.sparkSession, total_pairs, block_items**2, task_pairs
    )
    histories = _partition_user_histories(
        item_index.attach_to(interactions, "reviewerid"),
        block_items,
        task_pairs,
        num_reducers,
    )
    candidates = histories.mapInArrow(
        partial(_generate_candidates, item_groups, count), _CANDIDATES_SCHEMA
    )

    asin_lookup = item_index.table.select("item", "asin")
    rounded_similarity = F.round("similarity", _TIE_DECIMALS)
    rank_window = Window.partitionBy("item").orderBy(
        rounded_similarity.desc(), "similar_asin"
    )
    return (
        candidates.join(asin_lookup.toDF("other", "similar_asin"), "other")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
        .join(asin_lookup, "item")
        .select("asin", "place", "similar_asin", "shared_fans", "similarity")
    )


def _get_positive_interactions(ratings: DataFrame) -> DataFrame:
    """Return distinct positive user-item pairs, with history size (``shelf``) and ``is_keenest``.

    ``is_keenest`` flags the most active user, who may like a third of the catalogue. Neighbours
    need two shared fans, so every pair can be found without that user. Their history is therefore
    not expanded into pairs; its contribution is added back from a flag on each item.
    """
    positive_ratings = ratings.filter(
        F.col("overall").between(*POSITIVE_RATINGS)
    ).select("reviewerid", "asin")
    interactions = checkpoint(positive_ratings.dropna().distinct())
    (user_lookup,) = build_group_lookups(
        interactions, {"reviewerid": [F.count("*").alias("shelf")]}
    )
    most_active = user_lookup.table.orderBy(F.desc("shelf"), "reviewerid").take(1)
    is_most_active = F.col("reviewerid").isin([row.reviewerid for row in most_active])
    return user_lookup.attach_to(interactions, "asin").withColumn(
        "is_keenest", is_most_active
    )


def _build_item_index(interactions: DataFrame) -> Lookup:
    """Map each item that can have neighbours to an index and its number of ``pairs`` to count.

    Items in the same group (equal ``fans`` and ``by_keenest``) get consecutive indices in key
    order, so the index alone identifies an item's group and breaks ties within it.
    """
    counts = interactions.groupBy("asin").agg(
        F.count("*").alias("fans"),
        F.count_if("is_keenest").alias("by_keenest"),
        F.sum(F.when(F.col("is_keenest"), 0).otherwise(F.col("shelf"))).alias("pairs"),
    )
    sort_cols = [F.col(name) for name in ("fans", "by_keenest", "asin")]
    ranked = with_global_row_number(
        counts.filter(F.col("fans") >= MIN_COOCCURRENCE), sort_cols
    )
    indexed = ranked.withColumns(
        {"item": F.col("place").cast("int"), KEY_ROWS: F.col("fans")}
    )
    return Lookup.of(indexed.drop("place"), "asin")


def _partition_user_histories(
    interactions: DataFrame, block_items: int, task_pairs: int, num_reducers: int
) -> DataFrame:
    """Return fan histories as ``item, others``, with all occurrences of a pair in one partition.

    Long histories are split into blocks. A skewed item with more than ``task_pairs`` pairs is
    salted by a hash of the other item.
    """
    join_keys = ["reviewerid", "block"]
    num_mappers = math.ceil(num_reducers / _REDUCERS_PER_MAPPER)
    num_mappers = max(
        num_mappers, interactions.sparkSession.sparkContext.defaultParallelism
    )
    num_blocks = F.ceil(F.col("shelf") / block_items)
    eligible = interactions.filter(
        F.col("item").isNotNull() & ~F.col("is_keenest") & (F.col("shelf") > 1)
    )
    histories = (
        eligible.withColumn("block", F.pmod(F.hash("item"), num_blocks))
        .repartition(num_mappers, *join_keys)
        .groupBy(*join_keys)
        .agg(F.collect_list("item").alias("others"))
    )
    num_salts = F.greatest(F.ceil(F.col("pairs") / task_pairs), F.lit(1)).alias(
        "pieces"
    )
    block_id = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block")
    singletons = F.transform("others", lambda other: F.array(other))
    history_chunks = F.when(F.col("pieces") > 1, singletons).otherwise(
        F.array("others")
    )
    return (
        eligible.select("reviewerid", "item", num_salts, block_id)
        .repartition(num_mappers, *join_keys)
        .join(histories.hint("merge"), join_keys)
        .select("item", "pieces", F.explode(history_chunks).alias("others"))
        .repartition(
            num_reducers,
            "item",
            F.pmod(F.xxhash64(F.col("others")[0]), F.col("pieces")),
        )
        .select("item", "others")
    )


def _generate_candidates(
    kinds: pa.Table, count: int, shelves: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's item pairs and yield those that could rank in an item's top ``count``."""
    first_item, fan_counts, liked_by_most_active = (
        kinds[name].to_numpy() for name in ("first_item", "fans", "by_keenest")
    )
    packed_pairs = [np.empty(0, np.int64)]
    for item_ids, others in (batch.columns for batch in shelves):
        repeated_ids = np.repeat(
            item_ids.to_numpy().astype(np.int64), others.value_lengths().to_numpy()
        )
        packed_pairs.append(repeated_ids << 32 | others.flatten().to_numpy())
    pairs, pair_counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
    item, other = pairs >> 32, pairs & (2**32 - 1)
    group, other_group = (
        np.searchsorted(first_item, ids, "right") - 1 for ids in (item, other)
    )
    pair_counts += liked_by_most_active[group] * liked_by_most_active[other_group]
    similarity = pair_counts / np.sqrt(
        fan_counts[group].astype(float) * fan_counts[other_group]
    )

    neighbours = np.flatnonzero((item != other) & (pair_counts >= MIN_COOCCURRENCE))
    ranked = neighbours[np.lexsort((-similarity[neighbours], item[neighbours]))]
    position = np.arange(len(ranked))
    start = np.searchsorted(item[ranked], item[ranked])
    # A neighbour past the top-k cutoff can still win the tie-break, unless enough neighbours with
    # the same group and similarity rank ahead of it.
    cutoff, lagged = (
        ranked.take(indices, mode="clip")
        for indices in (start + count - 1, position - count)
    )
    may_tie = similarity[cutoff] - similarity[ranked] <= 2 * 10.0**-_TIE_DECIMALS
    is_outranked = (other_group[lagged] == other_group[ranked]) & (
        pair_counts[lagged] == pair_counts[ranked]
    )
    candidate_indices = ranked[(position < start + count) | (may_tie & ~is_outranked)]
    columns = {
        "item": item,
        "other": other,
        "shared_fans": pair_counts,
        "similarity": similarity,
    }
    yield pa.record_batch(columns).take(candidate_indices)
