"""Mix sources to target weights with systematic sampling, using only Spark SQL."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.frames import (
    WORD_PATTERN,
    join_lookup,
    hash_fraction,
    deduplicate_by_id,
    checkpoint_and_cleanup,
    text_or_empty,
    unique_column_name,
)
from starsift.operators.joins import Lookup
from starsift.operators.ranking import with_global_row_number
from starsift.runtime import collect_aggregates

# Adds a non-negative ``weight`` to a table with one row per ``source``.
WeightFn = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so sampling boundaries do not depend on the order of addition.
_COPIES_TYPE = "decimal(18, 12)"


def named_weights(weights: Mapping[str | None, float], others: float = 0) -> WeightFn:
    """Weight sources by name (None for the null source), defaulting to ``others``."""
    _validate_weights([*weights.values(), others])
    by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    names = F.lit(list(by_name)).cast("array<string>")
    weight_map = F.map_from_arrays(
        names, F.lit(list(by_name.values())).cast("array<double>")
    )
    weight = F.when(F.col("source").isNull(), weights.get(None)).otherwise(
        weight_map[F.col("source")]
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(others))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    _validate_weights(weights)
    weight = F.lit([float(w) for w in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_row_number(sources, [F.asc_nulls_last("source")])
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFn,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute the ``copies`` of each document in a mix of ``share`` times the corpus size.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``
    and ``copies``. The word budget is allocated by weight, with each source capped at
    ``max_epochs`` times its size; the excess is redistributed to the other sources.

    Each source is sampled systematically: a running total of expected copies is shifted by one
    random offset, and a document is sampled once per integer that its interval crosses. Its count
    is therefore its expected value rounded up or down. Documents are ordered by size, which keeps
    the sampled word count within one document's size of the target. Ties are broken by a seeded
    hash, and the result does not depend on partitioning.

    Null is treated as a regular source. A text that is null or has no words has size 0 and is
    never sampled; long texts are counted in full. Rows with a null id are dropped and the rest are
    deduplicated by id. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    doc_sizes = checkpoint_and_cleanup(
        unique_docs.select("doc_id", "source", word_count.alias("size"))
    )
    sources = checkpoint_and_cleanup(
        weight_fn(
            checkpoint_and_cleanup(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
    )
    targets = sources.select(
        "source", "source_size", _target_size(sources, share, max_epochs)
    )

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0
    )
    with_targets = Lookup.of(targets, "source").attach_to(doc_sizes, "doc_id")
    order_by = [F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    with_totals = _with_running_total(
        with_targets.withColumn("expected", rate.cast(_COPIES_TYPE)), order_by
    )
    end = F.col("total") + hash_fraction(F.lit(seed), "source").cast(_COPIES_TYPE)
    copies = (
        (F.floor(end) - F.floor(end - F.col("expected"))).cast("long").alias("copies")
    )
    return with_totals.select(
        "doc_id", "source", "size", "source_size", "target", copies
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFn,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return each document, with all its columns, as many times as :func:`plan_mix` specifies."""
    docs = deduplicate_by_id(docs)
    copy_col = unique_column_name(docs, "copy")
    plan = plan_mix(docs, weight_fn, share, max_epochs, seed).filter(
        F.col("copies") > 0
    )
    sampled = docs.join(
        plan.select("doc_id", F.col("copies").alias(copy_col)), "doc_id"
    )
    return sampled.withColumn(copy_col, F.explode(F.sequence(F.lit(1), copy_col))).drop(
        copy_col
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("Weights must be given, finite and not negative")


def _target_size(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute targets by raising the words per unit of weight until no new source hits its cap."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    scale, num_capped = 0.0, None
    while True:
        is_capped = cap <= scale * weight
        stats = collect_aggregates(
            sources,
            words=F.sum("source_size"),
            full=F.count_if(is_capped),
            given=F.sum(F.when(is_capped, cap).otherwise(0)),
            open_weight=F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        )
        if stats["full"] == num_capped or not stats["open_weight"]:
            return F.least(cap.cast("double"), scale * weight).alias("target")
        num_capped = stats["full"]
        scale = max(
            scale,
            (share * stats["words"] - stats["given"]) / float(stats["open_weight"]),
        )


def _with_running_total(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``total``, the running sum of ``expected`` per source, including the current row.

    A large source is summed per range partition, then offset by the sum of preceding partitions.
    Only a partition's first source can need an offset, so there is at most one per partition.
    """
    # Range bounds are sampled, so checkpoint the partition ids before reading them twice.
    repartitioned = df.repartitionByRange(F.col("source"), *order_by)
    checkpointed = checkpoint_and_cleanup(
        repartitioned.withColumn("slice", F.spark_partition_id())
    )
    source_window = Window.partitionBy("source").orderBy("slice")
    preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        checkpointed.groupBy("source", "slice")
        .agg(F.sum("expected").alias("own"))
        .select("source", "slice", F.sum("own").over(preceding_window).alias("carried"))
        .filter(F.col("carried").isNotNull())
    )
    local_total = F.sum("expected").over(
        Window.partitionBy("source", "slice").orderBy(*order_by)
    )
    total = F.col("total") + F.coalesce("carried", F.lit(0)).cast("decimal(28, 12)")
    joined = join_lookup(
        checkpointed.withColumn("total", local_total),
        F.broadcast(offsets),
        ["source", "slice"],
    )
    return joined.withColumn("total", total).drop("slice", "carried")
