"""Distributed row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.runtime import checkpoint


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group. ``order_by`` must be a total order.

    A window partitioned only by group would sort a large group in a single task. Instead, rows
    are range partitioned, numbered within each partition, and offset by the group's row count
    in preceding partitions. Only the first group in a partition can have an offset, so at most
    one offset per shuffle partition is broadcast.
    """
    # Range bounds are sampled, so checkpoint to keep the partitioning the same for both reads.
    partitioned_df = checkpoint(
        df.repartitionByRange(F.col(group_col), *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "slice")
        .count()
        .select(
            F.col(group_col).alias("offset_group"),
            F.col("slice").alias("offset_slice"),
            F.sum("count").over(preceding_window).alias("offset"),
        )
        .filter(F.col("offset").isNotNull())
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(group_col, "slice").orderBy(*order_by)
    )
    join_condition = F.col(group_col).eqNullSafe(F.col("offset_group")) & (
        F.col("slice") == F.col("offset_slice")
    )
    group_row_number = F.col("place") + F.coalesce("offset", F.lit(0))
    return (
        partitioned_df.withColumn("place", local_row_number)
        .join(F.broadcast(offsets_df), join_condition, "left")
        .select(*df.columns, group_row_number.alias("place"))
    )


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Apply :func:`with_group_row_number` with all rows in a single group."""
    return with_group_row_number(
        df.withColumn("all_rows", F.lit(0)), "all_rows", order_by
    ).drop("all_rows")
