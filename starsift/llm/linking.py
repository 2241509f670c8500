"""Building blocks for a similarity self-join that never materializes the matching pairs.

Identical rows are deduplicated into one weighted node. Nodes are grouped into blocks of bounded
size, and a task compares one pair of blocks, a *tile*, at a time. A tile emits only each node's
link count and local connected component, so a large cluster of near-duplicates is spread over
many tasks and its output grows with the number of blocks, not the number of matching pairs.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.components import connected_components
from starsift.llm.frames import join_lookup, checkpoint_and_cleanup
from starsift.llm.words import limit_arrow_batch_bytes
from starsift.operators.joins import KEY_ROWS, Lookup

# Takes the values of two blocks and yields the indices of the matching pairs in batches.
CompareFn = Callable[[pa.Array, pa.Array], Iterable[tuple[np.ndarray, np.ndarray]]]

LINK_SUMMARY_SCHEMA = "node long, links long, root long"


def cluster_rows(
    df: DataFrame, find_links: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace ``value`` with ``n_links`` and ``component_id``. Each row needs a unique ``id``.

    Rows with equal values are linked; null values never are. ``find_links`` receives the distinct
    values as ``node, weight, value`` and returns the output of :func:`compare_tiles`.
    """
    hashes = F.xxhash64("value"), F.xxhash64(F.lit(1), "value")
    digest = F.when(F.col("value").isNotNull(), F.concat_ws(":", *hashes))
    non_null = df.select("id", "value", digest.alias("digest")).filter(
        F.col("value").isNotNull()
    )
    node_aggs = [F.min("id").alias("node"), F.count("*").alias("weight")]
    nodes = checkpoint_and_cleanup(
        non_null.groupBy("digest").agg(*node_aggs, F.first("value").alias("value"))
    )

    summary = checkpoint_and_cleanup(find_links(nodes.drop("digest")))
    roots = connected_components(summary.select("node", "root"))
    duplicate_links = nodes.select(
        "node", "digest", (F.col("weight") - 1).alias("links")
    )
    node_stats = (
        duplicate_links.unionByName(summary.drop("root"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("digest").alias("digest"),
            F.sum("links").alias("n_links"),
            F.coalesce(F.min("root"), F.col("node")).alias("component_id"),
        )
        .filter(F.col("n_links") > 0)
    )
    # Give rows with a null value unique join keys, so they do not all land in one partition.
    keyed = df.withColumn(
        "digest", F.coalesce(digest, F.col("id").cast("string"))
    ).drop("value")
    defaults = {"n_links": F.lit(0), "component_id": F.col("id")}
    joined = join_lookup(keyed, node_stats.drop("node"), ["digest"]).drop("digest")
    return joined.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def compare_tiles(
    nodes: DataFrame, cell_pairs: DataFrame, block_fraction: Column, compare: CompareFn
) -> DataFrame:
    """Compare all nodes in paired cells; return ``links`` and ``root`` per tile and linked ``node``.

    ``nodes`` is a materialized table of ``cell, node, weight, value``. ``cell_pairs`` lists each
    pair of cells once, with ``left_cell <= right_cell``. ``block_fraction`` is the fraction of a
    block that a node occupies; each cell is hash-partitioned into as many blocks as it needs.
    """
    limit_arrow_batch_bytes(nodes.sparkSession)
    num_blocks = F.greatest(F.lit(1), F.ceil(F.sum(block_fraction))).cast("long")
    cell_sizes = nodes.groupBy("cell").agg(
        num_blocks.alias("blocks"), F.count("*").alias(KEY_ROWS)
    )
    cell_lookup = Lookup.of(cell_sizes, "cell")
    cells = cell_lookup.table.drop(KEY_ROWS)
    blocks = (
        cell_lookup.attach_to(nodes, "node")
        .groupBy("cell", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
        .agg(F.collect_list(F.struct("node", "weight", "value")).alias("nodes"))
    )

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.toDF(*(f"{prefix}_{column}" for column in df.columns))

    is_same_cell = F.col("left_cell") == F.col("right_cell")
    first_right_block = F.when(is_same_cell, F.col("left_block")).otherwise(0)
    is_diagonal = is_same_cell & (F.col("left_block") == F.col("right_block"))
    tiles = (
        cell_pairs.join(prefix_columns(cells, "left"), "left_cell")
        .join(prefix_columns(cells, "right"), "right_cell")
        .withColumn(
            "left_block", F.explode(F.sequence(F.lit(0), F.col("left_blocks") - 1))
        )
        .join(prefix_columns(blocks, "left").hint("merge"), ["left_cell", "left_block"])
        .withColumn(
            "right_block",
            F.explode(F.sequence(first_right_block, F.col("right_blocks") - 1)),
        )
        .withColumn("left_nodes", F.when(~is_diagonal, F.col("left_nodes")))
        .join(
            prefix_columns(blocks, "right").hint("merge"), ["right_cell", "right_block"]
        )
    )

    def summarise_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                _summarise_tile_links(left.values, right.values, compare)
                for left, right in zip(*batch)
            ]
            yield pa.record_batch(list(np.hstack(summaries)), ["node", "links", "root"])

    return tiles.select("left_nodes", "right_nodes").mapInArrow(
        summarise_tiles, LINK_SUMMARY_SCHEMA
    )


def _summarise_tile_links(
    left: pa.StructArray | None, right: pa.StructArray, compare: CompareFn
) -> np.ndarray:
    """Return each linked node's id, link count and local root. Diagonal tiles have no ``left``."""
    blocks = [right] if left is None else [left, right]
    nodes = np.concatenate([block.field("node").to_numpy() for block in blocks])
    weights = np.concatenate([block.field("weight").to_numpy() for block in blocks])
    id_order = nodes.argsort()
    rank = id_order.argsort()
    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for src, dst in compare(blocks[0].field("value"), right.field("value")):
        dst = dst + len(nodes) - len(right)
        src, dst = src[src < dst], dst[src < dst]
        np.add.at(links, src, weights[dst])
        np.add.at(links, dst, weights[src])
        roots = _union_sets(roots, rank[src], rank[dst])
    return np.stack([nodes, links, nodes[id_order][roots[rank]]])[:, links > 0]


def _union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge linked indices with union-find, using each set's smallest member as its root."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
