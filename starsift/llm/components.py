"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.frames import join_lookup, checkpoint_and_cleanup


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    Root nodes are omitted from the result. The edge count never grows, and the number of
    iterations is roughly logarithmic in the longest path. Neighbours are only aggregated with
    ``min``, so no task collects all the edges of a high-degree node.
    """
    endpoints = [
        F.greatest(*links.columns).alias("high"),
        F.least(*links.columns).alias("low"),
    ]
    edges = checkpoint_and_cleanup(
        links.select(*endpoints).filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_and_cleanup(
            _small_star(checkpoint_and_cleanup(_large_star(edges)))
        )
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy(F.col("high").alias("node"))
        .agg(F.min("low"))
        .toDF(join_key, "parent")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    with_parents = join_lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return with_parents.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    with_parents = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    return with_parents.select(
        child.alias("high"), F.col("parent").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )
