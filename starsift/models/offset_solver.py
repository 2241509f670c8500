"""Distributed solver for reviewer and item offsets (bias terms).

The offsets minimise the squared error plus an L2 penalty weighted by ``shrinkage``, which gives
a sparse linear system with one unknown per reviewer and item. It is solved by preconditioned
conjugate gradients, with every vector a DataFrame column; only dot products are collected. The
matrix is diagonally dominant by a margin of ``shrinkage``, so each offset's error is bounded by
the largest absolute residual divided by ``shrinkage``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starsift.errors import ConvergenceError
from starsift.operators import joins
from starsift.operators.joins import KEY_ROWS, SALT, SALTS
from starsift.runtime import (
    cached,
    checkpoint,
    choose_partition_count,
    collect_aggregates,
)

REVIEWER, ITEM = "reviewer", "item"

_SCHEMA = "entity string, entity_key string, review_count bigint, offset double"
_MIN_TASK_EDGES = 50_000
_MAX_TASK_EDGES = 5_000_000


@dataclass(frozen=True)
class OffsetSolver:
    """Conjugate gradient solver. ``tolerance`` bounds the error of every offset, in stars."""

    shrinkage: float = 5.0
    tolerance: float = 1e-4
    max_iterations: int = 200

    def solve(self, ratings: DataFrame) -> tuple[float, DataFrame]:
        """Return the mean rating and a DataFrame of offsets relative to it.

        The columns are ``entity, entity_key, review_count, offset``.
        """
        aggs = [F.count("*").alias("reviews"), F.sum("overall").alias("stars")]
        pairs = checkpoint(ratings.groupBy("reviewerid", "asin").agg(*aggs))
        stats = collect_aggregates(
            pairs, pairs=F.count("*"), mean=F.sum("stars") / F.sum("reviews")
        )
        mean = stats["mean"] or 0.0
        if not stats["pairs"]:
            return mean, pairs.sparkSession.createDataFrame([], _SCHEMA)
        edges = _to_bidirectional_edges(pairs)
        nodes = checkpoint(
            edges.groupBy("node").agg(
                F.count("*").alias(KEY_ROWS),
                F.sum("reviews").alias("reviews"),
                F.sum(F.col("stars") - mean * F.col("reviews")).alias("residual"),
            )
        )
        # Salt and partition the edges once to avoid reshuffling them on every iteration.
        hot_keys = joins.find_hot_keys(nodes, "node")
        edge_count = 2 * stats["pairs"]
        tasks = choose_partition_count(
            pairs.sparkSession, edge_count, _MIN_TASK_EDGES, _MAX_TASK_EDGES
        )
        salted = joins.with_salt(edges.drop("stars"), hot_keys, "node", "neighbour")
        with cached(salted.repartition(tasks, "node", SALT)) as graph:
            # The planner only uses a cache's partitioning once the cache is materialised.
            graph.count()
            solution = self._iterate(
                graph, joins.with_salt_count(nodes, hot_keys, "node")
            )
        entity = F.substring_index("node", ":", 1)
        key = F.substr("node", F.length(entity) + 2)
        output_cols = {
            "entity": entity,
            "entity_key": key,
            "review_count": F.col("reviews"),
        }
        return mean, solution.withColumns(output_cols).select(*output_cols, "offset")

    def _iterate(self, graph: DataFrame, nodes: DataFrame) -> DataFrame:
        """Iterate to convergence. Each checkpoint job also yields the next step's dot products."""
        diagonal = F.col("reviews") + self.shrinkage
        residual = F.col("residual")
        direction = F.col("direction")
        matvec = F.col("image")
        dot_products = {
            "energy": F.sum(residual * residual / diagonal),
            "curvature": F.sum(direction * matvec),
            "overlap": F.sum(residual * matvec / diagonal),
            "image_energy": F.sum(matvec * matvec / diagonal),
            "largest": F.max(F.abs(residual)),
        }
        state = nodes.select("node", SALTS, "reviews", "residual").withColumns(
            {"offset": F.lit(0.0), "direction": residual / diagonal}
        )
        aggs = [expr.alias(name) for name, expr in dot_products.items()]
        for _ in range(self.max_iterations):
            observation = Observation()
            state = checkpoint(
                _with_matvec_product(graph, state, diagonal).observe(observation, *aggs)
            )
            dots = observation.get
            if dots["largest"] <= self.tolerance * self.shrinkage:
                return state
            step = dots["energy"] / dots["curvature"]
            beta = (
                1
                + step
                * (step * dots["image_energy"] - 2 * dots["overlap"])
                / dots["energy"]
            )
            state = state.withColumns(
                {
                    "offset": F.col("offset") + step * direction,
                    "residual": residual - step * matvec,
                }
            ).withColumn("direction", residual / diagonal + beta * direction)
        raise ConvergenceError(
            f"The offsets did not settle in {self.max_iterations} iterations"
        )


def _to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand each reviewer-item pair into two directed edges between ``entity:key`` nodes."""
    reviewer = F.concat(F.lit(f"{REVIEWER}:"), "reviewerid")
    item = F.concat(F.lit(f"{ITEM}:"), "asin")
    edge_structs = [
        F.struct(node.alias("node"), neighbour.alias("neighbour"))
        for node, neighbour in ((reviewer, item), (item, reviewer))
    ]
    return pairs.select(F.inline(F.array(*edge_structs)), "reviews", "stars")


def _with_matvec_product(
    graph: DataFrame, state: DataFrame, diagonal: Column
) -> DataFrame:
    """Set the ``image`` column to the product of the system matrix and ``direction``."""
    replicated = state.select("node", "direction", joins.explode_salts().alias(SALT))
    edges = graph.join(replicated.hint("shuffle_hash"), ["node", SALT])
    off_diag_df = edges.selectExpr("neighbour AS node", "reviews * direction AS image")
    diag_df = state.withColumn("image", diagonal * F.col("direction"))
    aggs = [F.sum(name).alias(name) for name in diag_df.columns if name != "node"]
    return (
        diag_df.unionByName(off_diag_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(*aggs)
    )
