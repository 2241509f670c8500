"""Logistic regression without feature standardisation.

MLlib always divides each feature by its standard deviation, and emulates an unscaled penalty by
weighting it with the inverse variance. A term that occurs only in long reviews has almost no
variance, which makes the problem so ill-conditioned that a fit can converge slowly and stop
several percent above the minimum. Here Spark aggregates the same gradient, but steps are
preconditioned by the combined curvature of the loss and penalty. A few dozen passes suffice, and
each pass updates all the one-vs-rest models at once.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.functions.numbers import finite
from starsift.models.arrays import SparseFeatures
from starsift.models.lbfgs import Preconditioner, minimise
from starsift.models.linear import ONE_VS_REST, SOFTMAX, Classifier
from starsift.models.log_loss import LogLoss, to_blocks
from starsift.runtime import (
    cached,
    checkpoint,
    collect_bounded,
    configured,
    choose_partition_count,
    collect_aggregates,
)

log = logging.getLogger(__name__)

MAX_CLASSES = 1_000

# Every pass is a Spark job, so its tasks should be neither trivially small nor too large.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 5_000, 2_000_000
# Skew tolerated without a shuffle: this factor times the mean task size, plus a few blocks' rows.
_UNEVENNESS, _SLACK_ROWS = 1.25, 30_000
# Each stored row is a block of thousands of examples. With the default Arrow batch size,
# a Python worker would hold most of its partition in memory at once.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


@dataclass(frozen=True)
class Objective:
    """The training objective: total log loss plus a regularisation penalty divided by ``c``.

    ``l2`` fits a softmax model penalised by half the sum of squared weights; ``l1`` fits
    one-vs-rest models penalised by the sum of absolute weights. Intercepts are not penalised.
    ``balanced`` gives every class the same total weight. The fit converges when the relative
    improvement falls below ``tolerance``. It fails after ``max_iter`` iterations, unless
    ``must_converge`` is false, in which case it returns the current solution.
    """

    penalty: Literal["l1", "l2"] = "l2"
    balanced: bool = False
    c: float = 1.0
    max_iter: int = 1_000
    tolerance: float = 1e-5
    must_converge: bool = True

    @property
    def stopping(self) -> tuple[int, float, bool]:
        """The stopping criteria to pass to :func:`starsift.models.lbfgs.minimise`."""
        return self.max_iter, self.tolerance, self.must_converge


@dataclass(frozen=True)
class TrainingSet:
    """Persisted feature blocks, with per-class row counts in ascending label order."""

    blocks: DataFrame
    class_sizes: Mapping[int, int]
    width: int

    def fit(self, objective: Objective) -> Classifier:
        """Fit a classifier by minimising ``objective`` over all rows."""
        classes = list(self.class_sizes)
        if not classes:
            raise InputError("Training needs at least one row")
        if len(classes) == 1:
            kind, coef = SOFTMAX, self._layer(np.zeros(1))
        elif objective.penalty == "l1":
            kind, coef = ONE_VS_REST, self._fit_l1(objective)
        else:
            kind = SOFTMAX
            coef = self._fit_l2(objective, strength=1 / objective.c)
        return Classifier(kind, classes, intercepts=coef[0], weights=coef[1:])

    def fit_binary(self, objective: Objective) -> Classifier:
        """Fit an L2-regularised binary classifier, with the score of class 0 fixed at zero."""
        sizes = self.class_sizes
        if list(sizes) == [0, 1]:
            # Softmax splits each weight between the two classes, which halves the L2 penalty.
            coef = self._fit_l2(objective, strength=2 / objective.c)
        else:
            log.warning(
                "Only the classes %s occur, so the model predicts a constant",
                list(sizes),
            )
            # There is no finite optimum, so give a missing class a pseudocount of 0.5.
            coef = self._layer(np.log([sizes.get(0, 0.5), sizes.get(1, 0.5)]))
        coef = coef - coef[:, :1]
        return Classifier(SOFTMAX, [0, 1], intercepts=coef[0], weights=coef[1:])

    def _fit_l2(self, objective: Objective, strength: float) -> np.ndarray:
        loss, priors = self._loss(objective, softmax=True)

        def evaluate(coef: np.ndarray) -> tuple[float, np.ndarray]:
            value, gradient = loss.value_and_gradient(self.blocks, coef)
            gradient[1:] += strength * coef[1:]
            return value + strength / 2 * (coef[1:] ** 2).sum(), gradient

        def build_preconditioner(coef: np.ndarray) -> Preconditioner:
            """Approximate the inverse Hessian, assuming the centred features are uncorrelated."""
            sums, squares = loss.curvature_moments(self.blocks, coef)
            means = sums[1:] / sums[0]
            curvature = np.maximum(squares[1:] - sums[1:] * means, 0) + strength

            def precondition(gradient: np.ndarray) -> np.ndarray:
                weights = (gradient[1:] - means * gradient[0]) / curvature
                step = np.vstack(
                    [gradient[0] / sums[0] - (means * weights).sum(axis=0), weights]
                )
                # Shifting all classes equally changes no probability and only adds to the penalty.
                return step - step.mean(axis=1, keepdims=True)

            return precondition

        initial_coef = self._layer(np.log(priors))
        return minimise(
            evaluate, initial_coef, build_preconditioner, *objective.stopping
        )

    def _fit_l1(self, objective: Objective) -> np.ndarray:
        loss, priors = self._loss(objective, softmax=False)

        def build_preconditioner(coef: np.ndarray) -> Preconditioner:
            curvature = loss.curvature_moments(self.blocks, coef)[1] + 1 / objective.c
            return lambda gradient: gradient / curvature

        return minimise(
            lambda coef: loss.value_and_gradient(self.blocks, coef),
            self._layer(np.log(priors / (1 - priors))),
            build_preconditioner,
            *objective.stopping,
            l1=np.vstack([0.0, np.full((self.width, 1), 1 / objective.c)]),
        )

    def _loss(self, objective: Objective, softmax: bool) -> tuple[LogLoss, np.ndarray]:
        """Return the loss function and the weighted class priors."""
        classes, sizes = map(np.array, zip(*self.class_sizes.items()))
        weights = sizes.mean() / sizes if objective.balanced else np.ones(len(sizes))
        return LogLoss(classes, weights, softmax), sizes * weights / sizes.sum()

    def _layer(self, intercepts: np.ndarray) -> np.ndarray:
        return np.vstack([intercepts, np.zeros((self.width, len(intercepts)))])


@contextmanager
def training_set(
    rows: DataFrame, features: SparseFeatures, label: Column
) -> Iterator[TrainingSet]:
    """Compute the features of the labelled rows once, for reuse by any fit within the context.

    They are checkpointed as well as cached, so losing an executor does not rerun text processing.
    """
    blocks = checkpoint(to_blocks(rows.filter(label.isNotNull()), features, label))
    sizes_df = blocks.select(F.inline("sizes")).groupBy("class").agg(F.sum("size"))
    sizes_table = collect_bounded(sizes_df, MAX_CLASSES, "The set of labels").sort_by(
        "class"
    )
    class_sizes = dict(zip(*sizes_table.to_pydict().values()))
    with (
        cached(
            _rebalance_blocks(blocks, sum(class_sizes.values())).drop("sizes")
        ) as cached_blocks,
        configured(rows.sparkSession, _SMALL_BATCH_CONF),
    ):
        yield TrainingSet(cached_blocks, class_sizes, features.width)


def _rebalance_blocks(blocks: DataFrame, num_rows: int) -> DataFrame:
    """Partition blocks evenly into full task waves, since every pass waits for its slowest task."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    tasks = choose_partition_count(
        blocks.sparkSession, num_rows, _MIN_TASK_ROWS, _MAX_TASK_ROWS
    )
    if tasks > cores:
        tasks = cores * math.ceil(tasks / cores)
    skew_threshold = _UNEVENNESS * num_rows / tasks + _SLACK_ROWS
    if num_rows > skew_threshold:
        sizes_df = blocks.select(
            F.spark_partition_id().alias("part"), F.inline("sizes")
        )
        partition_sizes = sizes_df.groupBy("part").agg(F.sum("size").alias("rows"))
        max_partition_rows = collect_aggregates(partition_sizes, rows=F.max("rows"))[
            "rows"
        ]
        if (
            max_partition_rows * math.ceil(blocks.rdd.getNumPartitions() / tasks)
            > skew_threshold
        ):
            return blocks.repartition(tasks)
    return blocks.coalesce(tasks)


def fit_embedding_head(rows: DataFrame, dim: int, label: str = "label") -> Classifier:
    """Fit a linear head on ``embedding``, skipping unlabelled rows and invalid embeddings."""

    def to_coo(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            *np.divmod(np.arange(len(vectors) * dim), dim),
            vectors.flatten().to_numpy(),
        )

    all_finite = F.forall("embedding", lambda value: finite(value).isNotNull())
    valid_df = rows.filter((F.size("embedding") == dim) & all_finite)
    features = SparseFeatures(F.col("embedding"), to_coo, dim)
    with training_set(valid_df, features, F.col(label)) as dataset:
        return dataset.fit(Objective())
