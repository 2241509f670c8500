"""Training a new rating head on the hidden states of a frozen encoder.

The head has few parameters, so one pass over the data can accumulate the exact Hessian along
with the gradient. Each epoch is then a Newton step, so training takes a few passes instead of
the hundred or so that a first-order solver would need.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.functions.ratings import RATINGS
from starsift.models.arrays import lists_to_matrix, log_softmax
from starsift.models.sums import sum_over_tasks
from starsift.operators.sampling import TEST

# Keeps the Newton step finite when the Hessian is singular.
_DAMPING = 1e-8
_STEP_SIZES = (1.0, 0.5, 0.25, 0.1, 0.01, 0.001)


class Epoch(NamedTuple):
    """Metrics for one epoch: row counts, mean training loss and held-out accuracy."""

    epoch: int
    train_rows: int
    test_rows: int
    loss: float
    accuracy: float | None


class Head(NamedTuple):
    """A linear layer in the layout of the encoder's ``head`` and ``head_bias`` tensors."""

    weights: np.ndarray
    bias: np.ndarray


class _LossTotals(NamedTuple):
    train_rows: np.ndarray
    test_rows: np.ndarray
    correct: np.ndarray
    loss: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray


def iter_head_epochs(
    embeddings: DataFrame, hidden_size: int
) -> Iterator[tuple[Epoch, Head]]:
    """Train indefinitely on ``embedding, rating, split``, yielding each epoch's metrics and head.

    Epoch 0 is the zero-initialised head. Backtracking line search ensures the loss never rises.
    """
    df = embeddings.select(
        "embedding", "rating", (F.col("split") == TEST).alias("is_test")
    )
    params = np.zeros((len(RATINGS), hidden_size + 1))
    totals = _evaluate(df, params)
    if not totals.train_rows:
        raise InputError("There is no labelled review to train on")
    for epoch in count():
        train_rows = int(totals.train_rows)
        test_rows = int(totals.test_rows)
        accuracy = float(totals.correct) / test_rows if test_rows else None
        metrics = Epoch(
            epoch, train_rows, test_rows, float(totals.loss) / train_rows, accuracy
        )
        yield metrics, Head(params[:, :-1], params[:, -1:].T)

        damped_hessian = totals.curvature + _DAMPING * train_rows * np.eye(params.size)
        step = np.linalg.solve(damped_hessian, totals.gradient.ravel()).reshape(
            params.shape
        )
        for step_size in _STEP_SIZES:
            if (trial := _evaluate(df, params - step_size * step)).loss <= totals.loss:
                params, totals = params - step_size * step, trial
                break


def fit_head(
    embeddings: DataFrame,
    hidden_size: int,
    max_epochs: int = 25,
    tolerance: float = 1e-3,
) -> tuple[Head, list[Epoch]]:
    """Train until the mean loss improves by less than ``tolerance``, up to ``max_epochs``."""
    history = []
    for metrics, head in iter_head_epochs(embeddings, hidden_size):
        has_converged = bool(history) and history[-1].loss - metrics.loss < tolerance
        history.append(metrics)
        if has_converged or metrics.epoch == max_epochs:
            return head, history


def _evaluate(df: DataFrame, params: np.ndarray) -> _LossTotals:
    num_classes, num_inputs = params.shape

    def compute_batch_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_LossTotals]:
        for batch in batches:
            state = lists_to_matrix(
                batch["embedding"], num_inputs - 1, "The embedding column"
            )
            x = np.column_stack([state, np.ones(len(state))])
            target = batch["rating"].to_numpy() - RATINGS[0]
            is_test = batch["is_test"].to_numpy(zero_copy_only=False)
            logits = np.einsum("ij,kj->ik", x, params)
            correct = (logits.argmax(axis=1) == target)[is_test].sum()

            x = x[~is_test]
            one_hot = np.eye(num_classes)[target[~is_test]]
            log_p = log_softmax(logits[~is_test])
            p = np.exp(log_p)
            weighted = (p[:, :, None] * x[:, None, :]).reshape(len(x), params.size)
            block_diag_mask = np.kron(
                np.eye(num_classes), np.ones((num_inputs, num_inputs))
            )
            hessian = (
                block_diag_mask * np.tile(weighted.T @ x, num_classes)
                - weighted.T @ weighted
            )
            loss = -(one_hot * log_p).sum()
            gradient = (p - one_hot).T @ x
            yield _LossTotals(len(x), is_test.sum(), correct, loss, gradient, hessian)

    shapes = [(), (), (), (), params.shape, (params.size, params.size)]
    return _LossTotals(*sum_over_tasks(df, compute_batch_totals, shapes))
