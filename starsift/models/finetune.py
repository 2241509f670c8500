"""Data-parallel fine-tuning of all encoder weights.

Rows are hash-partitioned by id into a fixed number of shards. In each round, every shard starts
from the shared weights and runs mini-batch AdamW over a subset of its rows; Spark then averages
the results, weighted by row count. This is iterative parameter mixing (McDonald, Hall and Mann,
2010). The result depends on the config, not on the cluster or the input partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.functions.ratings import RATINGS
from starsift.models.arrays import log_softmax, lengths_to_offsets
from starsift.models.encoder import (
    Encoder,
    Weights,
    forward,
    head_logits,
    compute_hidden_states,
)
from starsift.models.head import Epoch
from starsift.models.sums import pack, sum_over_tasks, unpack
from starsift.operators.sampling import SEED, TEST, TRAIN, draw
from starsift.runtime import checkpoint

_MOMENTUM_DECAY = 0.9
_VARIANCE_DECAY = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True)
class Schedule:
    """Hyperparameters for a fine-tuning run.

    Each shard runs as one Spark task, so increase ``shards`` for large tables. Shard weights are
    averaged ``rounds`` times per epoch.
    """

    epochs: int = 3
    shards: int = 8
    rounds: int = 3
    batch_size: int = 16
    learning_rate: float = 2e-3
    weight_decay: float = 0.01
    dropout: float = 0.3
    seed: int = SEED


def fine_tune(
    encoder: Encoder, reviews: DataFrame, config: Schedule
) -> tuple[Encoder, list[Epoch]]:
    """Fine-tune on the train split, evaluating on the test split after each epoch.

    ``reviews`` must have the columns ``review_id, reviewtext, rating, split``.
    """
    tokens = encoder.subwords.indices(F.col("reviewtext")).alias("tokens")
    shard_id = F.pmod(
        draw("shard", config.seed, ["review_id"]), F.lit(config.shards)
    ).cast("int")
    encoded = reviews.select("review_id", "rating", "split", tokens)
    encoded = checkpoint(encoded.repartitionById(config.shards, shard_id))
    train, test = (encoded.filter(F.col("split") == split) for split in (TRAIN, TEST))
    if not (train_rows := train.count()):
        raise InputError("There is no labelled review to train on")

    weights, history = encoder.weights, []
    for epoch in range(1, config.epochs + 1):
        sort_key = draw(f"epoch {epoch}", config.seed, ["review_id"])
        total_loss = 0.0
        for round_idx in range(config.rounds):
            round_df = train.filter(F.pmod(sort_key, F.lit(config.rounds)) == round_idx)
            shuffled = round_df.sortWithinPartitions(sort_key)
            weights, loss = _train_round(shuffled, weights, config, (epoch, round_idx))
            total_loss += loss
        test_rows, accuracy = _evaluate_accuracy(test, weights)
        history.append(
            Epoch(epoch, train_rows, test_rows, total_loss / train_rows, accuracy)
        )
    return replace(encoder, weights=weights), history


def loss_and_gradient(
    weights: Weights,
    tokens: np.ndarray,
    lengths: np.ndarray,
    target: np.ndarray,
    dropout_mask: np.ndarray,
) -> tuple[float, Weights]:
    """Return a batch's mean cross-entropy and its gradient. ``dropout_mask`` must be pre-scaled."""
    activations = forward(weights, tokens, lengths)
    masked_state = activations.state * dropout_mask
    log_p = log_softmax(head_logits(weights, masked_state))
    one_hot = np.eye(len(RATINGS))[target]

    d_logits = (np.exp(log_p) - one_hot) / len(target)
    d_pre_tanh = (d_logits @ weights.head) * dropout_mask * (1 - activations.state**2)
    d_pooled = (d_pre_tanh @ weights.value)[activations.text]
    centred_inputs = activations.inputs - activations.pooled[activations.text]
    d_scores = activations.attention * np.einsum("ij,ij->i", centred_inputs, d_pooled)

    first_input = activations.inputs[0]
    scale = np.sqrt(activations.inputs.shape[1])
    query = weights.query @ first_input
    d_projected_query = np.einsum("i,ij->j", d_scores, activations.inputs) / scale
    d_query = weights.key @ d_projected_query
    d_inputs = activations.attention[:, None] * d_pooled + np.outer(
        d_scores, query @ weights.key / scale
    )
    d_inputs[lengths_to_offsets(lengths)[:-1]] += d_pre_tanh
    d_inputs[0] += d_query @ weights.query

    gradient = Weights(
        embedding=_scatter_add_rows(tokens, d_inputs, weights.embedding.shape),
        position=_scatter_add_rows(
            activations.position, d_inputs, weights.position.shape
        ),
        query=np.outer(d_query, first_input),
        key=np.outer(query, d_projected_query),
        value=d_pre_tanh.T @ activations.pooled,
        head=d_logits.T @ masked_state,
        head_bias=d_logits.sum(axis=0, keepdims=True),
    )
    return -(one_hot * log_p).sum() / len(target), gradient


def _train_round(
    shards: DataFrame,
    initial_weights: Weights,
    config: Schedule,
    epoch_and_round: tuple[int, int],
) -> tuple[Weights, float]:
    """Train each shard for one pass and return the averaged weights and the total loss."""
    shapes = [matrix.shape for matrix in initial_weights]

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rng = np.random.default_rng(
            [config.seed, *epoch_and_round, TaskContext.get().partitionId()]
        )
        params = pack(initial_weights)
        weights = Weights(*unpack(params, shapes))
        momentum = np.zeros_like(params)
        variance = np.zeros_like(params)
        num_rows, total_loss = 0, 0.0
        for step, batch in enumerate(_mini_batches(batches, config.batch_size), 1):
            keep_mask = (
                rng.random((batch.num_rows, initial_weights.head.shape[1]))
                >= config.dropout
            )
            loss, tensor_grads = loss_and_gradient(
                weights, *_batch_to_arrays(batch), keep_mask / (1 - config.dropout)
            )
            gradient = pack(tensor_grads)
            momentum += (1 - _MOMENTUM_DECAY) * (gradient - momentum)
            variance += (1 - _VARIANCE_DECAY) * (gradient * gradient - variance)
            denominator = np.sqrt(variance / (1 - _VARIANCE_DECAY**step)) + _EPSILON
            params *= 1 - config.learning_rate * config.weight_decay
            params -= (
                config.learning_rate
                / (1 - _MOMENTUM_DECAY**step)
                * momentum
                / denominator
            )
            num_rows = num_rows + batch.num_rows
            total_loss = total_loss + loss * batch.num_rows
        yield num_rows, total_loss, num_rows * params

    num_rows, loss, *totals = sum_over_tasks(shards, train_shard, [(), (), *shapes])
    return (
        Weights(*(total / num_rows for total in totals))
        if num_rows
        else initial_weights
    ), float(loss)


def _evaluate_accuracy(df: DataFrame, weights: Weights) -> tuple[int, float | None]:
    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for tokens, lengths, target in map(_batch_to_arrays, batches):
            predictions = head_logits(
                weights, compute_hidden_states(weights, tokens, lengths)
            ).argmax(axis=1)
            yield len(target), (predictions == target).sum()

    total, correct = sum_over_tasks(df, count_correct, [(), ()])
    return int(total), float(correct / total) if total else None


def _mini_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to ``size`` rows regardless of Spark's batch boundaries; the last may be smaller."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        full_batch_rows = len(rows) - len(rows) % size
        yield from (
            rows.slice(start, size) for start in range(0, full_batch_rows, size)
        )
        remainder = [rows[full_batch_rows:]]
    yield from filter(len, remainder)


def _batch_to_arrays(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(batch["tokens"]).to_numpy()
    return (
        batch["tokens"].flatten().to_numpy(),
        lengths,
        batch["rating"].to_numpy() - RATINGS[0],
    )


def _scatter_add_rows(
    index: np.ndarray, rows: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a matrix whose row i is the sum of the ``rows`` with index i."""
    flat_idx = index[:, None] * shape[1] + np.arange(shape[1])
    return np.bincount(flat_idx.ravel(), rows.ravel(), shape[0] * shape[1]).reshape(
        shape
    )
