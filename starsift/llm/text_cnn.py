"""A convolutional text classifier (Kim, 2014) on hashed word embeddings, in NumPy.

A word's embedding is the sum of three embedding table rows, so a single hash collision cannot
make two words identical. One row is keyed by the full word and two by its byte prefixes, which
its inflections share. The network applies convolutional filters of several widths, global max
pooling, and a linear layer that outputs log-odds.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.words import WHITESPACE, Words, sanitize_utf8, mix64

BUCKETS = 2**19
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4

_MAX_WIDTH = max(WIDTHS)
_INITIAL_OUTPUT_WEIGHT = 0.1
_MAX_USES_PER_TEXT = 5
_HALF_SUPPORT_TEXTS = 10
_STEM_BYTES = (4, 7)
_SEPARATORS = WHITESPACE + string.punctuation.encode()
# Embedding row 0 stays zero. It pads both ends of each text so that no filter spans two texts.
_PADDING, _PADS = 0, 2 * _MAX_WIDTH - 1
# Masks out the word offsets beyond each filter's width.
_KERNEL_MASK = (
    np.arange(_MAX_WIDTH)[:, None, None] < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
)


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return three embedding ids per position of the padded texts, and each text's start offset."""
    words = Words.of(pc.utf8_lower(sanitize_utf8(texts)), _SEPARATORS)
    full = words.hashes()
    stems = [words.hashes(size) + np.uint64(size) for size in _STEM_BYTES]
    hashes = mix64(np.stack([full, *stems]))
    ids = np.full((len(hashes), len(full) + _PADS * len(texts)), _PADDING, np.int32)
    positions = np.arange(len(full)) + _PADS * words.owners() + _MAX_WIDTH - 1
    ids[:, positions] = (hashes & np.uint64(BUCKETS - 1)).clip(_PADDING + 1)
    return ids, words.bounds[:-1] + _PADS * np.arange(len(texts))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Small datasets run extra epochs to reach ``min_steps``."""

    epochs: int = 3
    min_steps: int = 200
    batch_texts: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class TextCnn:
    """The network's weights. ``filters`` is indexed by word offset, filter and dimension."""

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, config: TrainingConfig
    ) -> "TextCnn":
        """Train on encoded texts, using Adam for the layers and SGD for the embedding table."""
        rng = np.random.default_rng(config.seed)
        model = cls.untrained(rng)
        if not texts:
            return model
        model.table[:, 0] = _positive_class_association(texts, labels)
        # Scale down the initial values and updates of rare embeddings to prevent overfitting.
        support = _support_weights(texts)
        model.table[:, 1:] *= support
        # With zero output weights, training would first fit the class prior by killing all filters.
        model.output[:] = _INITIAL_OUTPUT_WEIGHT
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        model.output_bias[:] = math.log(prior_odds)
        params = [model.filters, model.filter_bias, model.output, model.output_bias]
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
        n_batches = math.ceil(len(texts) / config.batch_texts)
        n_epochs = max(config.epochs, math.ceil(config.min_steps / n_batches))
        epochs = (
            np.array_split(rng.permutation(len(texts)), n_batches)
            for _ in range(n_epochs)
        )
        for step, batch in enumerate((batch for epoch in epochs for batch in epoch), 1):
            sizes = np.array([texts[i].shape[1] for i in batch])
            ids = np.hstack([texts[i] for i in batch])
            starts = np.cumsum(sizes) - sizes
            active_ids, embedding_grads, param_grads = model.gradients(
                ids, starts, labels[batch]
            )
            updates = config.embedding_rate * support[active_ids] * embedding_grads
            np.subtract.at(model.table, active_ids, updates)
            model.table[_PADDING] = 0
            step_size = (
                config.learning_rate * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            )
            for param, grad, (first_moment, second_moment) in zip(
                params, param_grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "TextCnn":
        """Initialize small random weights, giving each filter unit weight on dimension 0."""
        n_filters = _KERNEL_MASK.shape[1]
        table = 0.15 * rng.standard_normal((BUCKETS, DIMENSIONS), np.float32)
        table[_PADDING] = 0
        filters = 0.2 * rng.standard_normal(
            (_MAX_WIDTH, n_filters, DIMENSIONS), np.float32
        )
        filters[0, :, 0] = 1
        zeros = [np.zeros(size, np.float32) for size in (n_filters, n_filters, 1)]
        return cls(table, filters * _KERNEL_MASK, *zeros)

    def log_odds(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Run the forward pass and return the log-odds for each encoded text."""
        activations = self._convolve(self._embed(ids))
        pooled = np.maximum.reduceat(activations, starts, axis=1).T
        return (pooled + self.filter_bias).clip(0) @ self.output + self.output_bias

    def gradients(
        self, ids: np.ndarray, starts: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Backpropagate the mean log loss.

        Returns the active embedding ids, their gradients and the layer gradients.
        """
        embedded = self._embed(ids)
        activations = self._convolve(embedded)
        per_text = np.split(activations, starts[1:], axis=1)
        max_idx = np.stack([part.argmax(axis=1) for part in per_text]) + starts[:, None]
        pooled = (
            activations[np.arange(len(activations)), max_idx] + self.filter_bias
        ).clip(0)
        error = (sigmoid(pooled @ self.output + self.output_bias) - labels) / len(
            labels
        )

        pool_grad = np.outer(error, self.output) * (pooled > 0)
        window_idx = max_idx + np.arange(_MAX_WIDTH)[:, None, None]
        filter_grad = (
            np.einsum("tf,otfd->ofd", pool_grad, embedded[window_idx]) * _KERNEL_MASK
        )
        word_grad = np.einsum("tf,ofd->otfd", pool_grad, self.filters).astype(
            self.table.dtype
        )
        param_grads = [
            filter_grad,
            pool_grad.sum(axis=0),
            error @ pooled,
            error.sum(keepdims=True),
        ]
        active_ids = ids[:, window_idx]
        return (
            active_ids,
            np.broadcast_to(word_grad, (*active_ids.shape, DIMENSIONS)),
            param_grads,
        )

    def _embed(self, ids: np.ndarray) -> np.ndarray:
        embedded = self.table.take(ids[0], axis=0)
        for stem_ids in ids[1:]:
            embedded += self.table.take(stem_ids, axis=0)
        return embedded

    def _convolve(self, embedded: np.ndarray) -> np.ndarray:
        """Compute each filter's activation at each position. Filters are ordered by width."""
        n_positions = len(embedded) - _MAX_WIDTH + 1
        activations = np.zeros((self.filters.shape[1], n_positions), embedded.dtype)
        for offset, weights in enumerate(self.filters):
            first = _KERNEL_MASK[offset].argmax()
            activations[first:] += (
                weights[first:] @ embedded[offset : offset + n_positions].T
            )
        return activations


def _support_weights(texts: Sequence[np.ndarray]) -> np.ndarray:
    """Return a column of per-bucket weights that grow from 0 towards 1 with document frequency."""
    doc_freq = np.zeros((BUCKETS, 1), np.float32)
    for ids in texts:
        doc_freq[ids.ravel()] += 1
    return doc_freq / (doc_freq + _HALF_SUPPORT_TEXTS)


def _positive_class_association(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Score each hash bucket's association with the positive class, from 0 to 1/3.

    Max pooling only passes gradients to the top-scoring word, so a randomly initialized model
    rarely finds one predictive word among thousands. This likelihood-ratio statistic provides
    a warm start.
    """
    observed = np.zeros((2, BUCKETS))
    for ids, label in zip(texts, labels):
        distinct_words = ids[:, np.unique(ids[0], return_index=True)[1]]
        buckets, counts = np.unique(distinct_words, return_counts=True)
        observed[int(label), buckets] += np.minimum(counts, _MAX_USES_PER_TEXT)
    observed[:, _PADDING] = 0
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    log_likelihood_ratio = (
        observed * np.log(observed.clip(1) / expected.clip(1e-9))
    ).sum(axis=0)
    # Across n buckets, chance alone produces log-likelihood ratios of nearly log n.
    noise_floor = math.log(np.count_nonzero(observed.sum(axis=0) > 1) + 2)
    confidence = np.tanh((log_likelihood_ratio / noise_floor - 0.7).clip(0))
    purity = ((observed[1] - expected[1]) / expected[0].clip(1e-9)).clip(0)
    return confidence * purity**2 / 3
