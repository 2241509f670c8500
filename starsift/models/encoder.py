"""The text encoder: subword embeddings, one attention layer and a five-class rating head."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import ModelError
from starsift.functions.ratings import RATINGS
from starsift.models.arrays import lists_to_matrix, matrix_to_lists, lengths_to_offsets
from starsift.models.subwords import MAX_LENGTH, MAX_SUBWORDS, Subwords
from starsift.runtime import collect_bounded
from starsift.sources.tables import load_table

MAX_WEIGHT_ROWS = 100_000

# Small enough that the token vectors of one forward pass fit in the CPU cache.
_TEXTS_PER_STEP = 64


class Weights(NamedTuple):
    """The encoder's weight matrices. Projections have shape ``(out_features, in_features)``."""

    embedding: np.ndarray
    position: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass results. The first four fields have one row per token, the rest one per text."""

    text: np.ndarray
    position: np.ndarray
    inputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    state: np.ndarray


def forward(weights: Weights, tokens: np.ndarray, lengths: np.ndarray) -> Activations:
    """Run a forward pass over packed, unpadded texts, attending from each text's first token.

    Per-text products use ``einsum`` because, unlike with BLAS, the result does not depend on a
    text's position in the batch.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    text_idx = np.repeat(np.arange(len(lengths)), lengths)
    position = np.arange(len(tokens)) - starts[text_idx]
    inputs = weights.embedding.take(tokens, axis=0) + weights.position.take(
        position, axis=0
    )
    # Every text starts with the same token, so all of them share one query.
    first_input = inputs[0]
    projected_query = (
        weights.key.T @ (weights.query @ first_input) / np.sqrt(len(first_input))
    )
    scores = np.einsum("ij,j->i", inputs, projected_query)
    attention = np.exp(scores - np.maximum.reduceat(scores, starts)[text_idx])
    attention /= np.add.reduceat(attention, starts)[text_idx]
    pooled = np.add.reduceat(inputs * attention[:, None], starts)
    state = np.tanh(first_input + np.einsum("ij,kj->ik", pooled, weights.value))
    return Activations(text_idx, position, inputs, attention, pooled, state)


def compute_hidden_states(
    weights: Weights, tokens: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the hidden state of each text in a batch of any size."""
    offsets = lengths_to_offsets(lengths)
    states = np.empty((len(lengths), weights.embedding.shape[1]))
    for start in range(0, len(lengths), _TEXTS_PER_STEP):
        end = min(start + _TEXTS_PER_STEP, len(lengths))
        activations = forward(
            weights, tokens[offsets[start] : offsets[end]], lengths[start:end]
        )
        states[start:end] = activations.state
    return states


def head_logits(weights: Weights, state: np.ndarray) -> np.ndarray:
    """Compute the logits for one to five stars from each hidden state."""
    return np.einsum("ij,kj->ik", state, weights.head) + weights.head_bias


@dataclass(frozen=True, eq=False)
class Encoder:
    """A model checkpoint: the tokenizer's vocabulary and all weights."""

    subwords: Subwords
    weights: Weights

    def __post_init__(self) -> None:
        hidden_size = self.width
        num_classes = len(RATINGS)
        projection_shape = (hidden_size, hidden_size)
        expected_shapes = Weights(
            embedding=(len(self.subwords.tokens), hidden_size),
            position=(MAX_LENGTH, hidden_size),
            query=projection_shape,
            key=projection_shape,
            value=projection_shape,
            head=(num_classes, hidden_size),
            head_bias=(1, num_classes),
        )
        for name, matrix, shape in zip(Weights._fields, self.weights, expected_shapes):
            if matrix.shape != shape:
                raise ModelError(
                    f"Tensor {name!r} has the shape {matrix.shape}, not {shape}"
                )

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Encoder":
        """Load the checkpoint from the ``subword_vocab`` and ``encoder_weights`` tables."""
        vocabulary = load_table(spark, data_dir, "subword_vocab")
        return cls.from_tables(
            vocabulary, load_table(spark, data_dir, "encoder_weights")
        )

    @classmethod
    def from_tables(cls, vocabulary: DataFrame, tensors: DataFrame) -> "Encoder":
        """Load ``token_id, token, embedding`` and the matrix rows ``tensor, row_no, weights``."""
        vocab_rows = collect_bounded(vocabulary, MAX_SUBWORDS, "The subword vocabulary")
        tensor_rows = collect_bounded(tensors, MAX_WEIGHT_ROWS, "The encoder").sort_by(
            "row_no"
        )
        record = dict(
            zip(vocab_rows.column_names, vocab_rows.sort_by("token_id").columns)
        )
        for name in Weights._fields[1:]:
            tensor = tensor_rows.filter(pc.field("tensor") == name)
            if not tensor.num_rows or tensor["row_no"].to_pylist() != list(
                range(tensor.num_rows)
            ):
                raise ModelError(f"Tensor {name!r} is missing or has gaps in its rows")
            record[name] = tensor["weights"]
        return cls.from_record(record)

    @property
    def width(self) -> int:
        """The size of the hidden state."""
        return self.weights.embedding.shape[1]

    def embed(self, text: Column) -> Column:
        """Return the first token's hidden state as an array, or null for a null text."""

        def embeddings(texts: pa.Array) -> pa.Array:
            return matrix_to_lists(self._states(texts))

        return F.when(text.isNotNull(), F.arrow_udf(embeddings, "array<double>")(text))

    def logits(self, text: Column) -> Column:
        """Return the logits for one to five stars, or null for a null text."""

        def rating_logits(texts: pa.Array) -> pa.Array:
            return matrix_to_lists(head_logits(self.weights, self._states(texts)))

        return F.when(
            text.isNotNull(), F.arrow_udf(rating_logits, "array<double>")(text)
        )

    def to_record(self) -> dict:
        """Serialise to a record for :mod:`starsift.models.store`."""
        matrices = {
            name: matrix_to_lists(m) for name, m in self.weights._asdict().items()
        }
        vocab = self.subwords
        return {
            "token": pa.array(vocab.tokens),
            "token_id": pa.array(vocab.token_ids),
        } | matrices

    @classmethod
    def from_record(cls, record: dict) -> "Encoder":
        """Deserialise a record produced by :meth:`to_record`."""

        def load_matrix(name: str) -> np.ndarray:
            width = pc.max(pc.list_value_length(record[name])).as_py() or 0
            return lists_to_matrix(record[name], width, f"Tensor {name!r}")

        subwords = Subwords(record["token"].to_pylist(), record["token_id"].to_numpy())
        return cls(subwords, Weights(*map(load_matrix, Weights._fields)))

    def _states(self, texts: pa.Array) -> np.ndarray:
        return compute_hidden_states(
            self.weights, *self.subwords.encode(texts, MAX_LENGTH)
        )


def argmax_rating(logits: Column) -> Column:
    """Return the rating with the highest logit, choosing the lowest rating on ties."""
    return F.array_position(logits, F.array_max(logits)).cast("int")


def max_probability(logits: Column) -> Column:
    """Return the softmax probability of :func:`argmax_rating`."""
    shifted_exps = F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))
    return 1 / F.aggregate(shifted_exps, F.lit(0.0), lambda acc, x: acc + x)
