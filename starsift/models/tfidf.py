"""L2-normalised TF-IDF over a fitted vocabulary of unigrams and bigrams.

Spark extracts the words from each text. Vocabulary lookup and weighting run as one vectorised
step per Arrow batch, which needs no shuffle and so supports both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.errors import ModelError
from starsift.models.arrays import SparseFeatures, to_lists
from starsift.operators.terms import (
    TermOccurrences,
    VocabularySpec,
    build_vocabulary,
    find_terms,
    apply_text_udf,
    prepare_tokenizer_input,
    iter_text_chunks,
)


class Features(NamedTuple):
    """The non-zero features of a batch of texts in COO format, sorted by row and then term index."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True, eq=False)
class Tfidf:
    """A fitted vocabulary with its inverse document frequencies and tokenizer settings."""

    terms: Sequence[str]
    idf: np.ndarray
    stop_words: Sequence[str]
    ngram_max: int

    def __post_init__(self) -> None:
        if self.ngram_max not in (1, 2):
            raise ModelError(f"ngram_max must be 1 or 2, not {self.ngram_max}")
        if None in self.terms or len(set(self.terms)) != len(self.terms):
            raise ModelError("Vocabulary terms must be filled and unique")
        if self.idf.shape != (len(self.terms),) or not np.isfinite(self.idf).all():
            raise ModelError("Every vocabulary term needs one finite idf")

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text: Column,
        spec: VocabularySpec,
        stop_words: Sequence[str],
    ) -> "Tfidf":
        """Fit the vocabulary on all non-null texts. The driver collects only the selected terms."""
        vocabulary = build_vocabulary(df, text, spec, stop_words)
        return cls(
            vocabulary["term"].to_pylist(),
            vocabulary["idf"].to_numpy(),
            stop_words,
            spec.ngram_max,
        )

    def sparse_features(self, text: Column) -> SparseFeatures:
        """Return the sparse TF-IDF features of ``text`` for model training."""

        def to_coo(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            parts, row_offset = [], 0
            for chunk in iter_text_chunks(texts):
                features = self.features(chunk)
                parts.append(
                    (row_offset + features.row, features.term, features.weight)
                )
                row_offset += len(chunk)
            return tuple(map(np.concatenate, zip(*parts)))

        return SparseFeatures(prepare_tokenizer_input(text), to_coo, len(self.terms))

    def entries(self, text: Column) -> Column:
        """Return the text's in-vocabulary terms as an array of ``index, tf, weight`` structs."""

        def tfidf_entries(texts: pa.Array) -> pa.Array:
            features = self.features(texts)
            fields = {
                "index": features.term.astype(np.int32),
                "tf": features.count.astype(np.int32),
                "weight": features.weight,
            }
            lengths = np.bincount(features.row, minlength=len(texts))
            return to_lists(pa.record_batch(fields).to_struct_array(), lengths)

        return_type = "array<struct<index int, tf int, weight double>>"
        return apply_text_udf(tfidf_entries, return_type, text)

    def with_term(self, entries_df: DataFrame) -> DataFrame:
        """Add the ``term`` for each ``index``. The vocabulary is capped, so it is safe to broadcast."""
        indices = np.arange(len(self.terms), dtype=np.int32)
        vocabulary = pa.table(
            {"index": indices, "term": pa.array(self.terms, pa.string())}
        )
        return entries_df.join(
            F.broadcast(entries_df.sparkSession.createDataFrame(vocabulary)), "index"
        )

    def explode(
        self, df: DataFrame, text: Column, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per text and in-vocabulary term, with ``keep_cols`` and ``term, tf, weight``."""
        entries_df = df.select(*keep_cols, F.inline_outer(self.entries(text)))
        return self.with_term(entries_df).select(*keep_cols, "term", "tf", "weight")

    def in_term_order(self) -> "Tfidf":
        """Return a copy with the vocabulary sorted and reindexed in code point order."""
        sorted_indices = sorted(range(len(self.terms)), key=self.terms.__getitem__)
        return replace(self, terms=sorted(self.terms), idf=self.idf[sorted_indices])

    def features(self, texts: pa.Array) -> Features:
        """Compute features for a batch of :func:`prepare_tokenizer_input` values. Runs on executors."""
        return self.weigh(find_terms(texts, self.stop_words, self.ngram_max))

    def weigh(self, occurrences: TermOccurrences) -> Features:
        """Compute TF-IDF weights for terms extracted with this model's settings. Runs on executors."""
        vocab_indices = pc.index_in(
            occurrences.terms, pa.array(self.terms, occurrences.terms.type)
        )
        term_indices = vocab_indices.fill_null(-1).to_numpy()[occurrences.code]
        flat_indices = (occurrences.row * len(self.terms) + term_indices)[
            term_indices >= 0
        ]
        flat_indices, tf = np.unique(flat_indices, return_counts=True)
        row, term = np.divmod(flat_indices, max(len(self.terms), 1))
        weight = tf * self.idf[term]
        l2_norm = np.sqrt(np.bincount(row, weight * weight))
        return Features(
            row, term, tf, weight / np.where(l2_norm > 0, l2_norm, 1.0)[row]
        )

    def to_record(self) -> dict:
        """Serialise the model to a record for :mod:`starsift.models.store`."""
        return {
            "terms": pa.array(self.terms, pa.string()),
            "idf": pa.array(self.idf),
            "stop_words": pa.array(self.stop_words, pa.string()),
            "ngram_max": self.ngram_max,
        }

    @classmethod
    def from_record(cls, record: dict) -> "Tfidf":
        """Deserialise a model from the output of :meth:`to_record`."""
        return cls(
            terms=record["terms"].to_pylist(),
            idf=record["idf"].to_numpy(zero_copy_only=False),
            stop_words=record["stop_words"].to_pylist(),
            ngram_max=record["ngram_max"],
        )
