"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are scored using character n-grams.
Viterbi decoding then finds the best label sequence, with a penalty for each language switch so
that a loanword stays in the span of its surrounding sentence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.frames import hash_fraction, unique_column_name, with_struct_fields
from starsift.llm.words import (
    CHUNK_BYTES,
    Words,
    iter_chunks,
    limit_arrow_batch_bytes,
    map_text_chunks,
    positions_in_runs,
    is_run_start,
    window_fingerprints,
)
from starsift.models.arrays import log_softmax, to_lists
from starsift.runtime import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKETS = 2**16
ORDERS = (1, 2, 3, 4)

# Unicode blocks: the first code point of each range, and the script of the letters in it.
SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Other Indic"),
    (0x0E00, "Thai"),
    (0x0E80, "Other"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Other"),
    (0x3040, "Kana"),
    (0x3100, "Han"),
    (0xA000, "Other"),
    (0xAC00, "Hangul"),
    (0xD800, "Other"),
    (0x20000, "Han"),
)

_SCRIPTS, _SCRIPT_OF_RANGE = np.unique(
    [name for _, name in SCRIPT_RANGES], return_inverse=True
)
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
# A language uses a script if at least this fraction of its words start with a letter in it.
_MIN_SCRIPT_FRACTION = 0.01
# Per-word penalties in nats: the cap on n-gram evidence, and the cost of a script mismatch.
_MAX_EVIDENCE, _RULED_OUT = 5.0, 1000.0
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double,"
    " spans: array<struct<start: long, length: long, lang: string>>>"
)


@dataclass(frozen=True)
class _Spellings:
    """A chunk's vocabulary as lowercase code points, with a space on both sides of each word."""

    of_word: np.ndarray
    points: np.ndarray
    spaces: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Spellings":
        encoded = words.spelled().dictionary_encode()
        joined = b" ".join([b"", *encoded.dictionary.to_pylist(), b""]).decode(
            errors="replace"
        )
        code_points = np.frombuffer(joined.lower().encode("utf-32-le"), "<u4")
        is_letter = np.char.isalpha(code_points.view("<U1"))
        code_points = code_points[is_letter | (code_points == ord(" "))]
        space_idx = np.flatnonzero(code_points == ord(" "))
        range_idx = (
            _RANGE_STARTS.searchsorted(code_points[space_idx[:-1] + 1], "right") - 1
        )
        letter_counts = np.diff(space_idx) - 1
        return cls(
            encoded.indices.to_numpy(),
            code_points,
            space_idx,
            letter_counts,
            _SCRIPT_OF_RANGE[range_idx],
        )

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the vocabulary index and hash bucket of every character n-gram."""
        vocab_idx = np.repeat(np.arange(len(self.letters)), self.letters + 1)
        remaining_chars = np.where(self.letters > 0, self.spaces[1:] + 1, 0)[
            vocab_idx
        ] - np.arange(len(vocab_idx))
        for order in ORDERS:
            in_bounds = remaining_chars >= order
            fingerprints = window_fingerprints(self.points.astype(np.uint64), order)
            yield vocab_idx[in_bounds], fingerprints[:-1][in_bounds] & (BUCKETS - 1)


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier holding each language's n-gram bucket log-probabilities and scripts."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    writes: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, rows_per_language: int = 20_000
    ) -> "LanguageModel":
        """Fit on ``text`` and ``lang``, using up to about ``rows_per_language`` rows per language.

        Whole texts are sampled by hash. Rows with a null or ``und`` language or with no letters
        are ignored; if no rows remain, the model predicts ``und`` for every text.
        """
        labelled = examples.select("text", "lang").filter(F.col("lang") != UNDETERMINED)
        lang_counts = collect_bounded(
            labelled.groupBy("lang").count(), MAX_LANGUAGES, "The language set"
        )
        row_counts = dict(sorted(zip(*lang_counts.to_pydict().values())))
        counts = np.zeros((len(row_counts), BUCKETS + len(_SCRIPTS)))
        if row_counts:
            lang_id = (
                F.array_position(F.lit(list(row_counts)), F.col("lang")) - 1
            ).cast("int")
            fractions = F.lit(
                [rows_per_language / num_rows for num_rows in row_counts.values()]
            )
            sample_df = labelled.filter(
                hash_fraction("text") < F.get(fractions, lang_id)
            )
            limit_arrow_batch_bytes(examples.sparkSession)
            count_ngrams = partial(_count_ngrams, shape=counts.shape)
            indexed_df = sample_df.select("text", lang_id.alias("number"))
            partial_counts = indexed_df.mapInArrow(count_ngrams, "cell long, n long")
            # Collects at most one row per cell of the count matrix, regardless of input size.
            flat_idx, totals = partial_counts.groupBy("cell").sum("n").toArrow().columns
            counts.flat[flat_idx.to_numpy()] = totals.to_numpy()
        has_data = counts.any(axis=1)
        ngram_counts = counts[has_data, :BUCKETS]
        script_counts = counts[has_data, BUCKETS:]
        # Use one smoothing floor, or unseen n-grams would favour the language with the least text.
        probabilities = (
            ngram_counts / ngram_counts.sum(axis=1, keepdims=True) + 0.01 / BUCKETS
        )
        uses_script = script_counts >= _MIN_SCRIPT_FRACTION * script_counts.sum(
            axis=1, keepdims=True
        )
        languages = tuple(
            name for name, is_trained in zip(row_counts, has_data) if is_trained
        )
        return cls(languages, np.log(probabilities).astype(np.float32), uses_script)

    def identify(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``spans`` for a chunk of texts. Runs on executors."""
        words = Words.of(texts)
        vocab = _Spellings.of(words)
        doc_idx = words.owners()
        letter_counts = vocab.letters[vocab.of_word]
        scores = self._scores(vocab).take(vocab.of_word, axis=1)
        labels = viterbi(scores, words.counts, switch_penalty)

        shape = (len(texts), len(scores))
        letters_by_lang = np.bincount(
            doc_idx * shape[1] + labels, letter_counts, np.prod(shape)
        ).reshape(shape)
        top_lang = letters_by_lang.argmax(axis=1)
        is_known = letters_by_lang.any(axis=1) & bool(self.languages)
        is_top_lang = labels == top_lang[doc_idx]
        logits = np.column_stack(
            [np.bincount(doc_idx, row * is_top_lang, shape[0]) for row in scores]
        )
        confidence = np.exp(log_softmax(logits))[np.arange(len(top_lang)), top_lang]
        score = (
            is_known
            * confidence
            * letters_by_lang.max(axis=1)
            / letters_by_lang.sum(axis=1).clip(1)
        )

        lang_names = pa.array([*self.languages, UNDETERMINED])
        starts = np.flatnonzero(is_run_start(doc_idx, labels))
        lengths = np.diff(starts, append=len(labels))
        is_known_span = is_known[doc_idx[starts]]
        starts = starts[is_known_span]
        lengths = lengths[is_known_span]
        span_fields = [
            starts - words.bounds[doc_idx[starts]],
            lengths,
            lang_names.take(labels[starts]),
        ]
        spans = pa.StructArray.from_arrays(span_fields, ["start", "length", "lang"])
        columns = [
            lang_names.take(np.where(is_known, top_lang, len(self.languages))),
            pa.array(score),
            to_lists(spans, np.bincount(doc_idx[starts], minlength=len(texts))),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])

    def _scores(self, vocab: _Spellings) -> np.ndarray:
        """Score each language for each distinct word, in nats relative to the best candidate."""
        vocab_size = len(vocab.letters)
        scores = np.zeros((max(1, len(self.languages)), vocab_size), np.float32)
        if not self.languages:
            return scores
        is_candidate = (self.writes | ~self.writes.any(axis=0))[:, vocab.scripts]
        is_candidate &= vocab.letters > 0
        for vocab_idx, buckets in vocab.grams():
            for lang_id in np.flatnonzero(is_candidate.any(axis=1)):
                weights = self.log_probabilities[lang_id][buckets]
                scores[lang_id] += np.bincount(vocab_idx, weights, vocab_size) / len(
                    ORDERS
                )
        best_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
        relative_scores = np.where(
            is_candidate, (scores - best_scores).clip(-_MAX_EVIDENCE, 0), -_RULED_OUT
        )
        return (relative_scores * (vocab.letters > 0)).astype(np.float32)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, using only the text and without a shuffle.

    ``spans`` cover the text's words, each with ``start``, ``length`` and ``lang``. ``lang_pred``
    is the language with the most letters, with ties broken by name. ``score``, from 0 to 1, is
    its fraction of the letters times the model's confidence in them. Each language switch costs
    ``switch_penalty`` nats, and a word's n-grams contribute at most five.

    Text that is null or has no letters gets ``und``, score 0 and no spans. Long text is not
    truncated. Rows are processed independently, regardless of duplicates or nulls in other
    columns. Other columns are preserved unless an output column replaces them. Empty input
    returns an empty DataFrame.
    """
    identify = partial(model.identify, switch_penalty=switch_penalty)
    # Decoding stores a score per word and language, so use smaller chunks for more languages.
    chunk_bytes = CHUNK_BYTES // (1 + len(model.languages) // 8)
    return with_struct_fields(
        docs,
        map_text_chunks(docs, identify, _PREDICTION_SCHEMA, chunk_bytes=chunk_bytes),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Drop documents that are undetermined or score below ``min_score``; set ``lang`` on the rest.

    The default keeps documents with a foreign passage and drops those with no dominant language.
    All other columns are preserved.
    """
    doc_col = unique_column_name(docs, "document")
    predictions = identify_languages(
        docs.select(F.struct("*").alias(doc_col), "text"), model
    )
    filtered_df = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    relabelled = F.col(doc_col).withField("lang", F.col("lang_pred")).alias(doc_col)
    return filtered_df.select(relabelled).select(f"{doc_col}.*")


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best state per column of ``scores``, for concatenated sequences of ``lengths``.

    Sequences are decoded as one batch. They are packed in time-major order, longest first, so
    each time step is a contiguous slice. On ties, the path stays in its current state.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_offsets = np.cumsum(batch_sizes) - batch_sizes
    packed_idx = step_offsets[positions_in_runs(lengths)] + np.repeat(
        longest_first.argsort(), lengths
    )
    trellis = np.empty_like(scores)
    trellis[:, packed_idx] = scores

    steps = list(zip(step_offsets.tolist(), batch_sizes.tolist()))
    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for offset, batch_size in steps:
        step_scores = trellis[:, offset : offset + batch_size]
        step_scores += prev_scores[:, :batch_size]
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores = np.maximum(step_scores, -switch_penalty)

    path = trellis.argmax(axis=0)
    keeps_state = trellis >= -switch_penalty
    positions = np.arange(len(packed_idx))
    for (offset, _), (next_offset, batch_size) in zip(steps[-2::-1], steps[:0:-1]):
        next_states = path[next_offset : next_offset + batch_size]
        current = slice(offset, offset + batch_size)
        np.copyto(
            path[current],
            next_states,
            where=keeps_state[next_states, positions[current]],
        )
    return path[packed_idx]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams and scripts by language and yield the nonzero matrix cells."""
    counts = np.zeros(shape, np.int64)
    for chunk in iter_chunks(batches):
        lang_ids = chunk["number"].to_numpy()
        for lang_id in np.unique(lang_ids):
            vocab = _Spellings.of(Words.of(chunk["text"].filter(lang_ids == lang_id)))
            word_freqs = np.bincount(vocab.of_word) * (vocab.letters > 0)
            np.add.at(counts[lang_id], BUCKETS + vocab.scripts, word_freqs)
            for vocab_idx, buckets in vocab.grams():
                np.add.at(counts[lang_id], buckets, word_freqs[vocab_idx])
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_idx, "n": counts.ravel()[nonzero_idx]})
