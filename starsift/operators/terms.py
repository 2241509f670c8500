"""Unigram and bigram counts across a corpus."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import wraps
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.tokens import MIN_TOKEN_LENGTH, normalize_for_tokenizing
from starsift.runtime import iter_chunks

MAX_VOCABULARY = 2_000_000

# Tokenizing needs about twenty times the input size in memory, and a batch can hold 64 MB.
_TOKENIZE_CHUNK_BYTES = 2**20
# Counts are pre-aggregated in Python over chunks of this size.
_COUNT_CHUNK_BYTES = 4 * 2**20
# Sentinel for the row that holds the totals over all terms and texts. No real term is empty.
_TOTALS_TERM = ""
_COUNTS_SCHEMA = "term string, term_count bigint, doc_freq bigint"
# Byte translation table matching normalize_for_tokenizing on ASCII; a no-op on normalized text.
_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in ascii_letters + digits + "_"
)
_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATORS, b" " * len(_SEPARATORS)
).lower()


@dataclass(frozen=True)
class VocabularySpec:
    """Vocabulary settings: maximum size, maximum n-gram length and minimum document frequency."""

    max_features: int
    ngram_max: int = 1
    min_doc_freq: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.max_features <= MAX_VOCABULARY:
            raise ValueError(f"max_features must lie between 1 and {MAX_VOCABULARY:,}")
        if self.ngram_max not in (1, 2):
            raise ValueError("ngram_max must be 1 or 2")


SENTIMENT_VOCAB_SPEC = VocabularySpec(max_features=5_000)
RATING_VOCAB_SPEC = VocabularySpec(max_features=5_000, ngram_max=2, min_doc_freq=2)
SERVING_VOCAB_SPEC = VocabularySpec(max_features=1_000)


class TermOccurrences(NamedTuple):
    """A batch's term occurrences, each with a ``row`` index and a ``code`` indexing ``terms``."""

    terms: pa.Array
    row: np.ndarray
    code: np.ndarray


def prepare_tokenizer_input(text: Column) -> Column:
    """Prepare text for :func:`find_terms`, applying :func:`normalize_for_tokenizing` if non-ASCII.

    ASCII text is normalized later by byte translation, which is far cheaper than a regex.
    """
    is_ascii = (F.length(text) == F.octet_length(text)) & F.is_valid_utf8(text)
    return F.when(is_ascii, text.cast("string")).otherwise(
        normalize_for_tokenizing(text)
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into chunks of whole texts sized for :func:`find_terms`. Runs on executors."""
    # Copy each chunk, since a slice would still reference the whole batch's buffer.
    return (
        pa.concat_arrays([chunk])
        for chunk in iter_chunks([texts], _TOKENIZE_CHUNK_BYTES)
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], kind: str, text: Column
) -> Column:
    """Apply ``func`` to chunks from :func:`iter_text_chunks` as an Arrow UDF of type ``kind``."""

    @wraps(func)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return F.arrow_udf(apply_in_chunks, kind)(prepare_tokenizer_input(text))


def find_terms(
    texts: pa.Array, stop_words: Sequence[str], ngram_max: int
) -> TermOccurrences:
    """Tokenize a batch of :func:`prepare_tokenizer_input` output, matching :func:`extract_terms`.

    Runs on executors. With dictionary encoding, each distinct unigram and bigram is handled as a
    string only once, which is several times faster than building every term in the JVM.
    """
    *layout_buffers, data_buffer = texts.buffers()
    buffers = [
        *layout_buffers,
        pa.py_buffer(bytes(data_buffer or b"").translate(_ASCII_NORMALIZATION_TABLE)),
    ]
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    tokens = pc.split_pattern(normalized, " ")
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary
    codes = encoded.indices.to_numpy().astype(np.int64)
    is_stop_word = pc.is_in(words, pa.array(stop_words, words.type))
    is_term = pc.and_not(
        pc.greater_equal(pc.utf8_length(words), MIN_TOKEN_LENGTH), is_stop_word
    )
    term_positions = np.flatnonzero(is_term.to_numpy(zero_copy_only=False)[codes])
    row_ids = pc.list_parent_indices(tokens).to_numpy()[term_positions]
    codes = codes[term_positions]
    if ngram_max == 1 or not len(codes):
        return TermOccurrences(words, row_ids, codes)

    bigram_starts = np.flatnonzero(row_ids[:-1] == row_ids[1:])
    bigrams = pa.array(
        codes[bigram_starts] * len(words) + codes[bigram_starts + 1]
    ).dictionary_encode()
    bigram_words = [
        words.take(indices)
        for indices in np.divmod(bigrams.dictionary.to_numpy(), len(words))
    ]
    return TermOccurrences(
        pa.concat_arrays(
            [
                words,
                pc.binary_join_element_wise(*bigram_words, pa.scalar(" ", words.type)),
            ]
        ),
        np.concatenate([row_ids, row_ids[bigram_starts]]),
        np.concatenate([codes, bigrams.indices.to_numpy() + len(words)]),
    )


def count_terms(
    texts: DataFrame,
    text: Column,
    stop_words: Sequence[str],
    ngram_max: int,
    max_error: float = 0,
) -> DataFrame:
    """Count occurrences (``term_count``) and documents (``doc_freq``) per term in one pass.

    The empty-term row holds the exact occurrence and document totals. If ``max_error`` is set,
    each batch drops terms with at most that share of its occurrences, so the long tail is never
    shuffled and no term is undercounted by more than that share of the total.
    """

    def count_chunk(chunk: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        terms, row_ids, term_codes = find_terms(chunk, stop_words, ngram_max)
        term_doc_keys = np.sort(term_codes * len(chunk) + row_ids)
        deduped_codes = term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0] // len(
            chunk
        )
        return terms, *(
            np.bincount(codes, minlength=len(terms))
            for codes in (term_codes, deduped_codes)
        )

    def count_each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, _COUNT_CHUNK_BYTES):
            chunk_terms, *chunk_counts = zip(
                *map(count_chunk, iter_text_chunks(batch["text"]))
            )
            encoded = pa.concat_arrays(chunk_terms).dictionary_encode()
            terms, codes = encoded.dictionary, encoded.indices.to_numpy()
            occurrences, doc_freq = (
                np.bincount(codes, np.concatenate(arrays)).astype(np.int64)
                for arrays in chunk_counts
            )
            counts = {
                "term": pa.concat_arrays([terms, pa.array([_TOTALS_TERM], terms.type)]),
                "term_count": np.append(occurrences, occurrences.sum()),
                "doc_freq": np.append(doc_freq, len(batch)),
            }
            keep_mask = np.append(occurrences > max_error * occurrences.sum(), True)
            yield pa.record_batch(counts).filter(keep_mask)

    prepared_texts = texts.select(prepare_tokenizer_input(text).alias("text"))
    return merge_term_counts(
        prepared_texts.mapInArrow(count_each_batch, _COUNTS_SCHEMA)
    )


def merge_term_counts(counts: DataFrame) -> DataFrame:
    """Sum partial term counts from disjoint sets of texts."""
    sums = [F.sum(name).alias(name) for name in ("term_count", "doc_freq")]
    return counts.groupBy("term").agg(*sums)


def build_vocabulary(
    texts: DataFrame, text: Column, spec: VocabularySpec, stop_words: Sequence[str]
) -> pa.Table:
    """Return ``term, term_count, doc_freq, idf`` for the most frequent terms.

    Ties are broken in code point order. At most ``spec.max_features`` terms are collected.
    """
    return select_vocabulary(count_terms(texts, text, stop_words, spec.ngram_max), spec)


def select_vocabulary(counts: DataFrame, spec: VocabularySpec) -> pa.Table:
    """Like :func:`build_vocabulary`, but use :func:`count_terms` output, which may hold bigrams."""
    if spec.ngram_max == 1:
        counts = counts.filter(~F.col("term").contains(" "))
    is_eligible = (F.col("term") == _TOTALS_TERM) | (
        F.col("doc_freq") >= spec.min_doc_freq
    )
    totals, top_terms = _collect_top_terms(
        counts.filter(is_eligible), spec.max_features
    )
    idf = np.log((totals["doc_freq"] + 1) / (top_terms["doc_freq"].to_numpy() + 1)) + 1
    return top_terms.append_column("idf", pa.array(idf, pa.float64()))


def approx_frequent_terms(
    texts: DataFrame,
    text: Column,
    stop_words: Sequence[str],
    ngram_max: int = 2,
    min_share: float = 2e-4,
    max_error: float = 5e-5,
) -> DataFrame:
    """Find all terms with at least ``min_share`` of occurrences, without shuffling the long tail.

    Terms are undercounted by at most ``max_error * total_terms``; ``total_terms`` is exact. No
    returned term has a share below ``min_share - max_error``, which also bounds the result size.
    """
    share_threshold = min_share - max_error
    counts = count_terms(texts, text, stop_words, ngram_max, max_error)
    totals, top_terms = _collect_top_terms(counts, math.ceil(1 / share_threshold))
    return (
        texts.sparkSession.createDataFrame(top_terms.select(["term", "term_count"]))
        .withColumn("total_terms", F.lit(totals["term_count"]).cast("bigint"))
        .filter(F.col("term_count") >= share_threshold * F.col("total_terms"))
    )


def _collect_top_terms(counts: DataFrame, terms: int) -> tuple[dict, pa.Table]:
    """Collect the totals and top terms of :func:`count_terms` with one distributed top-k."""
    sort_cols = [(F.col("term") == _TOTALS_TERM).desc(), F.desc("term_count"), "term"]
    top_rows = counts.orderBy(*sort_cols).limit(terms + 1).toArrow()
    (totals,) = top_rows.slice(0, 1).to_pylist() or [{"term_count": 0, "doc_freq": 0}]
    return totals, top_rows.slice(1)
