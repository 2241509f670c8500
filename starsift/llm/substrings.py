"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

Each document is split into overlapping reference blocks, and all blocks are indexed. For each
document, the index selects earlier blocks that together cover all of its long factors; other
blocks would only yield short or redundant ones. The document is then greedily factorized against
the selected blocks (Kuruppu, Puglisi and Zobel, 2010), and the long factors are removed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starsift.llm.frames import (
    deduplicate_by_id,
    checkpoint_and_cleanup,
    unique_column_name,
    with_struct_fields,
)
from starsift.llm.postings import PostingJob, ShardingConfig, is_duplicated
from starsift.llm.words import (
    Words,
    iter_chunks,
    map_text_chunks,
    positions_in_runs,
    is_run_start,
    window_fingerprints,
)

_REQUEST_COLUMNS = ("doc_id", "source_id", "block")
_FACTOR_FIELDS = ("start", "length", "source_id", "source_start")
_FACTORS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _FACTOR_FIELDS]))
_CLEANED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "factors": _FACTORS_TYPE,
    }
)
# Number of words compared per step when extending a match, summed over all candidates.
_STEP_WORDS = 1024


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    block_words: int = 64,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a lower ``doc_id``.

    Replaces ``text`` with the remaining text, preserving whitespace. Adds ``n_words`` (before
    removal), ``n_removed`` and ``factors``. Each factor is a removed passage, with its ``start``
    and ``length`` in words and the ``source_id`` and ``source_start`` of one earlier occurrence.
    Factors may overlap. Matching uses the original input, and repeats within a document are kept.

    Null, empty and short texts are returned unchanged; long texts are not truncated. Rows with a
    null id are dropped and the rest are deduplicated by id. Other columns pass through unless an
    output column overwrites them. Empty input produces empty output.
    """
    if min_words < 1 or block_words < 1:
        raise ValueError("min_words and block_words must be positive")
    docs = deduplicate_by_id(docs)
    index_fn = partial(_index_blocks, min_words=min_words, block_words=block_words)
    schema = ", ".join(f"{name} long" for name in _REQUEST_COLUMNS)
    index_job = PostingJob(
        index_fn, _request_earliest_blocks, _to_request_table, schema
    )
    requests = checkpoint_and_cleanup(index_job.run(docs, sharding))

    block_ids = (
        requests.groupBy("source_id")
        .agg(F.collect_set("block"))
        .toDF("doc_id", "blocks")
    )
    extract_fn = partial(_extract_blocks, min_words=min_words, block_words=block_words)
    # If docs has no other columns, this join and the final one reuse the same shuffle of docs.
    sources = docs.select("doc_id", "text").join(block_ids, "doc_id")
    blocks = sources.mapInArrow(
        extract_fn, "source_id long, block long, passage binary"
    )
    ref_col = unique_column_name(docs, "reference")
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("source_id", "block", "passage"))
    )
    requested_blocks = requests.join(blocks, ["source_id", "block"])
    references = requested_blocks.groupBy("doc_id").agg(sorted_blocks.alias(ref_col))

    dedup = partial(_deduplicate_texts, min_words=min_words, block_words=block_words)
    cleaned = map_text_chunks(
        docs, dedup, from_arrow_type(_CLEANED_TYPE).simpleString(), ref_col
    )
    return with_struct_fields(docs.join(references, "doc_id", "left"), cleaned).drop(
        ref_col
    )


def find_long_factors(
    word_hashes: np.ndarray, reference: np.ndarray, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily factorize word hashes, yielding ``(start, length, reference position)`` tuples.

    Each factor is the longest match at its start; regions without a long match are skipped.
    A standard parse would miss a long match that straddles the end of a factor, so parsing
    resumes at the first ``min_words`` window that crosses that boundary. Zeros in ``reference``
    are separators that no factor crosses, and ``reference`` must end with one.
    """
    ref_seeds = window_fingerprints(reference, min_words)
    positions = ref_seeds.argsort(kind="stable")
    ref_seeds = ref_seeds[positions]
    seeds = window_fingerprints(word_hashes, min_words)
    lower_bounds = ref_seeds.searchsorted(seeds)
    match_starts = np.flatnonzero(ref_seeds.take(lower_bounds, mode="clip") == seeds)
    cursor = 0
    while cursor < len(match_starts):
        start = int(match_starts[cursor])
        candidates = positions[
            lower_bounds[start] : ref_seeds.searchsorted(seeds[start], "right")
        ]
        length, position = _longest_match(word_hashes[start:], reference, candidates)
        if length >= min_words:
            yield start, length, position
        cursor = match_starts.searchsorted(start + max(1, length - min_words + 1))


def _longest_match(
    word_hashes: np.ndarray, reference: np.ndarray, candidates: np.ndarray
) -> tuple[int, int]:
    length = 0
    while length < len(word_hashes):
        query = word_hashes[length : length + max(8, _STEP_WORDS // len(candidates))]
        windows = reference.take(
            candidates[:, None] + length + np.arange(len(query)), mode="clip"
        )
        match_lengths = np.logical_and.accumulate(windows == query, axis=1).sum(axis=1)
        longest = int(match_lengths.max())
        length = length + longest
        candidates = candidates[match_lengths == longest]
        if longest < len(query):
            break
    return length, int(candidates[0])


def _index_blocks(
    chunk: pa.RecordBatch, min_words: int, block_words: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build postings that map each seed (a ``min_words`` window) to the block it starts in."""
    words = Words.of(chunk["text"])
    seeds, rows, positions = words.windows(words.hashes(), min_words)
    return (
        np.stack([seeds, chunk["doc_id"].to_numpy()[rows], positions // block_words]),
        [],
    )


def _request_earliest_blocks(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep each seed's earliest block and request it for every later document with that seed."""
    dup_idx = np.flatnonzero(is_duplicated(postings[0]))
    duplicates = postings.take(dup_idx, axis=1)
    seed, doc, block = postings[:, dup_idx] = duplicates.take(
        np.lexsort(duplicates[::-1]), axis=1
    )
    earliest = np.maximum.accumulate(
        np.where(is_run_start(seed), np.arange(len(seed)), 0)
    )
    requests = np.stack([doc, doc[earliest], block[earliest]])[:, doc != doc[earliest]]
    return postings.compress(is_run_start(postings[0]), axis=1), requests


def _to_request_table(findings: np.ndarray) -> pa.Table:
    return pa.table(dict(zip(_REQUEST_COLUMNS, findings)))


def _extract_blocks(
    batches: Iterator[pa.RecordBatch], min_words: int, block_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the text of the requested blocks, each extended to include its last seed in full."""
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        rows = np.repeat(
            np.arange(len(chunk)), chunk["blocks"].value_lengths().to_numpy()
        )
        blocks = chunk["blocks"].flatten().to_numpy()
        first = words.bounds[rows] + blocks * block_words
        last = (
            np.minimum(first + block_words + min_words - 1, words.bounds[rows + 1]) - 1
        )
        spans = zip(words.starts[first], words.ends[last])
        passages = pa.array(
            [words.data[start:end].tobytes() for start, end in spans], pa.binary()
        )
        source_ids = chunk["doc_id"].cast(pa.int64()).take(rows)
        yield pa.record_batch(
            {"source_id": source_ids, "block": blocks, "passage": passages}
        )


def _assemble(
    references: pa.ListArray, min_words: int, block_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate reference blocks and return word hashes, their origins and per-document bounds.

    Adjacent blocks from one source are merged at their overlap; others are separated by a zero.
    """
    block_counts = pc.list_value_length(references).fill_null(0).to_numpy()
    source, block, passage = references.flatten().flatten()
    source = source.to_numpy()
    block = block.to_numpy()
    doc_idx = np.repeat(np.arange(len(references)), block_counts)
    is_segment_start = is_run_start(doc_idx, source, block - np.arange(len(block)))
    words = Words.of(passage)

    overlap = np.where(is_segment_start, 0, min_words - 1)
    sizes = words.counts - overlap + np.roll(is_segment_start, -1)
    block_idx = np.repeat(np.arange(len(block)), sizes)
    positions = positions_in_runs(sizes) + overlap[block_idx]
    hashes = words.hashes().take(words.bounds[block_idx] + positions, mode="clip")
    hashes[positions == words.counts[block_idx]] = 0
    origins = np.stack([source[block_idx], block[block_idx] * block_words + positions])
    return (
        hashes,
        origins,
        np.searchsorted(doc_idx[block_idx], np.arange(len(references) + 1)),
    )


def _deduplicate_texts(
    texts: pa.Array, references: pa.ListArray, min_words: int, block_words: int
) -> pa.StructArray:
    words = Words.of(texts)
    hashes = words.hashes()
    ref, origins, bounds = _assemble(references, min_words, block_words)
    cleaned = texts.cast(pa.binary()).to_pylist()
    removed = np.zeros(len(texts), np.int64)
    factors = [[] for _ in cleaned]
    for row in np.flatnonzero(np.diff(bounds)):
        span = slice(words.bounds[row], words.bounds[row + 1])
        ref_span = slice(bounds[row], bounds[row + 1])
        keep_mask = np.ones(span.stop - span.start, bool)
        for start, length, position in find_long_factors(
            hashes[span], ref[ref_span], min_words
        ):
            factors[row].append(
                (start, length, *origins[:, ref_span.start + position].tolist())
            )
            keep_mask[start : start + length] = False
        removed[row], cleaned[row] = (~keep_mask).sum(), _filter_words(
            words, row, keep_mask
        )
    deduped = pa.array(cleaned, pa.binary()).view(pa.string())
    columns = [
        deduped,
        pa.array(words.counts),
        pa.array(removed),
        pa.array(factors, _FACTORS_TYPE),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_CLEANED_TYPE))


def _filter_words(words: Words, row: int, keep_mask: np.ndarray) -> bytes:
    """Filter a text to the words selected by ``keep_mask``, each with its trailing whitespace."""
    start = words.offsets[row]
    end = words.offsets[row + 1] - 1
    word_starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
    sizes = np.diff(np.concatenate([[start], word_starts, [end]]))
    return words.data[start:end][
        np.repeat(np.concatenate([[True], keep_mask]), sizes)
    ].tobytes()
