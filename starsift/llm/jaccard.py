"""Exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

If A is the document-by-n-gram incidence matrix, ``A @ A.T`` holds the overlap of every document
pair. It is computed in three steps, each of which prunes only candidates ruled out by bounds
derived from the set sizes:

1. Drop columns with a single entry, since they contribute to no overlap. Then drop rows with too
   few remaining entries to reach the threshold.
2. Group the remaining rows into cells and apply prefix filtering: pair two cells if a row from
   each has the same column among its rarest. No other block of the product can contain a link.
3. Multiply the blocks of paired cells and compare the overlap counts with the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.frames import join_lookup, deduplicate_by_id, checkpoint_and_cleanup
from starsift.llm.linking import compare_tiles, cluster_rows
from starsift.llm.postings import PostingJob, ShardingConfig, is_duplicated
from starsift.llm.words import Words, combine_hashes, positions_in_runs, is_run_start
from starsift.models.arrays import to_lists

BLOCK_ENTRIES = 400_000

_NO_COLUMN = -1
# For columns covering more than this fraction of a tile's pairs, dense multiplication is cheaper.
_DENSITY_THRESHOLD = 1 / 256
_PANEL_COLUMNS = 1024


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 512,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Cluster documents by linking pairs whose n-gram Jaccard similarity reaches ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``n_links`` (number of directly linked documents) and
    ``component_id`` (minimum id in the connected component). ASCII letters are lowercased, and
    word n-grams are identified by 63-bit fingerprints. The threshold is inclusive.

    Text shorter than an n-gram counts as one n-gram, text that is null or has no words is never
    linked, and long text is not truncated. Rows with a null id are dropped and the rest are
    deduplicated by id. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    bound = Fraction(threshold).limit_denominator(10**6)
    build_postings = partial(_build_shingle_postings, shingle_words=shingle_words)
    schema = "id long, size long, grams array<long>"
    job = PostingJob(
        build_postings,
        _find_shared_shingles,
        partial(_to_sparse_rows, bound=bound),
        schema,
    )
    sparse_rows = job.run(deduplicate_by_id(docs.select("doc_id", "text")), sharding)
    # Tag rows that had unique shingles pruned, so they are not mistaken for exact duplicates.
    owner_id = F.when(F.size("grams") < F.col("size"), F.col("id")).alias("owner")
    value = F.when(F.size("grams") > 0, F.struct("size", "grams", owner_id))
    matrix = checkpoint_and_cleanup(
        sparse_rows.select(
            "id", F.col("size").alias("n_shingles"), value.alias("value")
        )
    )
    clusters = cluster_rows(
        matrix, partial(_multiply_candidate_blocks, bound=bound, block_rows=block_rows)
    )
    return clusters.withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document of each :func:`cluster_by_jaccard` cluster, with all columns."""
    docs = deduplicate_by_id(docs)
    clusters = cluster_by_jaccard(docs, shingle_words, threshold)
    duplicate_ids = clusters.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return docs.join(checkpoint_and_cleanup(duplicate_ids), "doc_id", "left_anti")


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise overlaps, ``left @ right.T``, of two blocks of sparse binary rows."""
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    columns = np.split(encoded.indices.to_numpy(), [len(left.flatten())])
    doc_freqs = [
        np.bincount(side, minlength=len(encoded.dictionary)) for side in columns
    ]
    pair_counts = doc_freqs[0] * doc_freqs[1]
    # Renumber columns densest first, so each panel holds columns of similar density.
    density_order = np.argsort(-pair_counts)
    column_rank = density_order.argsort()
    sorted_entries = [
        _sort_by_column(block, column_rank[side])
        for block, side in zip((left, right), columns)
    ]

    overlap = np.zeros((len(left), len(right)), np.int64)
    for first_column in range(0, np.count_nonzero(pair_counts), _PANEL_COLUMNS):
        left_panel, right_panel = (
            _slice_panel(entries, first_column) for entries in sorted_entries
        )
        mean_pairs = pair_counts[
            density_order[first_column : first_column + _PANEL_COLUMNS]
        ].mean()
        is_dense = mean_pairs > _DENSITY_THRESHOLD * overlap.size
        (_add_dense_overlap if is_dense else _add_sparse_overlap)(
            overlap, left_panel, right_panel
        )
    return overlap


def _sort_by_column(block: pa.ListArray, columns: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(block)), block.value_lengths().to_numpy())
    return np.stack([rows, columns]).take(columns.argsort(), axis=1)


def _slice_panel(
    entries: np.ndarray, first_column: int
) -> tuple[np.ndarray, np.ndarray]:
    start, end = entries[1].searchsorted([first_column, first_column + _PANEL_COLUMNS])
    return entries[0, start:end], entries[1, start:end] - first_column


def _add_dense_overlap(overlap: np.ndarray, one: tuple, other: tuple) -> None:
    left, right = (
        np.zeros((num_rows, _PANEL_COLUMNS), np.float32) for num_rows in overlap.shape
    )
    left[one], right[other] = 1, 1
    overlap += (left @ right.T).astype(np.int64)


def _add_sparse_overlap(overlap: np.ndarray, one: tuple, other: tuple) -> None:
    (left_rows, left_columns), (right_rows, right_columns) = one, other
    match_starts = right_columns.searchsorted(left_columns)
    match_counts = right_columns.searchsorted(left_columns, "right") - match_starts
    matched_rows = right_rows[
        np.repeat(match_starts, match_counts) + positions_in_runs(match_counts)
    ]
    np.add.at(overlap, (np.repeat(left_rows, match_counts), matched_rows), 1)


def _build_shingle_postings(
    chunk: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return ``gram, id, is_reported`` postings and a record of each document's shingle count."""
    words = Words.of(pc.ascii_lower(chunk["text"]))
    hashes = words.hashes()
    word_counts = words.counts
    ids = chunk["doc_id"].to_numpy()
    shingles, doc_idx, _ = words.windows(hashes, shingle_words)
    for doc_shingles in np.split(shingles, np.flatnonzero(is_run_start(doc_idx))):
        doc_shingles.sort()
    is_first = is_run_start(doc_idx, shingles)

    short_docs = np.flatnonzero((word_counts > 0) & (word_counts < shingle_words))
    short_doc_hashes = combine_hashes(
        hashes.take(words.bounds[short_docs] + offset, mode="clip")
        * (offset < word_counts[short_docs])
        for offset in range(shingle_words)
    )
    shingles = np.concatenate([shingles[is_first], short_doc_hashes])
    doc_idx = np.concatenate([doc_idx[is_first], short_docs])
    size_records = np.stack(
        [ids, np.bincount(doc_idx, minlength=len(ids)), np.full(len(ids), _NO_COLUMN)]
    )
    return np.stack([shingles, ids[doc_idx], np.zeros_like(shingles)]), [size_records]


def _find_shared_shingles(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep one posting per shingle and emit the unreported occurrences of shared shingles."""
    shingles, ids, is_reported = postings
    is_shared = is_duplicated(shingles)
    should_report = is_shared & (is_reported == 0)
    findings = np.stack(
        [
            ids[should_report],
            np.zeros(should_report.sum(), np.int64),
            shingles[should_report],
        ]
    )
    is_reported[is_shared] = 1
    return postings.compress(is_run_start(shingles), axis=1), findings


def _to_sparse_rows(findings: np.ndarray, bound: Fraction) -> pa.Table:
    """Return each document's set size and shared shingles (empty if too few to reach ``bound``)."""
    ids, sizes, shingles = findings
    starts = np.flatnonzero(is_run_start(ids))
    is_shingle = shingles != _NO_COLUMN
    sizes = np.add.reduceat(sizes, starts)
    shared_counts = np.add.reduceat(is_shingle, starts)
    can_link = shared_counts * bound.denominator >= sizes * bound.numerator
    shingle_lists = to_lists(
        shingles[is_shingle][np.repeat(can_link, shared_counts)],
        shared_counts * can_link,
    )
    return pa.table({"id": ids[starts], "size": sizes, "grams": shingle_lists})


def _multiply_candidate_blocks(
    nodes: DataFrame, bound: Fraction, block_rows: int
) -> DataFrame:
    """Select candidate blocks of the matrix product by prefix filtering, and compute them.

    Two linked rows share at least ``bound * size`` columns, for the size of either row. With a
    row's columns ranked by descending document frequency, the last shared column has at least
    that rank. Only columns from that rank on are used to pair cells, which excludes common phrases.
    """
    size = F.col("value.size").alias("size")
    entries = nodes.select("node", size, F.explode("value.grams").alias("gram"))
    doc_freqs = (
        entries.groupBy("gram")
        .agg(F.count("*").alias("height"))
        .filter(F.col("height") > 1)
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("height"), "gram")
    )
    prefix_shingles = checkpoint_and_cleanup(
        join_lookup(entries, doc_freqs, ["gram"])
        .dropna(subset="height")
        .withColumn("place", rank.cast("long"))
        .filter(F.col("place") * bound.denominator >= F.col("size") * bound.numerator)
        .select("node", "gram")
    )
    min_nodes = prefix_shingles.groupBy("gram").agg(F.min("node").alias("leader"))
    assigned_nodes = checkpoint_and_cleanup(
        join_lookup(prefix_shingles, min_nodes, ["gram"])
        .groupBy("node")
        .agg(F.min("leader").alias("cell"), F.collect_list("gram").alias("rarest"))
        .join(nodes, "node")
    )
    cell_shingles = assigned_nodes.select(
        "cell", F.explode("rarest").alias("gram")
    ).distinct()
    cell_pairs = (
        cell_shingles.toDF("left_cell", "gram")
        .join(cell_shingles.toDF("right_cell", "gram"), "gram")
        .filter(F.col("left_cell") <= F.col("right_cell"))
        .drop("gram")
        .distinct()
    )
    row_weight = F.greatest(
        F.lit(1 / block_rows), F.size("value.grams") / BLOCK_ENTRIES
    )
    return compare_tiles(
        assigned_nodes,
        cell_pairs,
        row_weight,
        partial(_find_similar_pairs, bound=bound),
    )


def _find_similar_pairs(
    left: pa.StructArray, right: pa.StructArray, bound: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's matching index pairs, skipping rows whose sizes rule out any match."""
    size_sums = np.add.outer(
        left.field("size").to_numpy(), right.field("size").to_numpy()
    )
    min_overlap = -(
        -size_sums * bound.numerator // (bound.numerator + bound.denominator)
    )
    entry_counts = [
        side.field("grams").value_lengths().to_numpy() for side in (left, right)
    ]
    is_candidate = np.minimum.outer(*entry_counts) >= min_overlap
    left_rows = np.flatnonzero(is_candidate.any(axis=1))
    right_rows = np.flatnonzero(is_candidate.any(axis=0))
    if len(left_rows):
        overlap = overlap_counts(
            left.field("grams").take(left_rows), right.field("grams").take(right_rows)
        )
        left_idx, right_idx = np.nonzero(
            overlap >= min_overlap[np.ix_(left_rows, right_rows)]
        )
        yield left_rows[left_idx], right_rows[right_idx]
