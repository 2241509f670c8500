"""Test the Jaccard and cosine self-joins against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.embeddings import Cells, cluster_by_cosine
from starsift.llm.jaccard import (
    drop_near_duplicates,
    cluster_by_jaccard,
    overlap_counts,
)
from starsift.llm.postings import ShardingConfig
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    replace_random_words,
    with_edge_cases,
    generate_text,
    with_conflicting_columns,
)


def collect_by_id(df) -> dict[int, tuple]:
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1:] for row in rows}


def create_vectors_df(spark, vectors):
    return spark.createDataFrame(
        list(vectors.items()), "vec_id long, embedding array<double>"
    )


@pytest.mark.parametrize(
    ("columns", "entries"), [(30, 20), (3_000, 1_500), (50_000, 300)]
)
def test_overlap_counts_match_set_intersection_for_dense_and_sparse_input(
    columns, entries
):
    rng = random.Random(columns)
    rows = [rng.sample(range(columns), rng.randrange(entries)) for _ in range(100)]
    expected = [
        [len(set(left) & set(right)) for right in rows[40:]] for left in rows[:40]
    ]
    assert overlap_counts(pa.array(rows)[:40], pa.array(rows)[40:]).tolist() == expected


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(("width", "threshold"), [(1, "0.7"), (2, "0.4")])
def test_jaccard_finds_pairs_across_cells_and_blocks_with_small_vocabulary(
    spark, width, threshold
):
    rng = random.Random(width)
    vocabulary = {1: "abcdefghijkA", 2: "efghijkA"}[width]
    texts = {
        doc_id: " ".join(rng.choices(vocabulary, k=rng.randrange(14)))
        for doc_id in rng.sample(range(-999, 999), 150)
    }
    sharding = ShardingConfig(shard_postings=20, fan_out=4)
    clusters_df = cluster_by_jaccard(
        create_docs_from_texts(spark, texts), width, float(threshold), 8, sharding
    )
    assert collect_by_id(clusters_df) == brute_force.jaccard_groups(
        texts, width, threshold
    )


def test_jaccard_handles_edge_cases_threshold_ties_chains_and_large_clusters(spark):
    base_text = generate_text(1, 200)
    long_text = generate_text(2, 30_000)
    chain_words = generate_text(3, 200).split()
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "ONE",
                "äöü",
                long_text,
                replace_random_words(long_text, 1, 100),
            ]
        )
    )
    texts |= {100 + n: replace_random_words(base_text, n, n % 5) for n in range(120)}
    texts |= {300 - n: " ".join(chain_words[6 * n : 6 * n + 100]) for n in range(12)}
    # Sharing 17 of 20 shingles is exactly at the threshold; 16 of 20 is below it.
    texts |= {
        400: generate_text(4, 23),
        401: generate_text(4, 20),
        402: generate_text(5, 23),
        403: generate_text(5, 19),
    }
    # These two documents share 90 shingles, and each has 10 unique ones.
    texts |= {
        500 + n: f"{generate_text(6, 93)} {generate_text(7 + n, 10)}" for n in range(2)
    }
    actual = collect_by_id(
        cluster_by_jaccard(
            with_edge_cases(create_docs_from_texts(spark, texts)),
            4,
            0.85,
            block_rows=16,
        )
    )
    assert actual == brute_force.jaccard_groups(texts, 4, "0.85")
    assert [actual[doc_id][2] for doc_id in (300, 401, 403, 501)] == [
        289,
        400,
        403,
        501,
    ]


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    texts = {
        3: generate_text(1, 100),
        2: replace_random_words(generate_text(1, 100), 1, 1),
        5: generate_text(2, 100),
        7: None,
        8: None,
    }
    docs_df = with_edge_cases(create_docs_from_texts(spark, texts))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 5, 7, 8]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(("dimensions", "noise"), [(3, 1.0), (48, 0.23)])
def test_cosine_finds_pairs_near_threshold_across_many_tiles(spark, dimensions, noise):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(30, dimensions))[(np.arange(400) % 45).clip(0, 29)]
    points = (centroids + noise * rng.normal(size=centroids.shape)) * rng.random(
        (400, 1)
    )
    vectors = dict(enumerate(points.tolist()))
    clusters_df = cluster_by_cosine(
        create_vectors_df(spark, vectors), 0.95, 20 * dimensions, 40 * dimensions
    )
    assert collect_by_id(clusters_df.drop("kept")) == brute_force.cosine_groups(
        vectors, 0.95
    )


def test_cosine_leaves_invalid_vectors_unmatched_and_clusters_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    valid_vectors = [[scale, 2 * scale] for scale in (1.0, 1e300, 1e-300, -1.0)]
    valid_vectors += [[1.0, 2.0, 0.0], [2.0, 4.0, 0.1]]
    vectors = dict(enumerate(invalid_vectors * 2 + valid_vectors * 3 + [[5.0]]))
    vectors_df = create_vectors_df(spark, vectors)
    edge_case_df = with_conflicting_columns(
        vectors_df.union(vectors_df).union(create_vectors_df(spark, {None: [1.0, 2.0]}))
    )
    expected = brute_force.cosine_groups(vectors, 0.95)
    actual = collect_by_id(cluster_by_cosine(edge_case_df))
    assert actual == {
        vec_id: (*cluster, vec_id == cluster[1]) for vec_id, cluster in expected.items()
    }
    assert actual[12] == (8, 12, True)


def test_prunes_distant_cell_pairs_without_missing_nearby_points():
    points = np.random.default_rng(0).random((500, 2))
    cells = Cells.fit(points, depth=6)
    cell_pairs = set(zip(*cells.pairs_within(0.1).to_pydict().values()))
    cell_ids = cells.locate(points)
    nearby_pairs = np.argwhere(np.linalg.norm(points[:, None] - points, axis=2) <= 0.1)
    assert {tuple(sorted(cell_ids[pair])) for pair in nearby_pairs} <= cell_pairs
    assert len(cell_pairs) < 64 * 65 / 2 / 4


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(create_docs_from_texts(spark, {})).isEmpty()
    assert cluster_by_cosine(create_vectors_df(spark, {})).isEmpty()
