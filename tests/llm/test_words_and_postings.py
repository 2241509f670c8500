"""Test the batch kernels, the postings shuffle and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.components import connected_components
from starsift.llm.frames import deduplicate_by_id
from starsift.llm.postings import PostingJob, ShardingConfig
from starsift.llm.words import Words, sanitize_utf8, iter_chunks, is_run_start
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    generate_text,
    create_docs_df,
)

TEXTS = st.lists(st.none() | st.text("ab é\n\x00\x0b\x1c", max_size=30), min_size=1)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_word_splitting_matches_regex_and_hashes_are_unique_per_word(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [brute_force.split_words(text) for text in texts]
    decoded_words = [word.decode() for word in words.spelled().to_pylist()]
    assert decoded_words == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(decoded_words, words.hashes())))
        == len(set(decoded_words))
        == len(set(words.hashes()))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * pos + "b" + "a" * (39 - pos) for pos in range(40)] + [
        "a" * 9,
        "a" * 9 + "\x00",
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


def test_invalid_utf8_becomes_replacement_characters():
    # Synthetic text with a deliberately truncated UTF-8 sequence.
    texts = pa.array([b"cut \xe2\x82", b"sound"]).view(pa.string())
    assert sanitize_utf8(texts).to_pylist() == ["cut \ufffd", "sound"]


def test_chunking_preserves_rows_and_order():
    batch = pa.record_batch({"text": [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]})
    chunks = list(iter_chunks([batch, batch[:0], batch], chunk_bytes=100))
    assert 2 < len(chunks) < 2 * len(batch)
    assert pa.concat_batches(chunks) == pa.concat_batches([batch, batch])


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), ShardingConfig(shard_postings=100, fan_out=4)]
)
def test_hot_key_does_not_cause_task_skew(spark, sharding):
    texts = {doc_id: "the " * 50 + generate_text(doc_id, 20) for doc_id in range(60)}

    def extract_postings(chunk):
        words = Words.of(chunk["text"])
        fingerprints = words.windows(words.hashes(), 1)[0]
        return np.stack([fingerprints, np.zeros_like(fingerprints)]), []

    def deduplicate_postings(postings):
        is_first = is_run_start(postings[0])
        max_postings_per_key = max(
            Counter(postings[0][postings[1] == 1]).values(), default=0
        )
        postings[1] = 1
        return postings[:, is_first], np.array(
            [[postings.sum()], [(~is_first).sum()], [max_postings_per_key]]
        )

    def build_stats_table(stats):
        return pa.table({"repeats": stats[1], "tallest": stats[2]})

    job = PostingJob(
        extract_postings,
        deduplicate_postings,
        build_stats_table,
        "repeats long, tallest long",
    )
    rows = job.run(create_docs_from_texts(spark, texts), sharding).collect()
    words = " ".join(texts.values()).split()
    assert sum(row.repeats for row in rows) == len(words) - len(set(words))
    assert max(row.tallest for row in rows) <= 3


def test_large_corpus_is_sharded_in_passes_with_bounded_fan_out():
    passes = ShardingConfig().passes(postings=10**13, cores=4_000)
    assert passes == [(216, 216**2), (216**2, 216), (216**3, 1)]


def test_connected_components_match_brute_force_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (7_000, 7_000),
    ]
    edges += [(rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in path]
    components = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).collect()
    expected = [(node, root) for node, (_, root) in components.items() if node != root]
    assert sorted(actual) == sorted(expected)


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [
        {"doc_id": 1, "text": "a"},
        {"doc_id": 1, "text": "b"},
        {"doc_id": 2},
        {"text": "c"},
    ]
    for ordered_rows in (rows, rows[::-1]):
        deduplicated_rows = (
            deduplicate_by_id(create_docs_df(spark, ordered_rows))
            .select("doc_id", "text")
            .collect()
        )
        assert sorted(deduplicated_rows) == [(1, "b"), (2, None)]
