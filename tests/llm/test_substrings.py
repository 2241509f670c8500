"""Test substring deduplication against a brute-force lookup of previously seen word n-grams."""

import random

import numpy as np
import pytest

from starsift.llm.postings import ShardingConfig
from starsift.llm.substrings import find_long_factors, remove_repeated_passages
from tests.llm.brute_force import remove_duplicate_spans, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    replace_random_words,
    with_edge_cases,
    generate_text,
)
from tests.support import collect_rows


def assert_duplicate_spans_removed(result_df, texts, width) -> dict[int, dict]:
    rows = collect_rows(result_df)
    expected = remove_duplicate_spans(texts, width)
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        words = split_words(texts[row["doc_id"]])
        remaining_words = expected[row["doc_id"]]
        assert split_words(row["text"]) == remaining_words
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(remaining_words),
        )
        assert row["n_removed"] or row["text"] == texts[row["doc_id"]]
        for start, length, source_id, source_start in map(dict.values, row["factors"]):
            source_words = split_words(texts[source_id])[
                source_start : source_start + length
            ]
            assert source_id < row["doc_id"] and length >= width
            assert words[start : start + length] == source_words
    return {row["doc_id"]: row for row in rows}


def test_finds_longest_matches_including_across_factor_boundaries():
    reference = np.array([1, 2, 3, 0, 1, 2, 3, 4, 5, 0, 4, 5, 6, 0], np.uint64)
    words = np.array([9, 1, 2, 3, 4, 5, 6, 9, 1, 2], np.uint64)
    assert list(find_long_factors(words, reference, 3)) == [(1, 5, 4), (4, 3, 10)]


@pytest.mark.parametrize(
    ("width", "block_words", "sharding"),
    [
        (6, 4, ShardingConfig(shard_postings=50, fan_out=3)),
        (7, 64, ShardingConfig()),
        (1, 1, ShardingConfig()),
    ],
)
def test_removes_overlapping_duplicate_spans(spark, width, block_words, sharding):
    rng = random.Random(width)
    texts = {
        doc_id: "".join(rng.choices(["a ", "b\n", "A  "], k=rng.randrange(90)))
        for doc_id in rng.sample(range(-(2**61), 2**61), 50)
    }
    result_df = remove_repeated_passages(
        create_docs_from_texts(spark, texts), width, block_words, sharding
    )
    assert_duplicate_spans_removed(result_df, texts, width)


def test_handles_edge_cases_long_texts_and_high_frequency_passage(spark):
    passage = generate_text(1, 13)
    long_text = generate_text(2, 60_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                long_text,
                long_text,
                replace_random_words(long_text, 3, 40),
                "la " * 9_000,
            ]
        )
    )
    texts |= {
        100 + n: f"\t{generate_text(100 + n, 3)}\n\n{passage} end{n}  \n"
        for n in range(200)
    }
    texts |= {
        50: f"{generate_text(4, 20)} " * 2,
        400: passage.partition(" ")[2],
        401: "la " * 9_001,
    }
    result_df = remove_repeated_passages(
        with_edge_cases(create_docs_from_texts(spark, texts)), 13
    )
    rows = assert_duplicate_spans_removed(result_df, texts, 13)
    assert rows[101]["text"] == f"\t{generate_text(101, 3)}\n\nend1  \n"
    assert rows[50]["n_removed"] == rows[400]["n_removed"] == 0
    assert [
        factor["length"] for factor in rows[2 * len(EDGE_CASE_TEXTS) + 1]["factors"]
    ] == [60_000]
    assert rows[0]["Reference"] == rows[0]["dotted.name"] == "extra"


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_handles_empty_input_and_null_text(spark, texts):
    assert_duplicate_spans_removed(
        remove_repeated_passages(create_docs_from_texts(spark, texts)), texts, 50
    )
