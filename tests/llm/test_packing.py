"""Test batch tokenization against the library, the cutting-stock solver and packing round trips."""

import math
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsift.errors import InputError
from starsift.llm.cutting_stock import (
    solve_knapsack,
    cut_stock,
    merge_sizes,
    solve_relaxation,
)
from starsift.llm.packing import build_sequences, tokenize_and_split, pack_pieces
from starsift.llm.queries import tokenizer_path
from starsift.llm.tokenizing import BatchTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    with_edge_cases,
    generate_text,
)
from tests.support import collect_rows

ROOT = Path(__file__).parents[2]
SPACES = " \n\r\x1c\x85\u00a0\u1680\u2003\u2029\u205f\u3000"
FRAGMENTS = [*SPACES, *"'é.,😀", "  ", " a", "'s", "ll", "the", "12", "<|endoftext|>"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_tokenizers(request) -> tuple[BatchTokenizer, Tokenizer]:
    tokenizer_json = (
        Path(tokenizer_path()).with_name(request.param).read_text(encoding="utf-8")
    )
    return BatchTokenizer.parse(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(texts=TEXTS)
@settings(database=None, deadline=None, max_examples=1_000)
def test_batch_tokenizer_matches_reference_tokenizer(both_tokenizers, texts):
    batch_tokenizer, reference_tokenizer = both_tokenizers
    token_ids, offsets = batch_tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_lp_relaxation_matches_textbook_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(sizes, demand, 100)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demand)


def test_knapsack_matches_brute_force():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.1, 0.24, -0.2, 0.5])
    feasible_patterns = np.array(
        [counts for counts in np.ndindex(8, 5, 4, 3) if np.dot(counts, sizes) <= 23]
    )
    expected = [
        (feasible_patterns[feasible_patterns[:, item] > 0] @ prices).max()
        for item in range(4)
    ]
    assert solve_knapsack(sizes, prices, 23) @ prices == pytest.approx(expected)


@pytest.mark.parametrize("scale", [3, 1_000, 10**10])
def test_patterns_meet_demand_exactly_and_stay_near_lp_bound(scale):
    sizes = np.arange(1, 65)
    demand = np.random.default_rng(scale).integers(1, scale, 64)
    plan = cut_stock(sizes, demand, 64)
    assert sum(pattern * count for pattern, count in plan).tolist() == demand.tolist()
    assert all(0 < pattern @ sizes <= 64 for pattern, _ in plan)
    assert (
        sum(count for _, count in plan)
        <= solve_relaxation(sizes, demand, 64)[1].sum() + 3
    )


@pytest.mark.parametrize("median", [20, 700])
def test_adaptive_size_classes_pack_short_and_long_texts_efficiently(median):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(median), 1, 99_999).astype(int)
        % 2_048
        + 1
    )
    sizes, demand = merge_sizes(*np.unique(lengths, return_counts=True), 256)
    assert len(sizes) == 256 and demand.sum() == len(lengths)
    assert lengths.sum() > 0.99 * 2_048 * sum(
        count for _, count in cut_stock(sizes, demand, 2_048)
    )


def test_solver_does_not_hang_after_fork():
    script = """
import os, numpy
from starsift.llm.cutting_stock import cut_stock
os.fork() or os._exit(0)
cut_stock(numpy.arange(1, 257), numpy.full(256, 10), 256)
"""
    subprocess.run([sys.executable, "-c", script], cwd=ROOT, check=True, timeout=60)


def test_solver_outperforms_first_fit_decreasing():
    # On this instance, first-fit decreasing needs 11/9 times the optimal number of bins.
    plan = cut_stock(np.array([23, 26, 27, 51]), np.array([1_200, 600, 600, 600]), 100)
    assert sum(count for _, count in plan) == 900


@pytest.mark.parametrize(("tokens", "classes"), [(64, 256), (100, 32)])
def test_sequences_contain_every_input_token_exactly_once(spark, tokens, classes):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 3_000),
                *(generate_text(n, n % 23) for n in range(150)),
            ]
        )
    )
    docs_df = with_edge_cases(create_docs_from_texts(spark, texts))
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, tokenizer_path(), 1, tokens), tokens, classes
    )
    sequences = collect_rows(build_sequences(packed_df, 7, tokens))

    actual = Counter()
    expected = Counter()
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    for sequence in sequences:
        token_ids, end = np.frombuffer(sequence["ids"], "<u4").tolist(), 0
        for offset, length, doc_id, start in map(dict.values, sequence["pieces"]):
            assert offset == end
            actual[doc_id, start, *token_ids[offset : (end := offset + length)]] += 1
        assert end == sequence["n_tokens"] and token_ids[end:] == [7] * (tokens - end)
    for doc_id, text in docs_df.select("doc_id", "text").collect():
        token_ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        expected.update(
            (doc_id, pos, *token_ids[pos : pos + tokens])
            for pos in range(0, len(token_ids), tokens)
        )
    assert actual == expected
    assert sorted(row["sequence_id"] for row in sequences) == list(
        range(len(sequences))
    )
    assert len(sequences) <= 1.02 * math.ceil(
        sum(row["n_tokens"] for row in sequences) / tokens
    )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    columns = {
        "start": F.lit(0),
        "length": F.col("doc_id") % 16 + 1,
        "piece": F.lit("extra"),
    }
    pieces_df = (
        spark.range(300)
        .toDF("doc_id")
        .withColumns(columns | {"offset": F.lit("stale")})
    )
    single_partition_rows, multi_partition_rows = (
        sorted(pack_pieces(pieces_df.repartition(n), 16).collect()) for n in (1, 5)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and single_partition_rows[0].piece == "extra"
    )
    with pytest.raises(InputError, match="length from 1 to 15"):
        pack_pieces(pieces_df, 15)


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(
        tokenize_and_split(create_docs_from_texts(spark, {}), tokenizer_path(), 1)
    ).isEmpty()
