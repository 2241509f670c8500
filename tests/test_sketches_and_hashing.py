"""Test approximate aggregates against exact results and hashed TF-IDF against plain Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starsift.models.hashing import HashedTfidf
from starsift.models.store import load_model, save_model
from starsift.operators.statistics import approx_item_reviewers
from starsift.operators.terms import approx_frequent_terms
from starsift.queries import summaries, text
from tests import plain_python
from tests.support import assert_same_rows, read_rows, collect_rows


def test_length_quantiles_are_within_rank_error(spark, any_dir):
    lengths = defaultdict(list)
    for review in plain_python.read_labelled_reviews(any_dir):
        lengths[review["rating"]].append(len(review["reviewtext"]))
    rows = collect_rows(summaries.approx_length_quantiles(spark, any_dir))
    assert sorted(row["rating"] for row in rows) == sorted(lengths)
    for row in rows:
        ordered = sorted(lengths[row["rating"]])
        size = row["review_count"]
        assert size == len(ordered)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect_left(ordered, row[name]) + 1
            max_rank = bisect_right(ordered, row[name])
            tolerance = 0.001 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_reviewer_counts_are_exact_at_low_cardinality(spark, any_dir):
    reviewers_by_item = defaultdict(list)
    for review in read_rows(any_dir, "reviews"):
        reviewers_by_item[review["asin"]].append(review["reviewerid"])
    expected = [
        {
            "asin": asin,
            "review_count": len(reviewers),
            "reviewers": len(set(reviewers) - {None}),
        }
        for asin, reviewers in reviewers_by_item.items()
        if asin is not None
    ]
    assert_same_rows(
        collect_rows(summaries.approx_item_reviewers(spark, any_dir)), expected
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates_and_order(spark):
    reviews = spark.range(400_000).selectExpr(
        "'HOT' AS asin", "string(id) AS reviewerid"
    )
    variants = [reviews.coalesce(1), reviews, reviews.union(reviews).repartition(5)]
    (estimate,) = {approx_item_reviewers(df).first()["reviewers"] for df in variants}
    assert estimate == pytest.approx(400_000, rel=0.05)


def assert_within_bounds(rows: list[dict], counts: Counter, total: int) -> None:
    estimates = {row["term"]: row["term_count"] for row in rows}
    assert {row["total_terms"] for row in rows} == {total}
    assert estimates.keys() >= {term for term in counts if counts[term] >= 2e-4 * total}
    assert all(counts[term] >= 1e-4 * total for term in estimates)
    assert all(
        abs(counts[term] - estimates[term]) <= 5e-5 * total for term in estimates
    )


def test_frequent_terms_meet_error_bounds(spark, any_dir):
    stop_words = plain_python.stop_words(any_dir)
    counts = Counter(
        term
        for review in plain_python.read_reviews_with_text(any_dir)
        for term in plain_python.terms(
            review["reviewtext"], stop_words, with_pairs=True
        )
    )
    assert_within_bounds(
        collect_rows(text.approx_vocabulary(spark, any_dir)), counts, counts.total()
    )


def test_frequent_terms_meet_error_bounds_with_long_tail(spark):
    # Term k occurs 2k + 1 times, scattered among four million terms that occur once.
    df = spark.range(1_000_000)
    rare = [F.concat(F.lit(prefix), "id") for prefix in "abcd"]
    common = F.concat(F.lit("k"), F.floor(F.sqrt(F.col("id") * 7_919 % 1_000_000)))
    rows = collect_rows(
        approx_frequent_terms(df, F.concat_ws(" ", common, *rare), [], ngram_max=1)
    )
    assert_within_bounds(
        rows, Counter({f"k{k}": 2 * k + 1 for k in range(1_000)}), 5_000_000
    )


def test_empty_input_returns_no_frequent_terms(spark, empty_dir):
    assert text.approx_vocabulary(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_hashed_tfidf_matches_murmur3_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stop_words = plain_python.stop_words(data_dir)
    counts_by_review = {
        review["review_id"]: Counter(
            plain_python.murmur3(word.encode()) % 10_000
            for word in plain_python.tokenize_on_whitespace(
                review["reviewtext"], stop_words
            )
        )
        for review in plain_python.read_usable_reviews(data_dir)
    }
    doc_freq = Counter(
        bucket for counts in counts_by_review.values() for bucket in counts
    )
    idf = [
        math.log((len(counts_by_review) + 1) / (doc_freq[bucket] + 1))
        for bucket in range(10_000)
    ]

    assert_same_rows(
        collect_rows(text.idf_weights(spark, data_dir)),
        [
            {"bucket": n, "doc_freq": doc_freq[n], "idf": value}
            for n, value in enumerate(idf)
        ],
    )
    assert_same_rows(
        collect_rows(text.tfidf_hashed(spark, data_dir)),
        [
            {
                "review_id": review_id,
                "bucket": bucket,
                "tf": tf,
                "weight": tf * idf[bucket],
            }
            for review_id, counts in counts_by_review.items()
            for bucket, tf in counts.items()
        ],
    )


def test_reloaded_hashed_tfidf_transforms_new_text(spark, tmp_path):
    train_df = spark.createDataFrame([("the gem",), ("a chore",)], "clean_text string")
    save_model(spark, HashedTfidf.fit(train_df, ["the"]), str(tmp_path))
    test_df = spark.createDataFrame([("the gem gem",)], "clean_text string")
    vector = (
        load_model(spark, HashedTfidf, str(tmp_path))
        .transform(test_df)
        .first()["features"]
    )
    assert list(vector.indices) == [plain_python.murmur3(b"gem") % 10_000]
    assert list(vector.values) == pytest.approx([2 * math.log(3 / 2)])
