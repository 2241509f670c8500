"""Test the offset model against a direct ridge solve and recommendations against brute force."""

import math
from collections import Counter, defaultdict
from itertools import permutations
from statistics import fmean

import numpy as np
import pytest

from starsift.errors import ConvergenceError
from starsift.inference.recommend import recommend_items
from starsift.models.offset_solver import OffsetSolver
from starsift.models.offsets import OffsetModel, filter_valid_ratings
from starsift.operators.similarity import similar_items
from starsift.plans.recommender import on_scale, run_recommender_training
from starsift.queries import inputs, recommendations
from tests.plain_python import is_finite
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    read_report,
    read_rows,
    collect_rows,
)


def assert_matches_ridge_solution(result, reviews: list[dict]) -> None:
    valid_ratings = [
        (("reviewer", row["reviewerid"]), ("item", row["asin"]), row["overall"])
        for row in reviews
        if is_finite(row["overall"]) and None not in (row["reviewerid"], row["asin"])
    ]
    counts = Counter(node for *nodes, _ in valid_ratings for node in nodes)
    index = {node: i for i, node in enumerate(counts)}
    mean = fmean(row[2] for row in valid_ratings)
    matrix = 5.0 * np.eye(len(index))
    target = np.zeros(len(index))
    for *nodes, rating in valid_ratings:
        pair = [index[node] for node in nodes]
        matrix[np.ix_(pair, pair)] += 1
        target[pair] += rating - mean
    expected = dict(zip(index, mean + np.linalg.solve(matrix, target)))

    rows = {(row["entity"], row["entity_key"]): row for row in collect_rows(result)}
    assert {node: row["review_count"] for node, row in rows.items()} == counts
    assert {n: row["adjusted_rating"] for n, row in rows.items()} == pytest.approx(
        expected, abs=1e-4
    )


def recommend_brute_force(
    reviews: list[dict], model: OffsetModel, top_k: int
) -> list[dict]:
    user_bias = dict(model.leniency().collect())
    item_bias = dict(model.quality().collect())
    ranking = sorted(item_bias, key=lambda asin: (-item_bias[asin], asin))
    seen_items = defaultdict(set)
    for row in reviews:
        seen_items[row["reviewerid"]].add(row["asin"])
    return [
        {
            "reviewerid": user,
            "place": rank,
            "asin": asin,
            "predicted_rating": np.clip(
                model.mean + user_bias.get(user, 0) + item_bias[asin], 1, 5
            ),
        }
        for user in seen_items.keys() - {None}
        for rank, asin in enumerate(
            [a for a in ranking if a not in seen_items[user]][:top_k], 1
        )
    ]


def test_adjusted_ratings_match_ridge_solution(spark, any_dir):
    result = recommendations.adjusted_rating_profiles(spark, any_dir)
    assert_matches_ridge_solution(result, read_rows(any_dir, "reviews"))


def test_fit_converges_with_dense_disconnected_components_and_hot_item(spark):
    reviews = [
        {
            "reviewerid": f"{group}-{n % 3}",
            "asin": f"{group}-{n % (group + 1)}",
            "overall": 1.0 + group,
        }
        for group in range(5)
        for n in range(4_000)
    ] + [
        {"reviewerid": f"fan {n}", "asin": "HOT", "overall": 1.0 + n % 5}
        for n in range(1_000)
    ]
    model = OffsetModel.fit(filter_valid_ratings(create_df(spark, "reviews", reviews)))
    assert_matches_ridge_solution(model.adjusted_ratings(), reviews)


def test_fit_raises_when_solver_does_not_converge(spark, tiny_dir):
    with pytest.raises(ConvergenceError):
        OffsetModel.fit(
            filter_valid_ratings(inputs.reviews(spark, tiny_dir)),
            OffsetSolver(max_iterations=1),
        )


def test_recommender_beats_mean_baseline_and_can_be_reloaded(spark, data_dir, tmp_path):
    predictions = run_recommender_training(
        inputs.reviews(spark, data_dir), str(tmp_path)
    )
    rows = collect_rows(predictions)
    train_mean = fmean(row["overall"] for row in rows if row["split"] == "train")
    test_rows = [row for row in rows if row["split"] == "test"]
    rmse = math.sqrt(
        fmean((row["overall"] - row["prediction"]) ** 2 for row in test_rows)
    )
    assert rmse <= 0.95 * math.sqrt(
        fmean((row["overall"] - train_mean) ** 2 for row in test_rows)
    )
    assert read_report(tmp_path)["test_rmse"] == pytest.approx(rmse)
    reloaded = OffsetModel.load(spark, str(tmp_path / "model"))
    assert_same_rows(
        collect_rows(reloaded.predict(predictions.drop("prediction"))), rows
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_reviews_of_same_user_item_pair_share_split_and_prediction(spark, awkward_dir):
    rows = collect_rows(recommendations.train_rating_recommender(spark, awkward_dir))
    assert sorted(row["review_id"] for row in rows) == sorted(
        row["review_id"]
        for row in read_rows(awkward_dir, "reviews")
        if 1 <= (row["overall"] or 0) <= 5
        and None not in (row["reviewerid"], row["asin"])
    )
    outcomes = {
        (row["reviewerid"], row["asin"], row["split"], row["prediction"])
        for row in rows
    }
    assert len(outcomes) == len({outcome[:2] for outcome in outcomes})
    assert all(1 <= row["prediction"] <= 5 for row in rows)


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_recommendations_match_brute_force(spark, any_dir, request, joins):
    request.getfixturevalue(joins)
    reviews = inputs.reviews(spark, any_dir)
    model = OffsetModel.fit(on_scale(reviews))
    expected = recommend_brute_force(read_rows(any_dir, "reviews"), model, 10)
    assert_same_rows(collect_rows(recommend_items(reviews, model)), expected)


def test_recommends_remaining_unseen_items_to_heavy_users(spark):
    items_by_user = {
        "all": range(200),
        "all but four": range(4, 200),
        "most": [n for n in range(200) if n % 13],
    }
    reviews = [
        {"review_id": n, "reviewerid": user, "asin": f"{n:03}", "overall": 1.0 + n % 5}
        for user, item_ids in items_by_user.items()
        for n in item_ids
    ] + [{"review_id": 0, "reviewerid": "no item", "asin": None, "overall": None}]
    reviews_df = create_df(spark, "reviews", reviews)
    model = OffsetModel.fit(on_scale(reviews_df))
    for top_k in (1, 10):
        expected = recommend_brute_force(reviews, model, top_k)
        assert_same_rows(
            collect_rows(recommend_items(reviews_df, model, top_k)), expected
        )


@pytest.mark.parametrize(
    "query",
    [
        recommendations.adjusted_rating_profiles,
        recommendations.train_rating_recommender,
        recommendations.recommend_items,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("bounds", [{}, {"block_items": 5, "task_pairs": 300}])
def test_similar_items_are_exact_without_shuffling_every_pair(spark, bounds):
    likes = np.random.default_rng(5).random((40, 45)) < 0.15
    # Include a user who likes nearly every item, an item liked by every user, and tied items.
    likes[0, 3:], likes[:, 0], likes[:, 35:] = True, True, (np.arange(40) < 3)[:, None]
    users_by_item = {
        f"I{item}": set(np.flatnonzero(user_mask))
        for item, user_mask in enumerate(likes.T)
    }
    neighbours = defaultdict(list)
    for asin, other in permutations(users_by_item, 2):
        if (overlap := len(users_by_item[asin] & users_by_item[other])) >= 2:
            similarity = overlap / math.sqrt(
                len(users_by_item[asin]) * len(users_by_item[other])
            )
            neighbours[asin].append((-round(similarity, 9), other, overlap, similarity))
    expected = [
        (asin, rank, *candidate[1:])
        for asin, candidates in neighbours.items()
        for rank, candidate in enumerate(sorted(candidates)[:3], 1)
    ]
    ratings = [
        {"reviewerid": f"U{user}", "asin": asin, "overall": 5.0}
        for asin, users in users_by_item.items()
        for user in users
    ]
    result = similar_items(create_df(spark, "reader_ratings", ratings), 3, **bounds)
    assert "partial_count" not in get_physical_plan(result)
    assert sorted(result.collect()) == sorted(expected)
