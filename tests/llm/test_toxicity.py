"""Test the CNN toxicity classifier and its calibration. The toxic terms are made-up words."""

from dataclasses import astuple, fields, replace

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.text_cnn import TrainingConfig, TextCnn, encode, sigmoid
from starsift.llm.toxicity import fit_language_thresholds, score_toxicity, train_network
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    with_edge_cases,
    generate_text,
)


def create_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, toxic int")


def generate_comment(seed: int) -> str:
    insult = ["Grumph!", "snarkle,", "BLORF"][seed % 3] if seed % 4 == 0 else ""
    return f"{generate_text(seed, seed % 40)} {insult} {generate_text(-seed, 30)}"


@pytest.mark.parametrize("name", [field.name for field in fields(TextCnn)])
def test_gradient_matches_finite_differences(name):
    rng = np.random.default_rng(0)
    initial_network = TextCnn.untrained(np.random.default_rng(1))
    network = TextCnn(
        *(0.3 * rng.normal(size=weights.shape) for weights in astuple(initial_network))
    )
    network = replace(network, filters=network.filters * (initial_network.filters != 0))
    batch = encode(pa.array([generate_text(1, 9), "", generate_text(2, 30)]))
    labels = np.array([1, 0, 0])
    weights = getattr(network, name)
    delta = 1e-7 * rng.normal(size=weights.shape) * (weights != 0)

    def compute_loss(perturbed_weights: np.ndarray) -> float:
        logits = replace(network, **{name: perturbed_weights}).log_odds(*batch)
        return -np.log(sigmoid(np.where(labels, logits, -logits))).mean()

    embedding_indices, embedding_grads, layer_grads = network.gradients(*batch, labels)
    grads_by_name = dict(
        zip(["filters", "filter_bias", "output", "output_bias"], layer_grads)
    )
    loss_change = (
        embedding_grads * delta[embedding_indices]
        if name == "table"
        else grads_by_name[name] * delta
    ).sum()
    assert loss_change == pytest.approx(
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2, rel=1e-4
    )


def test_wide_filters_learn_toxic_phrase_made_of_benign_words():
    labels = np.arange(600) % 2
    templates = ["{} sour {} plum ok", "{} {} sour plum ok"]
    texts = [
        templates[label].format(generate_text(n, 2), generate_text(-n, 3))
        for n, label in enumerate(labels)
    ]
    features, offsets = encode(pa.array(texts[:400]))
    config = TrainingConfig(min_steps=600, embedding_rate=0.5)
    network = TextCnn.fit(np.split(features, offsets[1:], axis=1), labels[:400], config)
    assert (
        (network.log_odds(*encode(pa.array(texts[400:]))) > 0) == labels[400:]
    ).mean() > 0.95


@pytest.mark.parametrize("seed", range(4))
def test_learns_minority_class_from_word_stem_across_seeds(seed):
    labels = (np.arange(900) % 15 == 0).astype(int)
    texts = [
        generate_text(n, 150) + f" grumphish{n}" * label
        for n, label in enumerate(labels)
    ]
    features, offsets = encode(pa.array(texts[:600]))
    network = TextCnn.fit(
        np.split(features, offsets[1:], axis=1), labels[:600], TrainingConfig(seed=seed)
    )
    assert (
        (network.log_odds(*encode(pa.array(texts[600:]))) > 0) == labels[600:]
    ).mean() > 0.99


def test_scores_depend_only_on_words_for_unlabelled_edge_case_and_long_texts(spark):
    texts = {doc_id: generate_comment(doc_id) for doc_id in range(700)}
    texts |= {
        800: generate_text(1, 40_000) + " blorf",
        801: generate_text(1, 40_000),
        804: texts[4],
    }
    texts |= {901 + 4 * n: text for n, text in enumerate(EDGE_CASE_TEXTS)}
    labels = [
        *((n, int(n % 4 == 0)) for n in range(500)),
        (4, 0),
        (5, None),
        (None, 1),
        (9_999, 1),
    ]
    rows = score_toxicity(
        with_edge_cases(create_docs_from_texts(spark, texts)),
        create_labels_df(spark, labels),
    ).collect()
    assert len(rows) == 2 * len(texts) + 2
    assert {row.doc_id for row in rows if row.is_toxic} == {
        n for n in texts if n % 4 == 0
    }
    assert all(
        0 <= row.score <= 1 and row.is_toxic == (row.score >= row.threshold)
        for row in rows
    )
    scores = {row.doc_id: row.score for row in rows}
    assert (scores[4], scores[901]) == pytest.approx(
        (scores[804], scores[905]), rel=1e-5
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    docs_df = create_docs_from_texts(
        spark, {doc_id: f"word{doc_id:02} " * 10 for doc_id in range(100)}
    )
    labels_df = create_labels_df(
        spark, ((doc_id, int(doc_id < 10)) for doc_id in range(100))
    )
    monkeypatch.setattr(
        TextCnn, "fit", lambda x, y, _: (np.hstack(x).tolist(), y.tolist())
    )
    assert (
        sorted(train_network(docs_df, labels_df, rows_per_class=15)[1])
        == [0] * 15 + [1] * 10
    )
    single_partition_sample, multi_partition_sample = (
        train_network(docs_df.repartition(n), labels_df, max_bytes=700) for n in (1, 4)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample[1]) == 10
    )


def test_per_language_thresholds_separate_classes(spark):
    scores_by_lang = {
        "low": (0.1, 0.205),
        "high": (0.805, 0.9),
        "wide": (0.1, 0.9),
        None: (0.605, 1.0),
    }
    rows = [
        (lang, toxic, class_scores[toxic])
        for lang, class_scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 3
    holdout_df = spark.createDataFrame(
        [*rows, ("rare", 1, 0.1)], ["lang", "toxic", "score"]
    )
    thresholds = dict(fit_language_thresholds(holdout_df, min_examples=3).collect())
    assert thresholds == {"low": 0.2, "high": 0.81, "wide": 0.5, None: 0.61}


def test_handles_empty_labels_or_documents(spark):
    assert (
        score_toxicity(
            create_docs_from_texts(spark, {1: "text"}), create_labels_df(spark, [])
        )
        .first()
        .score
        == 0.5
    )
    assert score_toxicity(
        create_docs_from_texts(spark, {}), create_labels_df(spark, [(1, 1)])
    ).isEmpty()
