"""Test language identification on synthetic languages, and Viterbi against brute force."""

from itertools import product

import numpy as np
import pytest

from starsift.llm.languages import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    viterbi,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    with_edge_cases,
    generate_text,
    create_docs_df,
)

SYLLABLES = {
    "north": "sk ur fj ol gr im th ør",
    "south": "ca mi ña lo be za qui te",
    "east": "да ко ри ну ле ми жа ст",
}


def generate_language_text(lang: str, seed: int, num_words: int) -> str:
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        {"text": generate_language_text(lang, n, 40), "lang": lang}
        for lang in SYLLABLES
        for n in range(40)
    ]
    rows += [
        {"lang": "silent"},
        {"text": "123", "lang": "digits"},
        {"text": "unlabelled"},
    ]
    return LanguageModel.fit(
        with_edge_cases(create_docs_df(spark, rows)), rows_per_language=50
    )


@pytest.mark.parametrize("penalty", [0.0, 1.0, 50.0])
def test_viterbi_matches_brute_force(penalty):
    lengths = np.array([3, 0, 6, 1, 6, 2, 0])
    scores = np.random.default_rng(0).normal(size=(3, lengths.sum()))
    split_indices = np.cumsum(lengths)[:-1]
    paths = np.split(viterbi(scores, lengths, penalty), split_indices)
    for doc_scores, actual_path in zip(np.split(scores, split_indices, axis=1), paths):
        path_scores = {
            path: doc_scores[list(path), range(len(path))].sum()
            - penalty * (np.diff(path) != 0).sum()
            for path in product(range(3), repeat=len(actual_path))
        }
        assert tuple(actual_path) == max(path_scores, key=path_scores.get)


def test_identifies_language_of_unseen_texts_ignoring_case(spark, model):
    langs = list(SYLLABLES) * 20
    texts = {
        n: generate_language_text(lang, 100 + n, 1 + n).upper() + "!"
        for n, lang in enumerate(langs)
    }
    rows = sorted(
        identify_languages(create_docs_from_texts(spark, texts), model).collect()
    )
    assert model.languages == ("east", "north", "south")
    assert [row.lang_pred for row in rows] == langs and min(
        row.score for row in rows
    ) > 0.9


def test_spans_split_on_language_and_script_changes_but_not_loanwords(spark, model):
    segments = zip(
        ["north", "south", "north", "south", "east", "south"], [20_000, 1, 9, 12, 1, 8]
    )
    text = "\n".join(
        generate_language_text(lang, 200 + num_words, num_words)
        for lang, num_words in segments
    )
    row = identify_languages(create_docs_from_texts(spark, {1: text}), model).first()
    spans = [
        (0, 20_010, "north"),
        (20_010, 12, "south"),
        (20_022, 1, "east"),
        (20_023, 8, "south"),
    ]
    assert (row.lang_pred, row.spans) == ("north", spans) and 0.99 < row.score < 1


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_edge_cases(
        create_docs_from_texts(
            spark, dict(enumerate([*EDGE_CASE_TEXTS, "未知 の 文字"]))
        )
    )
    rows = identify_languages(docs_df, model).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_filter_keeps_only_documents_with_a_dominant_known_language(spark, model):
    texts = {
        1: f"{generate_language_text('south', 1, 30)} {generate_language_text('east', 1, 10)}",
        2: "未知 の 文字",
        3: None,
    }
    texts[4] = (
        f"{generate_language_text('south', 1, 30)} {generate_language_text('north', 1, 30)}"
    )
    docs_df = with_edge_cases(create_docs_from_texts(spark, texts)).filter(
        "doc_id IS NOT NULL"
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert (
        filtered_df.select("doc_id", "lang", "score").collect()
        == [(1, "south", "extra")] * 2
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(create_docs_df(spark, []))
    assert (
        identify_languages(create_docs_from_texts(spark, {1: "words"}), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(create_docs_from_texts(spark, {}), empty_model).isEmpty()
