"""Test license detection against brute-force template matching."""

import pytest

from starsift.llm.license_templates import TEMPLATES
from starsift.llm.licenses import LSH_CONFIGS, scan_licenses
from tests.llm.brute_force import detect_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    replace_random_words,
    with_edge_cases,
    generate_text,
)

MIT_LICENSE_TEXT = TEMPLATES["MIT"][-1]


def get_licenses_by_doc(docs_df, **scan_kwargs) -> dict:
    return dict(
        scan_licenses(docs_df, **scan_kwargs).select("doc_id", "licenses").collect()
    )


@pytest.mark.parametrize("banding", LSH_CONFIGS)
def test_lsh_false_negative_rate_is_within_bound(banding):
    assert (1 - banding.similarity**banding.rows) ** banding.bands <= banding.miss


def test_detects_every_template_at_any_alignment_and_at_text_boundaries(spark):
    padded_templates = [
        f"{generate_text(1, words_before)} {template.upper()}\n{generate_text(2, words_after)}"
        for variants in TEMPLATES.values()
        for template in variants
        for words_before in range(7)
        for words_after in (0, 20)
    ]
    texts = dict(enumerate(padded_templates))
    expected = {
        doc_id: detect_licenses(text, TEMPLATES) for doc_id, text in texts.items()
    }
    assert {len(licenses) for licenses in expected.values()} == {1}
    assert get_licenses_by_doc(create_docs_from_texts(spark, texts)) == expected


def test_detection_of_edited_licenses_matches_brute_force(spark):
    texts = {
        n: f"{generate_text(n, n % 9)} {replace_random_words(MIT_LICENSE_TEXT, n, n % 7)} {generate_text(-n, 9)}"
        for n in range(140)
    }
    expected = {
        doc_id: detect_licenses(text, TEMPLATES) for doc_id, text in texts.items()
    }
    assert 60 < sum(map(len, expected.values())) < 120
    assert get_licenses_by_doc(create_docs_from_texts(spark, texts)) == expected


def test_ignores_scattered_shingles_and_matches_at_exact_threshold(spark):
    custom_templates = {"Own": ["one two three four five six seven"]}
    texts = {
        1: f"one two three four five {generate_text(1, 99)} four five six seven",
        2: custom_templates["Own"][0][4:],
    }
    assert get_licenses_by_doc(
        create_docs_from_texts(spark, texts), templates=custom_templates
    ) == {1: [], 2: ["Own"]}
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(create_docs_from_texts(spark, texts), {"Short": ["two words"]})


def test_handles_edge_cases_and_multiple_notices_at_end_of_long_text(spark):
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    texts[50] = generate_text(1, 50_000) + " CC BY-SA 4.0; all rights reserved"
    expected = dict.fromkeys([*texts, None], []) | {
        50: ["All-Rights-Reserved", "CC-BY-SA-4.0"]
    }
    assert (
        get_licenses_by_doc(with_edge_cases(create_docs_from_texts(spark, texts)))
        == expected
    )
    assert get_licenses_by_doc(create_docs_from_texts(spark, {})) == {}
