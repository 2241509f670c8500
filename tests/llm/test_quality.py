"""Test quality counts against a Python reference, plus rule results and the physical plan."""

import random
import re

import pytest

from starsift.llm.quality import QualityRule, apply_quality_rules
from tests.llm.brute_force import compute_quality_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    with_edge_cases,
    generate_text,
)
from tests.support import get_physical_plan, collect_rows

LINES = [
    f"The {generate_text(seed, 4)} of {generate_text(-seed, 3)} and"
    for seed in range(1, 11)
]


def test_counts_match_reference_for_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "\n", "#\r\n"], k=size)) for size in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 5,
        "a " * 6,
        generate_text(1, 40_000) + " " + generate_text(1, 9),
    ]
    rows = collect_rows(
        apply_quality_rules(
            with_edge_cases(create_docs_from_texts(spark, dict(enumerate(texts))))
        )
    )
    assert len(rows) == 2 * len(texts) + 2
    for row in rows:
        assert compute_quality_counts(row["text"]).items() <= row.items()
        assert row["kept"] == (not row["failed_rules"]) and row["fields"] == "extra"


def test_each_violation_fails_only_the_matching_rule(spark):
    expected_failures = {
        "\n".join(LINES): [],
        "the short one": ["n_words"],
        "\n".join(f"{line} {'long' * 20}" for line in LINES): ["mean_word_length"],
        "\n".join(f"{line}###" for line in LINES): ["symbol_ratio"],
        generate_text(1, 100): ["stop_word_ratio"],
        " ".join(LINES + LINES[:3]): ["repeat_word_ratio"],
        "\n".join(LINES).upper(): ["capital_ratio"],
        "\n".join(f"{line}\nhome" for line in LINES): ["dup_line_ratio"],
        "\n".join(f"  - {line}" for line in LINES): ["bullet_line_ratio"],
        "\n".join(f"{line}... \r" for line in LINES): ["ellipsis_line_ratio"],
    }
    result_df = apply_quality_rules(
        create_docs_from_texts(spark, dict(enumerate(expected_failures)))
    )
    assert dict(result_df.select("text", "failed_rules").collect()) == expected_failures


def test_bounds_are_inclusive_and_rules_are_configurable(spark):
    docs_df = create_docs_from_texts(spark, {1: "# " + "a " * 9, 2: "# " + "a " * 8})
    result_df = apply_quality_rules(
        docs_df, [QualityRule("symbol_ratio", high=0.1)], stop_words=[]
    )
    assert dict(result_df.select("doc_id", "kept").collect()) == {1: True, 2: False}
    assert apply_quality_rules(docs_df, []).filter("kept").count() == 2
    with pytest.raises(ValueError, match="Unknown measure"):
        QualityRule("charm")


def test_physical_plan_is_a_projection_that_splits_each_text_once(spark, tiny_dir):
    plan = get_physical_plan(
        apply_quality_rules(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Generate|Python|Arrow", plan)
    assert plan.count("split(") == 1


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(create_docs_from_texts(spark, {})).isEmpty()
