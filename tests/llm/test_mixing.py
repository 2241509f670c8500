"""Test source mix targets against a reference implementation, and systematic sampling bounds."""

import math
from collections import Counter
from itertools import cycle

import pytest

from starsift.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights
from starsift.runtime import configured
from tests.llm.brute_force import compute_mix_targets, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, with_edge_cases, create_docs_df

SOURCES = {
    "B": 3,
    "a": 600,
    "b": 90,
    "c": 40,
    "é": 25,
    "😀": 200,
    "\uffff": 9,
    None: 30,
}
ROWS = [
    {"source": source, "text": "word " * (1 + n**2 % 97)}
    for source, count in SOURCES.items()
    for n in range(count)
]
ROWS += [{"source": "b", "text": text} for text in EDGE_CASE_TEXTS] + [
    {"source": "wordless"}
]
ROWS = [row | {"doc_id": doc_id} for doc_id, row in enumerate(ROWS)]


def assert_meets_targets(plan, weights, fraction=1.0) -> None:
    source_sizes = Counter()
    for row in ROWS:
        source_sizes[row["source"]] += len(split_words(row.get("text")))
    assert sorted(row.doc_id for row in plan) == list(range(len(ROWS)))
    for source, target in compute_mix_targets(source_sizes, weights, fraction).items():
        source_rows = [row for row in plan if row.source == source]
        sampling_rate = target / (source_sizes[source] or 1)
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            row.copies in {math.floor(sampling_rate), math.ceil(sampling_rate)}
            for row in source_rows
            if row.size
        )
        assert not any(row.copies for row in source_rows if not row.size)
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


@pytest.mark.usefixtures("no_broadcasts")
def test_redistributes_excess_from_capped_sources_regardless_of_partitioning(spark):
    docs_df = create_docs_df(spark, ROWS)
    weight_fn = cyclic_weights([5, 2, 1])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = plan_mix(docs_df, weight_fn).collect()
    source_names = [*sorted({row["source"] for row in ROWS} - {None}), None]
    assert_meets_targets(plan, dict(zip(source_names, cycle([5, 2, 1]))))
    assert sorted(plan_mix(with_edge_cases(docs_df), weight_fn).collect()) == sorted(
        plan
    )


def test_named_weights_with_feasible_and_infeasible_budgets(spark):
    weights = {"a": 0.1, None: 0.9}
    for fraction in (0.05, 9):
        plan = plan_mix(
            create_docs_df(spark, ROWS), named_weights(weights), fraction
        ).collect()
        assert_meets_targets(plan, Counter(weights), fraction)


def test_mix_replicates_rows_as_planned_and_depends_on_seed(spark):
    docs_df = with_edge_cases(create_docs_df(spark, ROWS))
    weight_fn = named_weights({}, others=1)
    mixed_df = mix_sources(docs_df, weight_fn)
    actual_copies = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.columns == docs_df.columns
    for seed in (42, 43):
        plan = plan_mix(docs_df, weight_fn, seed=seed).collect()
        planned_copies = Counter({row.doc_id: row.copies for row in plan})
        assert (actual_copies == planned_copies) == (seed == 42)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(create_docs_df(spark, []), cyclic_weights([1])).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        named_weights({"a": -1})
