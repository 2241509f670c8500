"""The ready-made corpus queries on the generated tables."""

import re
import zlib
from collections import Counter
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from tokenizers import Tokenizer

from starsift.llm import queries, queries_sql
from starsift.llm.license_templates import TEMPLATES
from tests.llm import brute_force
from tests.support import assert_matches_sql, get_physical_plan, read_rows, run_sql

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.WORDS_AFTER_SUBSTRING_DEDUP,
    queries.quality_verdicts: queries_sql.QUALITY_COUNTS,
    queries.source_mix: queries_sql.SOURCE_TARGETS,
    queries.url_verdicts: queries_sql.URL_RULE_MATCHES,
}


def column(data_dir: str, table: str, name: str) -> dict:
    return {next(iter(row.values())): row[name] for row in read_rows(data_dir, table)}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_the_columns_that_sql_can_state(spark, tiny_dir, query):
    stated = run_sql(tiny_dir, SQL_BY_QUERY[query]).column_names
    assert_matches_sql(
        query(spark, tiny_dir).select(*stated), tiny_dir, SQL_BY_QUERY[query]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.license_notices,
        queries.quality_verdicts,
        queries.source_mix,
        queries.url_verdicts,
    ],
    ids=lambda query: query.__name__,
)
def test_the_sql_only_operators_run_no_python_in_any_step(
    spark, tiny_dir, query, monkeypatch
):
    frame_type, plans = type(spark.range(0)), []
    checkpoint = frame_type.checkpoint

    def note_plan(frame):
        plans.append(get_physical_plan(frame))
        return checkpoint(frame)

    monkeypatch.setattr(frame_type, "checkpoint", note_plan)
    plans.append(get_physical_plan(query(spark, tiny_dir)))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_pieces_match_the_tokenizer_and_leave_little_padding(spark, data_dir):
    texts = column(data_dir, "documents", "text")
    pieces = queries.packed_pieces(spark, data_dir)
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {
        doc_id: np.array([*one.ids, 1], "<u4") for doc_id, one in zip(texts, encoded)
    }
    filled = Counter()
    for row in pieces.orderBy("offset").collect():
        own = ids[row.doc_id]
        assert row.ids_crc32 == zlib.crc32(
            own[row.start : row.start + row.length].tobytes()
        )
        assert (row.doc_tokens, row.offset) == (len(own), filled[row.sequence_id])
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 2_048
    assert sum(map(len, ids.values())) == filled.total() > 0.99 * 2_048 * len(filled)


def test_licenses_equal_a_search_for_every_template(spark, data_dir):
    texts = column(data_dir, "documents", "text")
    found = dict(
        queries.license_notices(spark, data_dir).select("doc_id", "licenses").collect()
    )
    assert found == {
        key: brute_force.detect_licenses(text, TEMPLATES) for key, text in texts.items()
    }
    assert any(found.values())


def test_jaccard_groups_equal_comparing_every_pair(spark, tiny_dir):
    rows = queries.jaccard_duplicates(spark, tiny_dir).collect()
    expected = brute_force.jaccard_groups(
        column(tiny_dir, "documents", "text"), 4, "0.85"
    )
    assert {
        row.doc_id: (row.n_shingles, row.n_links, row.component_id) for row in rows
    } == expected


def test_cosine_groups_equal_comparing_every_pair(spark, tiny_dir):
    rows = queries.embedding_duplicates(spark, tiny_dir).collect()
    expected = brute_force.cosine_groups(
        column(tiny_dir, "embeddings", "embedding"), 0.95
    )
    assert {row.vec_id: (row.n_links, row.component_id) for row in rows} == expected


def test_quality_verdicts_agree_with_the_labels(spark, data_dir):
    quality = column(data_dir, "labels", "quality")
    rows = queries.quality_verdicts(spark, data_dir).collect()
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        fmean(row.kept == quality[row.doc_id] for row in rows if row.doc_id in quality)
        > 0.95
    )


def test_held_out_languages_are_recognised(spark, data_dir):
    langs = column(data_dir, "documents", "lang")
    rows = queries.language_labels(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        fmean(row.lang_pred == langs[row.doc_id] for row in rows if row.held_out) > 0.98
    )


def test_held_out_toxic_texts_are_recognised(spark, data_dir):
    larger_dir = str(Path(data_dir).with_name("sf0.1"))
    toxic = column(larger_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    outcomes = Counter(
        (toxic.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert outcomes[1, 1] > 4 * (outcomes[1, 0] + outcomes[0, 1])
