"""Test URL rules, and the character n-gram models against a reference. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from starsift.llm.frames import hash_fraction
from starsift.llm.queries import URL_RULES
from starsift.llm.urls import ALLOW, BLOCK, CALIBRATION_FRACTION, UrlRule, filter_urls
from tests.llm.brute_force import fit_witten_bell
from tests.llm.corpora import generate_text, with_conflicting_columns

RULES = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]


def create_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_article_url(host: str, seed: int) -> str:
    return f"https://{host}/wiki/" + generate_text(seed, 3).replace(" ", "_")


def make_spam_url(host: str, seed: int) -> str:
    return f"https://{host}/win-{generate_text(seed, 1, 'xx zz 77 q9')}?ref={seed**3}😀"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/a?b/#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "://org/fr/x://y": ("org", "/fr/x://y", "org/fr/", ALLOW),
        "http://Ä.example.com/de/\nx": (
            "Ä.example.com",
            "/de/\nx",
            "example.com/de/",
            BLOCK,
        ),
        "http://a.net?x=/y": ("a.net", "", None),
        "http://a.internet/": ("a.internet", "/", None),
        "http://a.net:80/" + "x" * 50_000: ("a.net:80", "/" + "x" * 50_000, None),
        "example.org/fr/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    pages_df = create_pages_df(spark, cases)
    edge_case_df = pages_df.union(pages_df).union(
        pages_df.withColumn("page_id", F.lit(None))
    )
    rows = filter_urls(with_conflicting_columns(edge_case_df), URL_RULES).collect()
    assert len(rows) == 3 * len(cases)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(cases[row.url])
        ] == cases[row.url]
        assert row.verdict in (ALLOW, BLOCK) and 0 <= row.probability <= 1


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("order", [1, 4])
def test_unmatched_urls_are_classified_by_ngram_model(spark, order):
    allowed_urls = [make_article_url("good.test", n) for n in range(80)]
    blocked_urls = [make_spam_url("bad.test", n) for n in range(50)]
    unmatched_urls = {make_article_url("new.test", n): ALLOW for n in range(100, 120)}
    unmatched_urls |= {make_spam_url("new.test", n): BLOCK for n in range(100, 120)}
    pages_df = create_pages_df(spark, [*allowed_urls, *blocked_urls, *unmatched_urls])
    rows = filter_urls(pages_df, RULES, order).collect()
    assert {row.url: row.verdict for row in rows if row.rule is None} == unmatched_urls

    train_urls = {
        row.url
        for row in pages_df.filter(
            hash_fraction("url") >= CALIBRATION_FRACTION
        ).collect()
    }
    allow_model, block_model = (
        fit_witten_bell(train_urls.intersection(urls), order)
        for urls in (allowed_urls, blocked_urls)
    )
    for row in rows:
        assert row.log_ratio == pytest.approx(
            allow_model(row.url) - block_model(row.url), abs=1e-7
        )


def test_block_rule_wins_ties_and_single_class_model_allows_unmatched_urls(spark):
    pages_df = create_pages_df(
        spark, [make_spam_url("bad.test", 1), make_spam_url("new.test", 1)]
    )
    rows = sorted(filter_urls(pages_df, [UrlRule(ALLOW, "bad.test"), *RULES]).collect())
    assert [(row.verdict, row.probability) for row in rows] == [
        (BLOCK, 0.5),
        (ALLOW, 0.5),
    ]


def test_handles_empty_pages_and_rules(spark):
    assert filter_urls(create_pages_df(spark, []), []).isEmpty()
