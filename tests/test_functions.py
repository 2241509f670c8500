"""Tests for column functions against manually verified values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starsift.functions import dates, numbers, ratings, text, tokens, votes

NAN, INFINITY = float("nan"), float("inf")

STRING_CASES = {
    votes.helpful_ratio: {
        "[3, 4]": 0.75,
        "[5, 2]": 2.5,
        "[0, 0]": 0.0,
        "x [1, 2] [7, 9]": 0.5,
        "[1,2]": 0.0,
        "[٣, ٤]": 0.0,
        "[99999999999, 2]": None,
        "[1, 99999999999]": 0.0,
        None: 0.0,
    },
    text.normalize_text: {
        "It's <b>GOOD</b>!": "its bgoodb",
        "Café_2?\n": "caf2\n",
        None: "",
    },
    text.strip_markup: {
        "It's <b>GOOD</b>!": "it s good ",
        "a<br\n/>b<>c": "abc",
        "1 < 2 > 0 < 3": "1  0   3",
        "$1 \\ 😀": " 1    ",
        None: None,
    },
    text.strip_markup_spaced: {
        "a<br/>b": "a b",
        "a<>b": "a  b",
        "É_<$1": " _  1",
        "": "",
        None: None,
    },
    text.word_count: {"": 1, " a \t\nb ": 4, None: None},
    dates.review_month: {
        "05 5, 2014": 5,
        "2 29, 2012": 2,
        "02 29, 2013": None,
        "06 7, 13": None,
    },
    numbers.parse_decimal: {
        " 4.5 ": 4.5,
        "-.5e1": -5.0,
        "5d": None,
        "NaN": None,
        "1e999": None,
    },
    numbers.parse_whole: {
        " +007 ": 7,
        "1.0": None,
        "\t1": None,
        "9223372036854775808": None,
    },
    tokens.whitespace_words: {" a  b  ": ["", "a", "", "b"], "": [""], " \n": []},
    tokens.word_tokens: {
        "A café<br/>x_1 4.5": ["café", "br", "x_1"],
        "e\u0301t": [],
        None: None,
    },
}
DOUBLE_CASES = {
    ratings.star_rating: {
        3.9: 3,
        -0.5: 0,
        3e9: None,
        NAN: None,
        INFINITY: None,
        None: None,
    },
    ratings.sentiment: {3.9: 0, 4.0: 1, 6.0: 1, NAN: 0, INFINITY: 0, None: 0},
    ratings.is_extreme_rating: {1.0: 1, 5.0: 1, 5.5: 0, NAN: 0, None: 0},
    numbers.finite: {1.5: 1.5, NAN: None, INFINITY: None, -INFINITY: None},
}


def apply(spark, function, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    "function", STRING_CASES, ids=lambda function: function.__name__
)
def test_string_column_functions(spark, function):
    cases = STRING_CASES[function]
    assert apply(spark, function, cases, "string") == list(cases.values())


@pytest.mark.parametrize(
    "function", DOUBLE_CASES, ids=lambda function: function.__name__
)
def test_double_column_functions(spark, function):
    cases = DOUBLE_CASES[function]
    assert apply(spark, function, cases, "double") == list(cases.values())


def test_epoch_to_date_returns_utc_date(spark):
    cases = {
        -1: dt.date(1969, 12, 31),
        1420070399: dt.date(2014, 12, 31),
        2**62: None,
        None: None,
    }
    assert apply(spark, dates.epoch_to_date, cases, "bigint") == list(cases.values())


def test_hour_start_ignores_session_time_zone_dst_gap(spark):
    actual = apply(
        spark, dates.hour_start, [dt.datetime(2015, 3, 8, 2, 59)], "timestamp_ntz"
    )
    assert actual == [dt.datetime(2015, 3, 8, 2)]


def test_rounds_ties_to_even(spark):
    rounded = apply(
        spark, lambda x: numbers.round_half_even(x, 3), [4.0625, 4.1875], "double"
    )
    assert rounded == [4.062, 4.188]


def test_builds_bigrams_after_stop_word_removal(spark):
    actual = apply(
        spark,
        lambda x: tokens.extract_terms(x, ["the"], 2),
        ["Aa the bb aa", ""],
        "string",
    )
    assert actual == [["aa", "bb", "aa", "aa bb", "bb aa"], []]


@pytest.mark.parametrize("clean", [text.strip_markup, text.strip_markup_spaced])
def test_strip_markup_scales_to_millions_of_unclosed_tags(spark, clean):
    assert apply(spark, clean, ["<" * 2_000_000], "string") == [" " * 2_000_000]
