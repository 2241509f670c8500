"""Test term extraction in Python workers against extraction with built-in Spark functions."""

from collections import Counter

from pyspark.sql import functions as F

from starsift.functions.tokens import extract_terms
from starsift.operators.terms import count_terms, prepare_tokenizer_input


def test_ascii_text_skips_regex_and_terms_match_spark_functions(spark):
    ascii_texts = [b"Ab" + bytes([code]) + b"cD" for code in range(128)] + [b""]
    # The invalid UTF-8 sequences are synthetic test data.
    other_texts = ["ÉTÉ—Plot_1".encode(), b"ab\x80cd", b"ab cd\xc3", None]
    df = spark.createDataFrame(
        [(content,) for content in ascii_texts + other_texts], "content binary"
    )
    text = F.col("content").cast("string")
    assert df.filter(prepare_tokenizer_input(text) == text).count() == len(ascii_texts)
    expected = Counter(
        row[0] for row in df.select(F.explode(extract_terms(text, [], 2))).collect()
    )
    counts = (
        count_terms(df, text, [], 2).filter("term != ''").select("term", "term_count")
    )
    assert dict(counts.collect()) == expected
