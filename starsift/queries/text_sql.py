"""DuckDB reference SQL for :mod:`starsift.queries.text`."""

from starsift.queries.shared_sql import (
    DISTINCT_REQUESTS,
    STOP_LIST,
    USABLE,
    WITH_TEXT,
    tokenize_sql,
)

_UNIGRAMS_AND_BIGRAMS = "kept || pairs"


def _vocabulary_sql(
    source: str, terms_expr: str, min_doc_freq: int, max_features: int
) -> str:
    return f"""(
        SELECT term, count(*) AS term_count, count(DISTINCT review_id) AS doc_freq,
            ln(((SELECT count(*) FROM {source}) + 1) / (doc_freq + 1)) + 1 AS idf
        FROM (SELECT review_id, unnest({terms_expr}) AS term FROM {tokenize_sql(source, "reviewtext")})
        GROUP BY term
        HAVING doc_freq >= {min_doc_freq}
        ORDER BY term_count DESC, term
        LIMIT {max_features}
    )"""


_RATING_VOCABULARY = _vocabulary_sql(USABLE, _UNIGRAMS_AND_BIGRAMS, 2, 5000)


def _normalized_tfidf_sql(source: str, key: str, text_expr: str) -> str:
    return f"""
    SELECT {key}, term, tf::INTEGER AS tf,
        tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY {key})) AS weight
    FROM (
        SELECT {key}, term, count(*) AS tf
        FROM (SELECT {key}, unnest({_UNIGRAMS_AND_BIGRAMS}) AS term FROM {tokenize_sql(source, text_expr)})
        GROUP BY ALL
    )
    JOIN {_RATING_VOCABULARY} USING (term)
    """


REVIEW_TEXT_FEATURES = rf"""
SELECT *,
    length(clean_text)::INTEGER AS text_length,
    (1 + len(regexp_extract_all(clean_text, '[\t-\r ]+')))::INTEGER AS word_count,
    len(regexp_extract_all(reviewtext, '!'))::INTEGER AS exclamation_count,
    len(regexp_extract_all(reviewtext, '\?'))::INTEGER AS question_count,
    CASE WHEN regexp_full_match(reviewtime, '[0-9]{{1,2}} [0-9]{{1,2}}, [0-9]{{4}}')
        AND NOT suffix(reviewtime, '0000')
        THEN month(try_strptime(reviewtime, '%m %d, %Y'))
    END::INTEGER AS review_month
FROM (
    SELECT *, lower(regexp_replace(
        regexp_replace(reviewtext, '<[^>]*>', '', 'g'), '[^a-zA-Z0-9\t-\r ]', ' ', 'g'
    )) AS clean_text
    FROM {USABLE}
)
"""

DERIVED_TEXT_FEATURES = f"""
SELECT review_id, rating, clean_text, text_length, word_count, exclamation_count, question_count,
    review_month
FROM ({REVIEW_TEXT_FEATURES})
"""

SPACED_CLEAN_TEXT = r"""
SELECT review_id,
    regexp_replace(lower(reviewtext), '<[^>]+>|[^a-z0-9_\t-\r ]', ' ', 'g') AS reviewtext_clean
FROM reviews
"""

WHITESPACE_WORDS = rf"""
SELECT review_id, words,
    [word FOR word IN words IF NOT list_contains(stop_list, word)] AS filtered_words
FROM (
    SELECT review_id, {STOP_LIST} AS stop_list,
        CASE WHEN regexp_full_match(clean_text, '[\t-\r ]+') THEN []
            ELSE string_split(rtrim(regexp_replace(clean_text, '[\t-\r]', ' ', 'g'), ' '), ' ')
        END AS words
    FROM ({REVIEW_TEXT_FEATURES})
)
"""

WORD_NGRAMS = f"""
SELECT review_id, tokens, {_UNIGRAMS_AND_BIGRAMS} AS terms FROM {tokenize_sql(WITH_TEXT, "reviewtext")}
"""

VOCABULARIES = f"""
SELECT 'sentiment' AS preset, * FROM {_vocabulary_sql(WITH_TEXT, "kept", 1, 5000)}
UNION ALL SELECT 'serving', * FROM {_vocabulary_sql(USABLE, "kept", 1, 1000)}
UNION ALL SELECT 'rating', * FROM {_RATING_VOCABULARY}
"""

REVIEW_TFIDF = _normalized_tfidf_sql(USABLE, "review_id", "reviewtext")

REQUEST_TFIDF = f"""
SELECT request_id, term, weight FROM ({_normalized_tfidf_sql(DISTINCT_REQUESTS, "request_id", "text")})
"""

ITEM_KEYWORDS = f"""
SELECT asin,
    row_number() OVER (PARTITION BY asin ORDER BY round(score, 9) DESC, term)::INTEGER AS place,
    term, score
FROM (
    SELECT asin, term, sum(weight) / any_value(item_reviews) AS score
    FROM ({REVIEW_TFIDF})
    JOIN (
        SELECT review_id, asin, count(*) OVER (PARTITION BY asin) AS item_reviews FROM {USABLE}
    ) USING (review_id)
    WHERE asin IS NOT NULL
    GROUP BY asin, term
)
QUALIFY place <= 10
"""
