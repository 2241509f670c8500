"""DuckDB reference SQL for :mod:`starsift.queries.summaries`."""

from starsift.queries.shared_sql import (
    HELPFUL_RATIO,
    LABELLED,
    REVIEW_DATE,
    STARS,
    USABLE,
)
from starsift.queries.text_sql import REVIEW_TEXT_FEATURES

STAGE_COUNTS = f"""
SELECT 'loaded' AS stage, count(*) AS row_count FROM reviews
UNION ALL SELECT 'with_text', count(reviewtext) FROM reviews
UNION ALL SELECT 'usable', count(*) FROM {USABLE}
UNION ALL SELECT 'labelled', count(*) FROM {LABELLED}
UNION ALL SELECT 'test', (count(*) + 4) // 5 FROM {LABELLED}
UNION ALL SELECT 'train', count(*) - (count(*) + 4) // 5 FROM {LABELLED}
"""

RATING_DISTRIBUTION = f"""
SELECT rating, count(*) AS review_count FROM {USABLE} GROUP BY rating ORDER BY rating NULLS FIRST
"""

LENGTH_STATS = f"""
SELECT avg(text_length) AS avg_length, min(text_length) AS min_length,
    max(text_length) AS max_length, stddev_samp(text_length) AS std_length
FROM ({REVIEW_TEXT_FEATURES})
"""

MONTHLY_REVIEW_TREND = f"""
SELECT date_trunc('month', {REVIEW_DATE})::DATE AS month_start,
    count(*) AS review_count,
    avg({STARS}) AS avg_rating,
    count(*) FILTER ({STARS} >= 4) / count(*) AS positive_share,
    avg({HELPFUL_RATIO}) AS avg_helpful_ratio
FROM reviews
GROUP BY month_start
"""

FEATURES_BY_RATING = f"""
SELECT rating, count(*) AS review_count, avg(text_length) AS avg_text_length,
    avg(word_count) AS avg_word_count, avg(exclamation_count) AS avg_exclamations,
    avg(question_count) AS avg_questions, count(summary) / count(*) AS summary_share
FROM ({REVIEW_TEXT_FEATURES})
WHERE rating BETWEEN 1 AND 5
GROUP BY rating
"""
