"""DuckDB reference SQL for scoring with saved linear models."""

from starsift.queries.shared_sql import DISTINCT_REQUESTS, LABELLED, STARS, tokenize_sql


def _predictions_sql(
    source: str,
    key: str,
    text_expr: str,
    model_filter: str = "model_name = 'production'",
) -> str:
    """Build SQL for ``key, model_name, label, confidence`` per non-null text and matching model."""
    return f"""(
        WITH texts AS (
            SELECT {key}, model.*, CASE ngram_max WHEN 2 THEN kept || pairs ELSE kept END AS terms
            FROM {tokenize_sql(source, text_expr)}
            JOIN saved_models model ON {model_filter}
            WHERE {text_expr} IS NOT NULL
        ), features AS (
            SELECT {key}, model_name, weights, count(*) * idf AS feature
            FROM (SELECT {key}, model_name, unnest(terms) AS term FROM texts)
            JOIN model_terms USING (model_name, term)
            GROUP BY {key}, model_name, term, idf, weights
        ), sums AS (
            SELECT {key}, model_name, i,
                sum(feature * weights[i]) / nullif(sqrt(sum(feature * feature)), 0) AS total
            FROM (SELECT *, generate_subscripts(weights, 1) AS i FROM features)
            GROUP BY ALL
        ), scores AS (
            SELECT {key}, model_name, kind, i, classes[i] AS class,
                intercepts[i] + coalesce(total, 0) AS score
            FROM (SELECT *, generate_subscripts(classes, 1) AS i FROM texts)
            LEFT JOIN sums USING ({key}, model_name, i)
        )
        SELECT {key}, model_name, first(class ORDER BY score DESC, i) AS label, CASE kind
            WHEN 'softmax' THEN max(exp(score)) / sum(exp(score))
            WHEN 'one_vs_rest' THEN max(1 / (1 + exp(-score))) / sum(1 / (1 + exp(-score)))
            ELSE 0.8
        END AS confidence
        FROM scores
        GROUP BY {key}, model_name, kind
    )"""


_REVIEW_PREDICTIONS = _predictions_sql("reviews", "review_id", "reviewtext")
_REQUEST_TEXT = "nullif(text, '')"

REVIEW_SCORES = f"""
SELECT review_id, label::DOUBLE AS rating, confidence
FROM reviews LEFT JOIN {_REVIEW_PREDICTIONS} USING (review_id)
"""

DELIVERY_PREDICTIONS = f"""
SELECT request_id, received_at, label::DOUBLE AS rating, confidence,
    CASE WHEN text IS NULL THEN 'missing_text' WHEN text = '' THEN 'empty_text' END AS error
FROM predict_requests
LEFT JOIN {_predictions_sql(DISTINCT_REQUESTS, "request_id", _REQUEST_TEXT)} USING (request_id)
"""

HOURLY_PREDICTIONS = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests,
    count(error) AS rejected, avg(rating) AS avg_rating, avg(confidence) AS avg_confidence
FROM (SELECT DISTINCT * FROM ({DELIVERY_PREDICTIONS}))
GROUP BY hour_start
"""

_VALIDATED_BATCHES = """(
    SELECT DISTINCT *, CASE
        WHEN texts IS NULL OR list_count(texts) < len(texts) THEN 'invalid'
        WHEN len(texts) > 100 THEN 'too_many'
    END AS error
    FROM batch_requests
)"""
_BATCH_TEXTS = f"""(
    SELECT batch_id, (generate_subscripts(texts, 1) - 1)::INTEGER AS position, unnest(texts) AS text
    FROM {_VALIDATED_BATCHES}
    WHERE error IS NULL
)"""

BATCH_PREDICTIONS = f"""
SELECT batch_id, position, label::DOUBLE AS rating, confidence, NULL::VARCHAR AS error
FROM {_predictions_sql(_BATCH_TEXTS, "batch_id, position", "text")}
UNION ALL
SELECT batch_id, NULL, NULL, NULL, error FROM {_VALIDATED_BATCHES} WHERE error IS NOT NULL
"""

_BEST_LINEAR_RUN = """(
    SELECT run_id, model_name
    FROM model_runs SEMI JOIN saved_models USING (model_name)
    WHERE experiment = 'rating_prediction' AND contains(run_name, 'linear') AND NOT isnan(accuracy)
    ORDER BY accuracy DESC, started_at DESC, run_id
    LIMIT 1
)"""
_IS_BEST_MODEL = f"model_name = (SELECT model_name FROM {_BEST_LINEAR_RUN})"

BEST_MODEL_PREDICTIONS = f"""
SELECT request_id,
    (SELECT run_id FROM {_BEST_LINEAR_RUN}) AS run_id,
    (SELECT model_name FROM {_BEST_LINEAR_RUN}) AS model_name,
    label::DOUBLE AS rating, confidence
FROM {DISTINCT_REQUESTS}
LEFT JOIN {_predictions_sql(DISTINCT_REQUESTS, "request_id", _REQUEST_TEXT, _IS_BEST_MODEL)}
    USING (request_id)
WHERE EXISTS {_BEST_LINEAR_RUN}
"""

_IS_RATING_MODEL = "classes = [1, 2, 3, 4, 5]"

MODEL_COMPARISON = f"""
SELECT model_name, count(rating) AS review_count, avg((label = rating)::INTEGER) AS accuracy,
    avg(abs(label - rating)) AS mean_abs_error, avg(confidence) AS avg_confidence
FROM saved_models
LEFT JOIN {_predictions_sql(LABELLED, "review_id, rating", "reviewtext", _IS_RATING_MODEL)}
    USING (model_name)
WHERE {_IS_RATING_MODEL}
GROUP BY model_name
"""

CONFIDENCE_CALIBRATION = f"""
SELECT least(floor(10 * confidence), 9)::INTEGER AS band, count(*) AS review_count,
    avg(confidence) AS avg_confidence, avg((label = rating)::INTEGER) AS accuracy
FROM {LABELLED} JOIN {_REVIEW_PREDICTIONS} USING (review_id)
GROUP BY band
"""

RATING_TEXT_MISMATCHES = f"""
SELECT review_id, asin, rating, label AS predicted_rating, confidence, asin_overall_avg
FROM {LABELLED}
JOIN {_REVIEW_PREDICTIONS} USING (review_id)
JOIN (
    SELECT review_id, avg({STARS}) OVER (PARTITION BY asin) AS asin_overall_avg FROM reviews
) USING (review_id)
WHERE abs(label - rating) >= 2
"""

ITEM_SENTIMENT = f"""
SELECT asin, count(*) AS review_count, avg(by_text::INTEGER) AS text_positive_share,
    avg(by_stars::INTEGER) AS stars_positive_share, avg((by_text = by_stars)::INTEGER) AS agreement
FROM (
    SELECT asin, label = 1 AS by_text, coalesce({STARS} >= 4, false) AS by_stars
    FROM reviews
    JOIN {_predictions_sql("reviews", "review_id", "reviewtext", "model_name = 'sentiment'")}
        USING (review_id)
)
WHERE asin IS NOT NULL
GROUP BY asin
"""

VOCABULARY_COVERAGE = f"""
WITH requests AS (
    SELECT request_id, received_at::DATE AS request_date, kept
    FROM {tokenize_sql(DISTINCT_REQUESTS, "text")}
    WHERE text <> ''
), known AS (
    SELECT request_id, count(*) AS known
    FROM (SELECT request_id, unnest(kept) AS term FROM requests)
    JOIN model_terms USING (term)
    WHERE model_name = 'production'
    GROUP BY request_id
)
SELECT request_date, count(*) AS requests, sum(len(kept))::BIGINT AS tokens,
    coalesce(sum(known), 0)::BIGINT AS known_tokens,
    known_tokens / nullif(tokens, 0) AS coverage,
    count(*) - count(known) AS blind_requests
FROM requests LEFT JOIN known USING (request_id)
GROUP BY request_date
"""
