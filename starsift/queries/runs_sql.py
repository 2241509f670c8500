"""DuckDB reference SQL for :mod:`starsift.queries.runs`."""

_PREDICTIONS = """(
    SELECT DISTINCT * FROM run_predictions WHERE label IS NOT NULL AND prediction IS NOT NULL
)"""

RUN_ACCURACY = f"""
SELECT run_id, count(*) AS test_samples, count(*) FILTER (label = prediction) AS correct,
    correct / test_samples AS accuracy
FROM {_PREDICTIONS}
GROUP BY run_id
"""

CLASS_REPORT = f"""
WITH labelled AS (
    SELECT run_id, label AS rating, count(*) AS rows, avg((label = prediction)::INTEGER) AS hit_rate
    FROM {_PREDICTIONS}
    GROUP BY ALL
), guessed AS (
    SELECT run_id, prediction AS rating, avg((label = prediction)::INTEGER) AS hit_rate
    FROM {_PREDICTIONS}
    GROUP BY ALL
)
SELECT run_id, rating,
    coalesce(guessed.hit_rate, 0) AS "precision",
    coalesce(labelled.hit_rate, 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
    coalesce(labelled.rows, 0) AS support
FROM labelled FULL JOIN guessed USING (run_id, rating)
"""

CONFUSION_MATRIX = f"""
SELECT run_id, label, prediction, count(*) AS review_count,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS label_share
FROM {_PREDICTIONS}
GROUP BY run_id, label, prediction
"""

ACCURACY_BY_LENGTH = f"""
SELECT experiment, CASE
        WHEN reviewtext IS NULL THEN 'unknown'
        WHEN length(reviewtext) < 100 THEN 'short'
        WHEN length(reviewtext) < 500 THEN 'medium'
        ELSE 'long'
    END AS length_band,
    count(*) AS predictions,
    avg((label = prediction)::INTEGER) AS accuracy,
    avg(abs(label::BIGINT - prediction)) AS mean_abs_error
FROM {_PREDICTIONS}
LEFT JOIN model_runs USING (run_id)
LEFT JOIN reviews USING (review_id)
GROUP BY experiment, length_band
"""

RECORDED_METRICS = f"""
WITH computed AS (
    SELECT run_id, unnest(['test_samples', 'accuracy']) AS metric,
        unnest([test_samples, accuracy]) AS value
    FROM ({RUN_ACCURACY})
    UNION ALL
    SELECT run_id, unnest(['precision', 'recall', 'f1']) || '_rating_' || rating,
        unnest(["precision", recall, f1])
    FROM ({CLASS_REPORT})
), logged AS (
    SELECT run_id, 'accuracy' AS metric, accuracy AS value FROM model_runs WHERE NOT isnan(accuracy)
)
SELECT run_id, metric, coalesce(computed.value, logged.value) AS value, experiment, run_name, CASE
    WHEN logged.value IS NULL THEN 'inserted'
    WHEN computed.value IS NULL THEN 'kept'
    ELSE 'updated'
END AS change
FROM computed
FULL JOIN logged USING (run_id, metric)
LEFT JOIN model_runs USING (run_id)
"""

LEADERBOARD = """
SELECT run_id, experiment, run_name, accuracy, row_number() OVER (
    PARTITION BY experiment ORDER BY accuracy DESC NULLS LAST, started_at DESC, run_id
) AS place
FROM (SELECT * REPLACE (if(isnan(accuracy), NULL, accuracy) AS accuracy) FROM model_runs)
"""

BEST_RUNS = f"""
SELECT experiment, run_id, run_name, accuracy,
    coalesce(contains(run_name, 'linear'), false) AS is_linear
FROM ({LEADERBOARD})
WHERE place = 1 AND accuracy IS NOT NULL
"""

MODEL_INFO = """
SELECT model_name, kind, classes, max_features,
    (SELECT count(*) FROM model_terms WHERE model_name = model.model_name) AS vocabulary_size,
    (
        SELECT count(*) FROM model_terms
        WHERE model_name = model.model_name AND len([w FOR w IN weights IF w <> 0]) > 0
    ) AS active_terms,
    (SELECT count(*) FROM model_runs WHERE model_name = model.model_name) AS run_count,
    (
        SELECT max(accuracy) FROM model_runs
        WHERE model_name = model.model_name AND NOT isnan(accuracy)
    ) AS best_accuracy
FROM saved_models model
"""
