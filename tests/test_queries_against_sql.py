"""Compare each query that can be expressed in SQL with its reference SQL."""

import pytest

from starsift.errors import InputError
from starsift.queries import (
    enrichment,
    enrichment_sql,
    ingest,
    ingest_sql,
    recommendations,
    recommendations_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
    streams,
    summaries,
    summaries_sql,
    text,
    text_sql,
    training,
)
from starsift.runtime import configured
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    enrichment.parse_votes: enrichment_sql.VOTES,
    enrichment.enrich_reviews_job: enrichment_sql.ENRICHED_REVIEWS,
    enrichment.csv_to_enriched_job: enrichment_sql.ENRICHED_EXPORTS,
    enrichment.recommendation_features: enrichment_sql.REVIEW_RECOMMENDATION_FEATURES,
    enrichment.user_profile: enrichment_sql.USER_PROFILES,
    enrichment.item_profile: enrichment_sql.ITEM_PROFILES,
    enrichment.item_summary: enrichment_sql.ITEM_SUMMARY,
    enrichment.incremental_enrich_merge: enrichment_sql.MERGED_ENRICHED_REVIEWS,
    enrichment.incremental_user_profiles: enrichment_sql.UPSERTED_USER_PROFILES,
    ingest.csv_scan_typed: ingest_sql.EXPORT_RECORDS,
    ingest.csv_infer_schema: ingest_sql.INFERRED_COLUMN_TYPES,
    ingest.csv_load_report: ingest_sql.LOAD_REPORT,
    ingest.csv_export_roundtrip: ingest_sql.REVIEWS_AFTER_EXPORT,
    ingest.csv_preview_export: ingest_sql.FEATURE_PREVIEW,
    ingest.validate_reviews: ingest_sql.REVIEW_STATUS,
    summaries.stage_counts: summaries_sql.STAGE_COUNTS,
    summaries.rating_distribution: summaries_sql.RATING_DISTRIBUTION,
    summaries.length_stats: summaries_sql.LENGTH_STATS,
    summaries.monthly_review_trend: summaries_sql.MONTHLY_REVIEW_TREND,
    summaries.features_by_rating: summaries_sql.FEATURES_BY_RATING,
    text.review_text_features: text_sql.REVIEW_TEXT_FEATURES,
    text.strip_markup_spaced: text_sql.SPACED_CLEAN_TEXT,
    text.tokenize_whitespace: text_sql.WHITESPACE_WORDS,
    text.word_ngrams: text_sql.WORD_NGRAMS,
    text.build_vocabulary: text_sql.VOCABULARIES,
    text.tfidf_vocabulary: text_sql.REVIEW_TFIDF,
    text.tfidf_new_text: text_sql.REQUEST_TFIDF,
    text.item_keywords: text_sql.ITEM_KEYWORDS,
    training.end_to_end_job: enrichment_sql.EXPORT_RECOMMENDATION_FEATURES,
    recommendations.similar_items: recommendations_sql.COOCCURRING_ITEMS,
    scoring.score_reviews: scoring_sql.REVIEW_SCORES,
    scoring.score_batch_requests: scoring_sql.BATCH_PREDICTIONS,
    scoring.score_with_best: scoring_sql.BEST_MODEL_PREDICTIONS,
    scoring.compare_saved_models: scoring_sql.MODEL_COMPARISON,
    scoring.confidence_calibration: scoring_sql.CONFIDENCE_CALIBRATION,
    scoring.rating_text_mismatch: scoring_sql.RATING_TEXT_MISMATCHES,
    scoring.item_sentiment_rollup: scoring_sql.ITEM_SENTIMENT,
    scoring.request_vocabulary_coverage: scoring_sql.VOCABULARY_COVERAGE,
    runs.run_accuracy: runs_sql.RUN_ACCURACY,
    runs.class_report: runs_sql.CLASS_REPORT,
    runs.confusion_matrix: runs_sql.CONFUSION_MATRIX,
    runs.run_accuracy_by_length: runs_sql.ACCURACY_BY_LENGTH,
    runs.record_runs: runs_sql.RECORDED_METRICS,
    runs.leaderboard: runs_sql.LEADERBOARD,
    runs.best_run: runs_sql.BEST_RUNS,
    runs.model_info: runs_sql.MODEL_INFO,
    streams.stream_csv_ingest: ingest_sql.NAMED_EXPORT_RECORDS,
    streams.stream_text_features: text_sql.DERIVED_TEXT_FEATURES,
    streams.stream_item_profiles: enrichment_sql.ITEM_PROFILES,
    streams.stream_run_accuracy: runs_sql.RUN_ACCURACY,
    streams.score_request_stream: scoring_sql.DELIVERY_PREDICTIONS,
    streams.stream_prediction_monitor: scoring_sql.HOURLY_PREDICTIONS,
}
FILE_INPUT_JOBS = (enrichment.csv_to_enriched_job, training.end_to_end_job)

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_generated_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@parametrize_queries
@pytest.mark.usefixtures("no_broadcasts")
def test_matches_sql_on_edge_cases_with_shuffle_joins(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])


@parametrize_queries
def test_handles_empty_tables(spark, empty_dir, query):
    if query in FILE_INPUT_JOBS:
        with pytest.raises(InputError, match="No CSV input file"):
            query(spark, empty_dir)
    else:
        assert_matches_sql(query(spark, empty_dir), empty_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query",
    [
        enrichment.recommendation_features,
        ingest.csv_scan_typed,
        scoring.score_batch_requests,
        text.review_text_features,
    ],
    ids=lambda query: query.__name__,
)
def test_matches_sql_with_ansi_mode_disabled(spark, awkward_dir, query):
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])
