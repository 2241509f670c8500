"""DuckDB reference SQL for :mod:`starsift.queries.enrichment`."""

from starsift.queries.ingest_sql import EXPORT_RECORDS
from starsift.queries.shared_sql import (
    HELPFUL_RATIO,
    HELPFUL_VOTES,
    REVIEW_DATE,
    STARS,
    TOTAL_VOTES,
)

_IS_NEW = "coalesce(unixreviewtime >= epoch(TIMESTAMP '2014-12-01'), false)"


def _normalize_text_sql(column: str) -> str:
    return rf"coalesce(regexp_replace(lower({column}), '[^a-z0-9\t-\r ]', '', 'g'), '')"


def _enrichment_sql(source: str, id_cols: str) -> str:
    return f"""
    SELECT {id_cols}, asin, stars AS overall, reviewtext, reviewtime, reviewerid, summary,
        helpful_ratio, review_timestamp,
        (DATE '2015-01-01' - review_timestamp)::INTEGER AS days_since_review,
        {_normalize_text_sql("reviewtext")} AS reviewtext_clean,
        length(reviewtext)::INTEGER AS reviewtext_len,
        {_normalize_text_sql("summary")} AS summary_clean,
        length(summary)::INTEGER AS summary_len,
        avg(stars) OVER item AS asin_overall_avg,
        avg(stars) OVER reader AS reviewerid_overall_avg,
        count({TOTAL_VOTES}) OVER item AS asin_total_votes_count,
        avg(helpful_ratio) OVER reader AS reviewerid_helpful_ratio_avg
    FROM (
        SELECT *, {STARS} AS stars, {HELPFUL_RATIO} AS helpful_ratio,
            {REVIEW_DATE} AS review_timestamp
        FROM {source}
    )
    WINDOW item AS (PARTITION BY asin), reader AS (PARTITION BY reviewerid)
    """


def _profile_sql(source: str, key: str, prefix: str) -> str:
    return f"""
    SELECT {key},
        round_even(avg({STARS}) * 1000, 0) / 1000 AS {prefix}_avg_rating,
        count({STARS}) AS {prefix}_review_count,
        round_even(stddev_samp({STARS}) * 1000, 0) / 1000 AS {prefix}_rating_std,
        round_even(avg({HELPFUL_RATIO}) * 1000, 0) / 1000 AS {prefix}_helpful_ratio
    FROM {source}
    WHERE {key} IS NOT NULL
    GROUP BY {key}
    """


def _features_sql(source: str, id_cols: str) -> str:
    return f"""
    SELECT enriched.*,
        coalesce(overall >= 4, false)::INTEGER AS sentiment,
        length(coalesce(reviewtext, ''))::INTEGER AS review_length,
        length(coalesce(summary, ''))::INTEGER AS summary_length,
        (summary IS NOT NULL)::INTEGER AS has_summary,
        coalesce(overall IN (1, 5), false)::INTEGER AS is_extreme_rating,
        users.* EXCLUDE (reviewerid),
        items.* EXCLUDE (asin)
    FROM ({_enrichment_sql(source, id_cols)}) enriched
    LEFT JOIN ({_profile_sql(source, "reviewerid", "user")}) users USING (reviewerid)
    LEFT JOIN ({_profile_sql(source, "asin", "item")}) items USING (asin)
    """


VOTES = f"""
SELECT review_id, {HELPFUL_VOTES} AS helpful_votes, {TOTAL_VOTES} AS total_votes,
    {HELPFUL_RATIO} AS helpful_ratio
FROM reviews
"""

ENRICHED_REVIEWS = _enrichment_sql("reviews", "review_id")
ENRICHED_EXPORTS = _enrichment_sql(f"({EXPORT_RECORDS})", "file_id, row_index")
REVIEW_RECOMMENDATION_FEATURES = _features_sql("reviews", "review_id")
EXPORT_RECOMMENDATION_FEATURES = _features_sql(
    f"({EXPORT_RECORDS})", "file_id, row_index"
)
USER_PROFILES = _profile_sql("reviews", "reviewerid", "user")
ITEM_PROFILES = _profile_sql("reviews", "asin", "item")

ITEM_SUMMARY = f"""
SELECT asin, avg({STARS}) AS asin_overall_avg, count(*) AS asin_total_votes_count
FROM reviews
GROUP BY asin
"""

MERGED_ENRICHED_REVIEWS = f"""
SELECT enriched.*, change
FROM ({ENRICHED_REVIEWS}) enriched
JOIN (
    SELECT review_id, CASE
        WHEN {_IS_NEW} THEN 'inserted'
        WHEN bool_or({_IS_NEW}) OVER (PARTITION BY asin)
            OR bool_or({_IS_NEW}) OVER (PARTITION BY reviewerid) THEN 'refreshed'
        ELSE 'kept'
    END AS change
    FROM reviews
) USING (review_id)
"""

UPSERTED_USER_PROFILES = f"""
SELECT profiles.*, change
FROM ({USER_PROFILES}) profiles
JOIN (
    SELECT reviewerid, CASE
        WHEN bool_and({_IS_NEW}) THEN 'inserted'
        WHEN bool_or({_IS_NEW}) THEN 'updated'
        ELSE 'kept'
    END AS change
    FROM reviews
    GROUP BY reviewerid
) USING (reviewerid)
"""
