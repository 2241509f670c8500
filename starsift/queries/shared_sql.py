"""SQL fragments shared by the DuckDB reference queries."""

STARS = "CASE WHEN isfinite(overall) THEN overall END"
RATING = "TRY_CAST(trunc(overall) AS INTEGER)"
IS_USABLE = "isfinite(overall) AND length(reviewtext) > 10"
USABLE = f"(SELECT *, {RATING} AS rating FROM reviews WHERE {IS_USABLE})"
LABELLED = f"(SELECT * FROM {USABLE} WHERE rating BETWEEN 1 AND 5)"
WITH_TEXT = "(SELECT * FROM reviews WHERE reviewtext IS NOT NULL)"
DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM predict_requests)"

REVIEW_DATE = """CASE WHEN unixreviewtime BETWEEN -62135596800 AND 253402300799
    THEN DATE '1970-01-01' + TRY_CAST(floor(unixreviewtime / 86400) AS INTEGER) END"""

HELPFUL_VOTES, TOTAL_VOTES = (
    rf"TRY_CAST(regexp_extract(helpful, '\[([0-9]+), ([0-9]+)\]', {group}) AS INTEGER)"
    for group in (1, 2)
)
HELPFUL_RATIO = f"""CASE WHEN coalesce({TOTAL_VOTES}, 0) = 0 THEN 0
    ELSE {HELPFUL_VOTES}::DOUBLE / {TOTAL_VOTES} END"""

STOP_LIST = "(SELECT coalesce(list(word), []) FROM stop_words)"


def tokenize_sql(source: str, text_expr: str) -> str:
    """Build SQL adding ``tokens``, non-stop-word tokens (``kept``) and their bigrams (``pairs``)."""
    return rf"""(
        SELECT *, [kept[i] || ' ' || kept[i + 1] FOR i IN range(1, len(kept))] AS pairs
        FROM (
            SELECT *, [token FOR token IN tokens IF NOT list_contains(stop_list, token)] AS kept
            FROM (
                SELECT *, regexp_extract_all(lower({text_expr}), '[\pL\pN_]{{2,}}') AS tokens,
                    {STOP_LIST} AS stop_list
                FROM {source}
            )
        )
    )"""
