"""DuckDB reference SQL for :mod:`starsift.queries.ingest`."""

from starsift.queries.shared_sql import RATING, STARS
from starsift.queries.text_sql import REVIEW_TEXT_FEATURES

_DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

# Parse each non-blank CSV record into a list of fields; record 1 of each file is the header.
_RECORDS = r"""(
    SELECT file_id, file_name, row_number() OVER file AS number, fields,
        first_value(fields) OVER file AS header
    FROM (
        SELECT *, [
            CASE WHEN field[2] = '"' THEN replace(field[3:-2], '""', '"') ELSE field[2:] END
            FOR field IN regexp_extract_all(',' || record, ',("([^"]|"")*"|[^,]*)')
        ] AS fields
        FROM (
            SELECT file_id, file_name, generate_subscripts(lines, 1) AS place,
                regexp_replace(unnest(lines), '\r?\n$', '') AS record
            FROM (
                SELECT *, regexp_extract_all(content, '("[^"]*"|[^"\n])+\n?') AS lines
                FROM review_files
            )
        )
        WHERE record <> ''
    )
    WINDOW file AS (PARTITION BY file_id ORDER BY place)
)"""


def _field_sql(name: str) -> str:
    return (
        f"nullif(fields[list_position([lower(name) FOR name IN header], '{name}')], '')"
    )


def _parse_integer_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')
        THEN TRY_CAST({expr} AS BIGINT) END"""


def _parse_finite_double_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, {_DECIMAL_PATTERN})
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


NAMED_EXPORT_RECORDS = f"""
SELECT file_id, file_name,
    CASE WHEN header[1] = '' THEN {_parse_integer_sql("fields[1]")} END AS row_index,
    {_field_sql("asin")} AS asin,
    {_field_sql("helpful")} AS helpful,
    {_parse_finite_double_sql(_field_sql("overall"))} AS overall,
    {_field_sql("reviewtext")} AS reviewtext,
    {_field_sql("reviewtime")} AS reviewtime,
    {_field_sql("reviewerid")} AS reviewerid,
    {_field_sql("reviewername")} AS reviewername,
    {_field_sql("summary")} AS summary,
    {_parse_integer_sql(_field_sql("unixreviewtime"))} AS unixreviewtime
FROM {_RECORDS}
WHERE number > 1
"""

EXPORT_RECORDS = f"SELECT * EXCLUDE (file_name) FROM ({NAMED_EXPORT_RECORDS})"

INFERRED_COLUMN_TYPES = f"""
SELECT file_id, (place - 1)::INTEGER AS position,
    coalesce(nullif(name, ''), '_c' || (place - 1)) AS column_name,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN count(TRY_CAST({_parse_integer_sql("value")} AS INTEGER)) = count(value) THEN 'int'
        WHEN count({_parse_integer_sql("value")}) = count(value) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, {_DECIMAL_PATTERN}) OR trim(value, ' ') = 'NaN')
            THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count
FROM (
    SELECT *, CASE WHEN number > 1 THEN nullif(fields[place], '') END AS value
    FROM (SELECT *, unnest(header) AS name, generate_subscripts(header, 1) AS place FROM {_RECORDS})
)
GROUP BY file_id, place, name
"""

LOAD_REPORT = f"""
WITH checked AS (
    SELECT file_id, CASE
        WHEN len(fields) <> len(header) THEN 'ragged'
        WHEN {_field_sql("overall")} IS NOT NULL
            AND {_parse_finite_double_sql(_field_sql("overall"))} IS NULL THEN 'bad'
        WHEN {_field_sql("unixreviewtime")} IS NOT NULL
            AND {_parse_integer_sql(_field_sql("unixreviewtime"))} IS NULL THEN 'bad'
        ELSE 'good'
    END AS kind
    FROM {_RECORDS}
    WHERE number > 1
)
SELECT file_id, file_name, count(kind) AS records,
    count(*) FILTER (kind = 'ragged') AS ragged_records,
    count(*) FILTER (kind = 'bad') AS bad_value_records,
    count(*) FILTER (kind = 'good') AS good_records
FROM review_files LEFT JOIN checked USING (file_id)
GROUP BY file_id, file_name
"""

REVIEWS_AFTER_EXPORT = f"""
SELECT review_id, nullif(asin, '') AS asin, nullif(helpful, '') AS helpful, {STARS} AS overall,
    nullif(reviewtext, '') AS reviewtext, nullif(reviewtime, '') AS reviewtime,
    nullif(reviewerid, '') AS reviewerid, nullif(reviewername, '') AS reviewername,
    nullif(summary, '') AS summary, unixreviewtime
FROM reviews
"""

FEATURE_PREVIEW = f"""
SELECT review_id, reviewtext, nullif(summary, '') AS summary, rating,
    nullif(clean_text, '') AS clean_text, text_length
FROM ({REVIEW_TEXT_FEATURES})
ORDER BY review_id
LIMIT 1000
"""

REVIEW_STATUS = f"""
SELECT review_id, CASE
    WHEN reviewtext IS NULL THEN 'missing_text'
    WHEN {STARS} IS NULL THEN 'missing_rating'
    WHEN length(reviewtext) <= 10 THEN 'short_text'
    WHEN {RATING} BETWEEN 1 AND 5 THEN 'ok'
    ELSE 'rating_out_of_range'
END AS status
FROM reviews
"""
