"""DuckDB reference SQL for :mod:`starsift.queries.recommendations`."""

COOCCURRING_ITEMS = """
WITH likes AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS fans
    FROM (
        SELECT DISTINCT reviewerid, asin FROM reader_ratings
        WHERE overall BETWEEN 4 AND 5 AND reviewerid IS NOT NULL AND asin IS NOT NULL
    )
),
neighbours AS (
    SELECT own.asin, other.asin AS similar_asin, count(*) AS shared_fans,
           count(*) / sqrt(max(own.fans) * max(other.fans)) AS similarity
    FROM likes AS own JOIN likes AS other USING (reviewerid)
    WHERE own.asin <> other.asin
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT asin, (row_number() OVER nearest)::INTEGER AS place, similar_asin, shared_fans, similarity
FROM neighbours
WINDOW nearest AS (PARTITION BY asin ORDER BY round(similarity, 9) DESC, similar_asin)
QUALIFY place <= 10
"""
