"""Job that writes the enriched review table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.enrich import enrich_reviews
from starsift.sources.reviews import open_reviews
from starsift.sources.tables import overwrite_table


def run_enrichment(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: dt.date | None = None,
    input_format: str = "parquet",
) -> DataFrame:
    """Enrich a review table or a directory of CSV exports, and return the written table.

    Review ages are computed relative to ``as_of``, which defaults to today. Existing output is
    overwritten, so an interrupted job is safe to rerun.
    """
    with open_reviews(spark, source, input_format) as reviews:
        return overwrite_table(enrich_reviews(reviews, as_of), output)
