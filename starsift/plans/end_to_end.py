"""End-to-end pipeline from CSV exports to the enriched table, model and feature table."""

import datetime as dt
import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.filesystem import join, read_text, write_text
from starsift.operators.enrich import utc_today
from starsift.plans.enrichment import run_enrichment
from starsift.plans.sentiment import FEATURES, run_sentiment_features
from starsift.plans.training import Options
from starsift.sources.landing import fingerprint_exports

log = logging.getLogger(__name__)

_INPUTS_MARKER = "_BUILT_FROM"


def run_end_to_end(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    stop_words: Sequence[str],
    as_of: dt.date | None = None,
    options: Options = Options(),
) -> DataFrame:
    """Run the enrichment and sentiment stages in order and return the feature table.

    A stage that has already succeeded on the same inputs is skipped, so rerunning the job
    resumes at the stage that failed.
    """
    as_of = as_of or utc_today()
    enriched_path = join(output, "enriched")
    features_path = join(output, FEATURES)
    inputs = [fingerprint_exports(spark, csv_folder), as_of.isoformat()]
    _build_if_stale(
        spark,
        enriched_path,
        inputs,
        lambda: run_enrichment(spark, csv_folder, enriched_path, as_of, "csv"),
    )
    _build_if_stale(
        spark,
        features_path,
        [*inputs, repr(options), *sorted(stop_words)],
        lambda: run_sentiment_features(
            spark, enriched_path, output, stop_words, options
        ),
    )
    return spark.read.parquet(features_path)


def _build_if_stale(
    spark: SparkSession, table: str, inputs: Sequence[str], build: Callable[[], object]
) -> None:
    """Run ``build`` unless the table's marker file matches the hash of ``inputs``.

    The marker is stored in the table's directory, so overwriting the table invalidates it.
    """
    marker_path = join(table, _INPUTS_MARKER)
    digest = hashlib.sha256("\n".join(inputs).encode()).hexdigest()
    if read_text(spark, marker_path) == digest:
        log.info("%s is up to date", table)
        return
    build()
    write_text(spark, marker_path, digest)
