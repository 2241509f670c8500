"""Predefined queries that expose the corpus operators as functions of ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``embeddings``, ``labels`` and ``pages`` Parquet tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import ConfigurationError
from starsift.filesystem import size_in_bytes
from starsift.llm.embeddings import cluster_by_cosine
from starsift.llm.frames import WHITESPACE_PATTERN, text_or_empty
from starsift.llm.jaccard import cluster_by_jaccard
from starsift.llm.languages import LanguageModel, identify_languages
from starsift.llm.licenses import scan_licenses
from starsift.llm.mixing import plan_mix, cyclic_weights
from starsift.llm.packing import tokenize_and_split, pack_pieces
from starsift.llm.quality import apply_quality_rules
from starsift.llm.substrings import remove_repeated_passages
from starsift.llm.toxicity import score_toxicity
from starsift.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from starsift.sources.tables import read_parquet, table_path

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "embeddings": ("vec_id", "embedding"),
    "labels": ("doc_id", "toxic"),
    "pages": ("page_id", "url"),
}
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 1
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Spark reads a file smaller than this in a single task, which bottlenecks text processing.
_MIN_SPLIT_BYTES = 4 * 2**20


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` and validate that it has the required columns."""
    return read_parquet(
        spark, table_path(data_dir, table_name), TABLE_COLUMNS[table_name]
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to split across all cores."""
    docs = load(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        size_in_bytes(spark, table_path(data_dir, "documents"))
        < cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(cores, "doc_id") if is_small else docs


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words found in an earlier document and hash the remaining words."""
    deduped = remove_repeated_passages(
        documents(spark, data_dir).select("doc_id", "text"), 13
    )
    irregular_whitespace = rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]"
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), irregular_whitespace, " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    pieces = tokenize_and_split(documents(spark, data_dir), tokenizer_path(), END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(documents(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors by cosine similarity >= 0.95 and pick one representative per cluster."""
    return cluster_by_cosine(load(spark, data_dir, "embeddings"), threshold=0.95)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results; ``base_failed`` flags short or repetitive text."""
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = ((n_words < 10) | (100 * n_repeated > 20 * n_words)).alias(
        "base_failed"
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_quality_rules(documents(spark, data_dir))
    is_kept = (F.col("kept") & ~base_failed).alias("kept")
    return results.select("doc_id", *metric_cols, base_failed, is_kept, "failed_rules")


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding one third out of training."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = LanguageModel.fit(docs.filter(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "spans")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding one fifth of the labels out of training.

    ``predicted`` uses a fixed threshold of 0.5; ``is_toxic`` uses the per-language ``threshold``.
    """
    held_out = _in_fold(0, of=5)
    labels = load(spark, data_dir, "labels").filter(~held_out)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(documents(spark, data_dir), labels)
    return scored.select(
        "doc_id", held_out, "score", predicted, "threshold", "is_toxic"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    plan = plan_mix(documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by :data:`URL_RULES`, falling back to similarity to rule-matched pages."""
    results = filter_urls(load(spark, data_dir, "pages"), URL_RULES)
    return results.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "probability"
    )


def jaccard_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.85 on four-word shingles."""
    clusters = cluster_by_jaccard(
        documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")
