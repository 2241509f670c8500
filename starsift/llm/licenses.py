"""Detect license notices anywhere in a text using only Spark SQL.

Overlapping windows of each text are hashed into MinHash bands and looked up in a broadcast index
of template windows. A collision only yields a candidate passage, which is then verified by the
fraction of the template's shingles it contains. Only candidates are shuffled, not the full texts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.frames import join_lookup, text_or_empty
from starsift.llm.license_templates import TEMPLATES

SHINGLE_WORDS = 3
# With one window per word and a few dozen bands each, this bounds the broadcast index.
MAX_TEMPLATE_CHARACTERS = 500_000


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH window and band settings for templates of at least ``from_words`` words.

    A window whose shingles have a Jaccard ``similarity`` with a template window fails to collide
    in any band (a false negative) with probability at most ``miss``.
    """

    from_words: int
    shingles: int
    stride: int
    rows: int
    similarity: float
    miss: float = 1e-4

    @property
    def bands(self) -> int:
        """The minimum number of bands that keeps the false negative rate within ``miss``."""
        return math.ceil(
            math.log(self.miss) / math.log1p(-(self.similarity**self.rows))
        )

    def key(self, band: Column) -> Column:
        """Build a window's key for one band from the minimum shingle hash under each row's seed."""
        shingles = [F.col(f"shingle_{i}") for i in range(self.shingles)]
        seeds = [band * self.rows + row for row in range(self.rows)]
        min_hashes = [
            F.least(*(F.hash(seed, shingle) for shingle in shingles)) for seed in seeds
        ]
        return F.xxhash64(F.lit(self.from_words), band, *min_hashes)


LSH_CONFIGS = (
    # The shortest notice is one shingle, a quarter of the window that contains it.
    LshConfig(from_words=SHINGLE_WORDS, shingles=4, stride=4, rows=1, similarity=1 / 4),
    # A longer text with a fifth of its shingles altered still matches 6 of 8 in some window, a
    # Jaccard similarity of 6/10. Two rows per band limit false positives from common phrases.
    LshConfig(from_words=20, shingles=8, stride=6, rows=2, similarity=6 / 10),
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return the sorted ``licenses`` and their ``matches`` for each ``doc_id``.

    ``templates`` maps each license to notice texts of at least three words. A template matches
    when a passage of similar length contains at least ``min_containment`` of its three-word
    shingles. Words are runs of letters and digits; case, punctuation and line breaks are ignored.
    A match has the ``license``, its best ``containment`` and the ``passage`` (the last in sort
    order on ties).

    Null, empty and unlicensed texts get empty lists; long texts are not truncated. Rows with the
    same id, including null, are reported together. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    templates_df = _build_template_table(docs.sparkSession, templates)
    template_config_id = sum(
        (F.size("words") >= cfg.from_words).cast("int") for cfg in LSH_CONFIGS[1:]
    )
    index = _band_keys(
        templates_df.withColumn("banding", template_config_id), F.lit(1)
    ).select(
        "key",
        "template",
        F.col("start").alias("offset"),
        F.size("words").alias("length"),
    )
    config_ids = F.explode(F.lit(list(range(len(LSH_CONFIGS)))))
    texts = docs.select("doc_id", _extract_words(text_or_empty())).withColumn(
        "banding", config_ids
    )
    windows = _band_keys(
        texts, _select_by_lsh_config([F.lit(cfg.stride) for cfg in LSH_CONFIGS])
    )

    # Pad the passage: colliding windows may be misaligned, and words may have been inserted.
    padding = _select_by_lsh_config(
        [F.lit(cfg.shingles) for cfg in LSH_CONFIGS]
    ) + F.floor(F.col("length") / 5)
    start = F.greatest(F.col("start") - F.col("offset") - padding, F.lit(0))
    passage = F.slice(
        "words", (start + 1).cast("int"), (F.col("length") + 2 * padding).cast("int")
    )
    candidates = (
        windows.join(F.broadcast(index), "key")
        .select("doc_id", "template", passage.alias("passage"))
        .distinct()
    )
    template_shingles = templates_df.select(
        "template", "license", _build_shingles(F.col("words")).alias("shingles")
    )
    containment = F.size(
        F.array_intersect("shingles", _build_shingles(F.col("passage")))
    ) / F.size("shingles")
    match = F.struct(
        "license", "containment", F.concat_ws(" ", "passage").alias("passage")
    )
    matches = (
        candidates.join(F.broadcast(template_shingles), "template")
        .withColumn("containment", containment)
        .filter(F.col("containment") >= min_containment)
        .groupBy("doc_id", "license")
        .agg(F.max(match).alias("match"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
    )
    match_list = F.coalesce("matches", F.array())
    all_docs = join_lookup(docs.select("doc_id").distinct(), matches, ["doc_id"])
    return all_docs.select(
        "doc_id", match_list["license"].alias("licenses"), match_list.alias("matches")
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0).alias(
        "words"
    )


def _build_shingles(words: Column) -> Column:
    last_start = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
    starts = F.sequence(F.lit(1), last_start)
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start, SHINGLE_WORDS))
        )
    )


def _build_template_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    names = [name for name, notices in templates.items() for _ in notices]
    texts = [notice for notices in templates.values() for notice in notices]
    if not texts or sum(map(len, texts)) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Give templates of 1 to {MAX_TEMPLATE_CHARACTERS:,} characters in all"
        )
    exploded_texts = F.posexplode(F.lit(texts)).alias("template", "text")
    texts_df = spark.range(1, numPartitions=1).select(exploded_texts)
    name = F.lit(names)[F.col("template")].alias("license")
    templates_df = texts_df.select("template", name, _extract_words(F.col("text")))
    if too_short := templates_df.filter(F.size("words") < SHINGLE_WORDS).first():
        raise ValueError(
            f"A template of {too_short.license} has fewer than {SHINGLE_WORDS} words"
        )
    return templates_df


def _select_by_lsh_config(values: Sequence[Column]) -> Column:
    selected = values[0]
    for config_id, value in enumerate(values[1:], 1):
        selected = F.when(F.col("banding") == config_id, value).otherwise(selected)
    return selected


def _band_keys(texts: DataFrame, stride: Column) -> DataFrame:
    """Return one row per window and band, with its ``start`` and ``key``.

    Windows and bands are generated as rows, and a window's hashes as columns, instead of using
    array functions, so Spark compiles them into two nested loops without materializing them.
    """
    max_shingles = max(cfg.shingles for cfg in LSH_CONFIGS)
    last_start = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    window_size = _select_by_lsh_config([F.lit(cfg.shingles) for cfg in LSH_CONFIGS])
    start = F.col("start")

    def hash_word(offset: int) -> Column:
        in_window = window_size + SHINGLE_WORDS - 1 > offset
        return F.when(in_window, F.xxhash64(F.get("words", start + offset))).otherwise(
            0
        )

    def hash_shingle(offset: int) -> Column:
        return F.xxhash64(*(f"word_{offset + i}" for i in range(SHINGLE_WORDS)))

    word_hashes = {
        f"word_{i}": hash_word(i) for i in range(max_shingles + SHINGLE_WORDS - 1)
    }
    # Past the end of the text a window repeats its first shingle, leaving the MinHash unchanged.
    shingle_hashes = {
        f"shingle_{i}": F.when(start + i <= last_start, hash_shingle(i)).otherwise(
            hash_shingle(0)
        )
        for i in range(max_shingles)
    }
    bands = _select_by_lsh_config(
        [F.lit(list(range(cfg.bands))) for cfg in LSH_CONFIGS]
    )
    return (
        texts.withColumn("start", F.explode(F.sequence(F.lit(0), last_start, stride)))
        .withColumns(word_hashes)
        .withColumns(shingle_hashes)
        .withColumn("band", F.explode(bands))
        .withColumn(
            "key",
            _select_by_lsh_config([cfg.key(F.col("band")) for cfg in LSH_CONFIGS]),
        )
        .select(*texts.columns, "start", "key")
    )
