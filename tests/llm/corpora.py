"""Test corpus builders. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no\u00a0break\u2003em\x1fspace\x85next \x00nul",
    "ÄÖÜ İ ẞ 本 😀 e\u0301",
    "x" * 70_000,
    "12345 !!! ...",
)
# Names that collide with the operators' output and intermediate columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "Reference fields row rows size count id node value words score copy copies piece rest"
    " document start salt key n_words kept spans place slice weight dotted.name back`tick"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate random words of two to five syllables, so different seeds share no phrases."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    word_syllables = (
        rng.choices(syllable_list, k=rng.randint(2, 5)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with unique placeholders."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def create_docs_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a documents DataFrame with three partitions. Missing fields default to null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)
    ).repartition(3)


def create_docs_from_texts(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    return create_docs_df(
        spark, ({"doc_id": doc_id, "text": text} for doc_id, text in texts.items())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def with_edge_cases(docs_df: DataFrame) -> DataFrame:
    """Duplicate every row, then add an all-null row, a null-ID row and conflicting columns."""
    null_id_df = create_docs_df(
        docs_df.sparkSession, [{}, {"text": generate_text(-1, 30)}]
    )
    return with_conflicting_columns(docs_df.union(docs_df).union(null_id_df))
