"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns, including any extra ones, and every stage
returns an empty DataFrame for empty input. Long texts are not truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.filesystem import resolve_hadoop_path, join
from starsift.llm import queries
from starsift.llm.jaccard import drop_near_duplicates
from starsift.llm.languages import LanguageModel, filter_by_language_score
from starsift.llm.mixing import mix_sources, cyclic_weights
from starsift.llm.packing import tokenize_and_split, pack_pieces
from starsift.llm.substrings import remove_repeated_passages
from starsift.runtime import new_scratch_path
from starsift.session import build_session
from starsift.sources.tables import overwrite_table

# A simple majority is enough: passages in another language are often boilerplate,
# which a later stage removes.
MIN_LANGUAGE_SCORE = 0.5
MIN_PASSAGE_WORDS = 50


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on rows with a ``lang``, relabel all rows, and drop low-confidence ones.

    Texts that are null, empty or contain no letters are dropped. Rows are scored independently,
    so duplicates and rows with a null ID are kept.
    """
    return filter_by_language_score(docs, LanguageModel.fit(docs), MIN_LANGUAGE_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Rows with
    a null ID are dropped and the rest are deduplicated by ID. Texts with no words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller ID.

    Documents left empty are dropped, and ``n_chars`` is recomputed when the text changes. Rows
    with a null ID are dropped and the rest are deduplicated by ID. Input texts with no words are
    kept unchanged.
    """
    metadata = F.struct("*").withField("text", F.lit(None).cast("string")).alias("rest")
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", metadata), MIN_PASSAGE_WORDS
    )
    is_unchanged = F.col("n_removed") == 0
    document = F.col("rest").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("rest.n_chars")).otherwise(
            F.length("text")
        )
        document = document.withField("n_chars", n_chars)
    filtered_df = cleaned_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(document.alias("document")).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights that cycle through 5, 2, 1.

    Null counts as a source, and upsampled copies keep their ``doc_id``. Rows with no words or a
    null ID are dropped, and input rows with the same ID are counted once.
    """
    return mix_sources(docs, cyclic_weights(queries.SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces, and pack the pieces into sequences.

    Returns one row per piece with its token ``ids``, their checksum and its position in a
    sequence. Every input row is packed, including duplicates. A null or empty text produces only
    the end token.
    """
    pieces_df = tokenize_and_split(docs, queries.tokenizer_path(), queries.END_ID)
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage and read back, so losing an executor requires
    recomputing at most the current stage. Each intermediate table is deleted once the next one
    has been written.
    """
    docs = queries.documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    previous_path = None
    for stage_name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_path = join(scratch_dir, stage_name)
        docs = overwrite_table(stage_df, stage_path)
        if previous_path:
            filesystem, hadoop_path = resolve_hadoop_path(spark, previous_path)
            filesystem.delete(hadoop_path, True)
        previous_path = stage_path
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where the packed pieces are written")
    arguments = parser.parse_args()
    overwrite_table(run(build_session(), arguments.data_dir), arguments.output)
