"""Queries that run and train the subword encoder."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.inference.scoring import score_with_encoder
from starsift.models.encoder import Encoder
from starsift.models.logistic import fit_embedding_head
from starsift.models.subwords import Subwords
from starsift.operators.quality import with_text
from starsift.plans import encoder_training
from starsift.queries import inputs
from starsift.runtime import new_scratch_path
from starsift.sources.tables import load_table, table_path


def encode_fixed_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review text as 512 subword IDs with an attention mask."""
    tokenizer = Subwords.from_table(load_table(spark, data_dir, "subword_vocab"))
    texts = with_text(inputs.load_review_texts(spark, data_dir))
    encoded = tokenizer.with_fixed_length(texts, F.col("reviewtext"))
    return encoded.select("review_id", "input_ids", "attention_mask")


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each review text using the saved encoder."""
    embedding = (
        Encoder.open(spark, data_dir).embed(F.col("reviewtext")).alias("embedding")
    )
    return with_text(inputs.load_review_texts(spark, data_dir)).select(
        "review_id", embedding
    )


def score_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's scores and predicted rating from the saved encoder checkpoint."""
    return score_with_encoder(
        inputs.requests(spark, data_dir), Encoder.open(spark, data_dir)
    )


def encoder_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new rating head on the frozen encoder and return its predictions."""
    input_path = table_path(data_dir, "reviews")
    output_dir = new_scratch_path(spark, "encoder-head")
    return encoder_training.run_head_training(
        spark, input_path, output_dir, Encoder.open(spark, data_dir)
    )


def encoder_finetune_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the full encoder for three epochs and return its predictions."""
    input_path = table_path(data_dir, "reviews")
    output_dir = new_scratch_path(spark, "encoder-tuned")
    return encoder_training.run_fine_tuning(
        spark, input_path, output_dir, Encoder.open(spark, data_dir)
    )


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating head's training loss and held-out accuracy over three epochs."""
    reviews = inputs.reviews(spark, data_dir)
    return encoder_training.training_curve(reviews, Encoder.open(spark, data_dir))


def train_embedding_head(
    spark: SparkSession, data_dir: str, embedding_dim: int = 64
) -> DataFrame:
    """Fit a linear head on stored embeddings and return its weights (intercept at dimension -1)."""
    head = fit_embedding_head(load_table(spark, data_dir, "embeddings"), embedding_dim)
    dimensions = pa.array(range(-1, embedding_dim), pa.int32())
    return spark.createDataFrame(head.weight_table("label", "dimension", dimensions))
