"""TF-IDF with feature hashing, which needs no vocabulary, and a rating classifier built on it."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.functions.tokens import remove_stop_words, whitespace_words
from starsift.models.linear import SOFTMAX, Classifier
from starsift.models.logistic import MAX_CLASSES
from starsift.models.sums import FAN_IN
from starsift.runtime import checkpoint, collect_bounded, choose_partition_count

BUCKETS = 10_000
MAX_BUCKETS = 2**20

# Every iteration is a Spark job, so its tasks should be neither trivially small nor too large.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 11_000, 2_000_000


def with_words(features: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Tokenize ``clean_text`` into ``words``, and add ``filtered_words`` without stop words."""
    return features.withColumn(
        "words", whitespace_words(F.col("clean_text"))
    ).withColumn("filtered_words", remove_stop_words(F.col("words"), stop_words))


def with_hashed_counts(
    features: DataFrame, stop_words: Sequence[str], buckets: int
) -> DataFrame:
    """Add ``tf``, a sparse vector of term counts per hash bucket, excluding stop words."""
    hashing_tf = HashingTF(
        inputCol="filtered_words", outputCol="tf", numFeatures=buckets
    )
    return hashing_tf.transform(with_words(features, stop_words)).drop(
        "words", "filtered_words"
    )


@dataclass(frozen=True, eq=False)
class HashedTfidf:
    """A fitted TF-IDF vectoriser holding the document frequency of each hash bucket."""

    doc_freq: np.ndarray
    texts: int
    stop_words: Sequence[str]

    @classmethod
    def fit(
        cls, features: DataFrame, stop_words: Sequence[str], buckets: int = BUCKETS
    ) -> "HashedTfidf":
        """Fit document frequencies on ``clean_text``, collecting at most one row per bucket."""
        if not 0 < buckets <= MAX_BUCKETS:
            raise ValueError(
                f"The number of buckets must lie between 1 and {MAX_BUCKETS:,}"
            )
        # Append a sentinel bucket to every text; its count is the total number of texts.
        bucket_ids = F.array_append(F.unwrap_udt("tf")["indices"], buckets)
        counts = (
            with_hashed_counts(features, stop_words, buckets)
            .select(F.explode(bucket_ids).alias("bucket"))
            .groupBy("bucket")
            .count()
            .toArrow()
        )
        doc_freq = np.zeros(buckets + 1, np.int64)
        doc_freq[counts["bucket"].to_numpy()] = counts["count"].to_numpy()
        return cls(doc_freq[:-1], int(doc_freq[-1]), stop_words)

    @property
    def idf(self) -> np.ndarray:
        """The smoothed inverse document frequency of each bucket."""
        return np.log((self.texts + 1) / (self.doc_freq + 1))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``bucket, doc_freq, idf`` for every bucket, including empty ones."""
        buckets = np.arange(len(self.doc_freq), dtype=np.int32)
        columns = {"bucket": buckets, "doc_freq": self.doc_freq, "idf": self.idf}
        return spark.createDataFrame(pa.table(columns))

    def transform(self, features: DataFrame, output_col: str = "features") -> DataFrame:
        """Add a column of unnormalised sparse TF-IDF vectors."""
        idf_vector = Vectors.dense(self.idf)
        scaler = ElementwiseProduct(
            scalingVec=idf_vector, inputCol="tf", outputCol=output_col
        )
        return scaler.transform(self._with_counts(features)).drop("tf")

    def explode(self, features: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and ``bucket, tf, weight`` for each text and non-empty bucket."""
        vectors = self._with_counts(features).select(
            *keep_cols, F.unwrap_udt("tf").alias("tf")
        )
        entries = F.inline(F.arrays_zip("tf.indices", "tf.values")).alias(
            "bucket", "tf"
        )
        weight = F.col("tf") * F.col("idf")
        return (
            vectors.select(*keep_cols, entries)
            .join(F.broadcast(self.table(features.sparkSession)), "bucket")
            .select(
                *keep_cols, "bucket", F.col("tf").cast("int"), weight.alias("weight")
            )
        )

    def to_record(self) -> dict:
        """Serialise to a record for :mod:`starsift.models.store`."""
        return {
            "doc_freq": pa.array(self.doc_freq),
            "texts": self.texts,
            "stop_words": pa.array(self.stop_words, pa.string()),
        }

    @classmethod
    def from_record(cls, record: dict) -> "HashedTfidf":
        """Deserialise a record produced by :meth:`to_record`."""
        return cls(
            record["doc_freq"].to_numpy(),
            record["texts"],
            record["stop_words"].to_pylist(),
        )

    def _with_counts(self, features: DataFrame) -> DataFrame:
        return with_hashed_counts(features, self.stop_words, len(self.doc_freq))


def fit_hashed_classifier(
    train: DataFrame, label_col: str, reg_param: float = 0.01, max_iter: int = 100
) -> Classifier:
    """Fit MLlib softmax regression on the ``features`` from :meth:`HashedTfidf.transform`.

    Features are standardised, and ``reg_param`` scales the L2 penalty relative to the mean loss.
    """
    examples = checkpoint(train.select("features", label_col))
    class_counts = collect_bounded(
        examples.groupBy(label_col).count(), MAX_CLASSES, "The set of labels"
    )
    if not (classes := sorted(class_counts[label_col].to_pylist())):
        raise InputError("Training needs at least one row")
    num_rows = sum(class_counts["count"].to_pylist())
    num_partitions = choose_partition_count(
        train.sparkSession, num_rows, _MIN_TASK_ROWS, _MAX_TASK_ROWS
    )
    estimator = LogisticRegression(
        labelCol=label_col,
        family="multinomial",
        regParam=reg_param,
        maxIter=max_iter,
        aggregationDepth=max(2, math.ceil(math.log(num_partitions, FAN_IN))),
    )
    class_index = F.array_position(F.lit(classes), F.col(label_col)) - 1
    model = estimator.fit(
        examples.withColumn(label_col, class_index).coalesce(num_partitions)
    )
    # If only one class occurs, MLlib gives it an infinite intercept.
    intercepts = np.nan_to_num(model.interceptVector.toArray(), posinf=0.0)
    return Classifier(SOFTMAX, classes, intercepts, model.coefficientMatrix.toArray().T)
