"""Schema definitions for the jobs' input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


REVIEWS = _struct(
    review_id=LongType(),
    asin=StringType(),
    helpful=StringType(),
    overall=DoubleType(),
    reviewtext=StringType(),
    reviewtime=StringType(),
    reviewerid=StringType(),
    reviewername=StringType(),
    summary=StringType(),
    unixreviewtime=LongType(),
)

# The nine fields of a review export, excluding review_id.
REVIEW_FIELDS = tuple(REVIEWS.names[1:])

TABLES = {
    "reviews": REVIEWS,
    "review_files": _struct(
        file_id=LongType(),
        file_name=StringType(),
        modified_at=TimestampNTZType(),
        content=StringType(),
    ),
    "review_archives": _struct(
        archive_id=LongType(), archive_name=StringType(), content=BinaryType()
    ),
    "predict_requests": _struct(
        request_id=LongType(), received_at=TimestampNTZType(), text=StringType()
    ),
    "batch_requests": _struct(
        batch_id=LongType(),
        received_at=TimestampNTZType(),
        texts=ArrayType(StringType()),
    ),
    "model_runs": _struct(
        run_id=StringType(),
        experiment=StringType(),
        run_name=StringType(),
        started_at=TimestampNTZType(),
        params=ArrayType(_struct(name=StringType(), value=StringType())),
        accuracy=DoubleType(),
        model_name=StringType(),
    ),
    "run_predictions": _struct(
        run_id=StringType(),
        review_id=LongType(),
        label=IntegerType(),
        prediction=IntegerType(),
    ),
    "reader_ratings": _struct(
        rating_id=LongType(),
        reviewerid=StringType(),
        asin=StringType(),
        overall=DoubleType(),
        unixreviewtime=LongType(),
    ),
    "stop_words": _struct(word=StringType()),
    "saved_models": _struct(
        model_name=StringType(),
        kind=StringType(),
        ngram_max=IntegerType(),
        max_features=IntegerType(),
        classes=ArrayType(IntegerType()),
        intercepts=ArrayType(DoubleType()),
    ),
    "model_terms": _struct(
        model_name=StringType(),
        term=StringType(),
        idf=DoubleType(),
        weights=ArrayType(DoubleType()),
    ),
    "subword_vocab": _struct(
        token_id=LongType(), token=StringType(), embedding=ArrayType(DoubleType())
    ),
    "encoder_weights": _struct(
        tensor=StringType(), row_no=IntegerType(), weights=ArrayType(DoubleType())
    ),
    "embeddings": _struct(
        vec_id=LongType(), embedding=ArrayType(FloatType()), label=IntegerType()
    ),
}
