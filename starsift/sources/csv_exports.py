"""CSV review exports: map raw records to the declared schema, validate them and write them.

The dialect has a header row, quotes escaped by doubling, multiline quoted fields and literal
backslashes. Each file is read using its own header, so column order may differ between files.
"""

from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starsift.functions.numbers import is_decimal_text, parse_decimal, parse_whole
from starsift.runtime import collect_bounded
from starsift.schemas import REVIEW_FIELDS, REVIEWS
from starsift.sources.csv_blocks import read_blocks
from starsift.sources.landing import list_exports
from starsift.sources.tables import require_safe_overwrite

MAX_COLUMNS = 1_000
ROW_INDEX = "row_index"
EXPORT_SCHEMA = StructType([StructField(ROW_INDEX, LongType()), *REVIEWS.fields[1:]])

# The header of a review export. The unnamed first column is the row index.
EXPORT_HEADER = (
    "",
    "asin",
    "helpful",
    "overall",
    "reviewText",
    "reviewTime",
    "reviewerID",
    "reviewerName",
    "summary",
    "unixReviewTime",
)

# Metadata columns that the reader adds to every record.
_RESERVED_NAME = rf"\A(?:file_id|file_name|line|fields|header_width|{ROW_INDEX})\z"
# Candidate types for schema inference, from narrowest to widest.
_TYPE_WIDENING_ORDER = (IntegerType(), LongType(), DoubleType(), StringType())


def map_records_to_schema(
    blocks: DataFrame, schema: StructType = EXPORT_SCHEMA
) -> DataFrame:
    """Return one row per record, with its raw string values mapped to the schema's columns.

    Names match case-insensitively; missing and empty fields are null. ``line``, ``fields`` and
    ``header_width`` describe the original record in its source file.
    """
    header = F.transform("header", _schema_column_name)
    target_names = F.lit([name.lower() for name in schema.names])
    positions = F.transform(
        target_names, lambda name: (F.array_position(header, name) - 1).cast("int")
    )
    with_positions = blocks.withColumns(
        {"positions": positions, "header_width": F.size("header")}
    )
    records = with_positions.select(
        "*", F.posexplode("records").alias("ordinal", "fields")
    )
    values = [
        F.expr(f"nullif(get(fields, positions[{index}]), '')").alias(name)
        for index, name in enumerate(schema.names)
    ]
    line = F.get("lines", F.col("ordinal")).alias("line")
    return records.select(
        "file_id", "file_name", line, "fields", "header_width", *values
    )


def cast_columns(
    schema: StructType = EXPORT_SCHEMA, finite_only: bool = True
) -> list[Column]:
    """Return expressions that cast :func:`map_records_to_schema` columns to their declared types.

    Invalid numbers become null. With ``finite_only``, so do NaN and values that overflow a double.
    """

    def cast_field(field: StructField) -> Column:
        raw_value = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, DoubleType) and finite_only:
            return parse_decimal(raw_value)
        if isinstance(field.dataType, IntegralType):
            return parse_whole(raw_value).try_cast(field.dataType)
        return raw_value.try_cast(field.dataType)

    return [cast_field(field).alias(field.name) for field in schema]


def to_typed_records(
    blocks: DataFrame, schema: StructType = EXPORT_SCHEMA, finite_only: bool = True
) -> DataFrame:
    """Return ``file_id``, ``file_name``, ``line`` and the typed schema columns for each record."""
    records = map_records_to_schema(blocks, schema)
    return records.select(
        "file_id", "file_name", "line", *cast_columns(schema, finite_only)
    )


def to_inferred_records(blocks: DataFrame) -> DataFrame:
    """Apply :func:`to_typed_records` with the :func:`infer_schema` result, keeping all values."""
    return to_typed_records(blocks, infer_schema(blocks), finite_only=False)


def read_csv(
    spark: SparkSession, path: str, schema: StructType = EXPORT_SCHEMA
) -> DataFrame:
    """Read one CSV file, or all CSV files under a directory, using :func:`to_typed_records`."""
    return to_typed_records(read_blocks(list_exports(spark, path)), schema)


def record_id() -> Column:
    """Return a surrogate key for a typed record. Row indexes restart per file and may be absent."""
    return F.xxhash64("file_id", "line")


def damage() -> Column:
    """Classify a :func:`map_records_to_schema` row: ``ragged``, ``bad_value`` or null if valid."""
    rating = F.col("overall")
    timestamp = F.col("unixreviewtime")
    invalid_rating = rating.isNotNull() & parse_decimal(rating).isNull()
    invalid_timestamp = timestamp.isNotNull() & parse_whole(timestamp).isNull()
    is_ragged = F.size("fields") != F.col("header_width")
    return F.when(is_ragged, "ragged").when(
        invalid_rating | invalid_timestamp, "bad_value"
    )


def infer_column_types(blocks: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file."""
    inferred_type = F.get(
        F.lit([dtype.simpleString() for dtype in _TYPE_WIDENING_ORDER]), F.col("rung")
    )
    return _infer_type_ranks(blocks).select(
        "file_id",
        "position",
        _raw_column_name(F.col("name"), F.col("position")).alias("column_name"),
        F.coalesce(inferred_type, F.lit("string")).alias("inferred_type"),
        "value_count",
    )


def infer_schema(blocks: DataFrame) -> StructType:
    """Infer a merged schema across all files, widening each column's type to fit all its values."""
    columns = (
        _infer_type_ranks(blocks)
        .groupBy(_schema_column_name(F.col("name"), F.col("position")).alias("name"))
        .agg(
            F.max("rung").alias("rung"),
            F.min(F.array("file_id", "position")).alias("first_seen"),
        )
    )
    column_rows = collect_bounded(
        columns, MAX_COLUMNS, "The list of CSV columns"
    ).to_pylist()
    return StructType(
        [
            StructField(
                row["name"],
                _TYPE_WIDENING_ORDER[-1 if row["rung"] is None else row["rung"]],
            )
            for row in sorted(column_rows, key=itemgetter("first_seen"))
        ]
    )


def write_csv(frame: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting existing output and preserving text verbatim."""
    require_safe_overwrite(frame.sparkSession, path)
    frame.write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def export_reviews(reviews: DataFrame, path: str) -> None:
    """Write reviews in the export format, with ``review_id`` as the unnamed index column."""
    write_csv(reviews.select(*REVIEWS.names).toDF(*EXPORT_HEADER), path)


def import_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews written by :func:`export_reviews`."""
    return read_csv(spark, path).select(
        F.col(ROW_INDEX).alias("review_id"), *REVIEW_FIELDS
    )


def _raw_column_name(name: Column, position: Column) -> Column:
    """Return the header name unchanged, or ``_c<position>`` if it is empty."""
    return F.when(name == "", F.format_string("_c%d", position)).otherwise(name)


def _schema_column_name(name: Column, position: Column) -> Column:
    """Map a header field to its schema column name; reserved names get a trailing ``_``."""
    normalized = F.regexp_replace(
        F.lower(_raw_column_name(name, position)), _RESERVED_NAME, "$0_"
    )
    return F.when((position == 0) & (name == ""), ROW_INDEX).otherwise(normalized)


def _infer_type_ranks(blocks: DataFrame) -> DataFrame:
    """Return the non-null count and widest required type's rank (``rung``) per file and column."""
    cells = (
        blocks.select("file_id", "header", F.explode_outer("records").alias("fields"))
        .select("file_id", "fields", F.posexplode("header").alias("position", "name"))
        .withColumn("value", F.nullif(F.get("fields", F.col("position")), F.lit("")))
        .withColumn("whole", parse_whole(F.col("value")))
    )
    value = F.col("value")
    int_value = F.col("whole")
    rank_of = _TYPE_WIDENING_ORDER.index
    type_rank = (
        F.when(int_value.between(-(2**31), 2**31 - 1), rank_of(IntegerType()))
        .when(int_value.isNotNull(), rank_of(LongType()))
        .when(is_decimal_text(value) | (F.trim(value) == "NaN"), rank_of(DoubleType()))
        .when(value.isNotNull(), rank_of(StringType()))
    )
    return cells.groupBy("file_id", "position", "name").agg(
        F.max(type_rank).alias("rung"), F.count(value).alias("value_count")
    )
