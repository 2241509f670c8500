"""DataFrame helpers shared by the corpus operators. All of them execute entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.runtime import checkpoint, configured

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def hash_fraction(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and delete its upstream shuffle files."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # A plan reads this setting when it is created, so add a projection to force a new plan.
        return checkpoint(df.select("*"))


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per key, using null-safe equality.

    The null-safe condition gives each side its own shuffle, even directly after an aggregation.
    Adaptive query execution needs this plan shape to split skewed partitions.
    """
    aliases = {key: unique_column_name(df, f"lookup_{key}") for key in join_keys}
    conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and, for each id, keep the row whose JSON encoding sorts last.

    The duplicate check reads only the id column, so full rows are not shuffled if ids are unique.
    """
    valid_df = df.filter(F.col(id_col).isNotNull())
    id_counts = valid_df.groupBy(id_col).agg(F.count("*").alias("rows"))
    if id_counts.filter(F.col("rows") > 1).isEmpty():
        return valid_df
    struct_df = valid_df.select(id_col, F.struct("*").alias("row"))
    return (
        struct_df.groupBy(id_col)
        .agg(F.max_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
