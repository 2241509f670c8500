"""Helpers for building inputs and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from starsift.schemas import TABLES


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using :func:`create_arrow_table`."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLES[table_name]
    )


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame to the driver as a list of dicts."""
    return df.toArrow().to_pylist()


def read_report(output_dir: Path) -> dict:
    """Read the JSON report from a job's output directory."""
    return json.loads((output_dir / "report.json").read_text())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_plan_nodes_with_column(df: DataFrame, column: str) -> Counter:
    """Count the physical plan nodes that output ``column``, grouped by node name."""
    counts = Counter()
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        counts[node.nodeName()] += column in node.schema().fieldNames()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return counts


def run_sql(data_dir: str, sql: str, setup_sql: str = "") -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        connection.execute(setup_sql)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL result.

    When an output value is within 1e-9 of a rounding tie, summation order determines which way it
    rounds. Queries that use ``round_even`` therefore run twice, with a small negative and a small
    positive offset, and either result is accepted.
    """
    rounding_macros = [
        f"CREATE MACRO round_even(scaled, places) AS round(scaled + {offset}, places)"
        for offset in (-1e-6, 1e-6)
    ]
    setup_statements = rounding_macros if "round_even" in sql else [""]
    expected_tables = [
        run_sql(data_dir, sql, setup_sql) for setup_sql in setup_statements
    ]
    expected_schema = from_arrow_schema(
        expected_tables[0].schema, prefer_timestamp_ntz=True
    )
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(
        collect_rows(df), *(table.to_pylist() for table in expected_tables)
    )


def assert_same_rows(actual: Sequence[dict], *expected: Sequence[dict]) -> None:
    """Assert that rows match, ignoring order and comparing floats to nine significant digits.

    Each value may match the corresponding value in any of the ``expected`` tables.
    """
    assert len(actual) == len(expected[0])
    for row, *candidates in zip(
        *(sorted(rows, key=_row_sort_key) for rows in (actual, *expected))
    ):
        assert list(row) == list(candidates[0])
        for column, value in row.items():
            assert any(
                _is_close(value, candidate[column]) for candidate in candidates
            ), (column, row, candidates)


def assert_stratified(rows: Sequence[dict], label_col: str) -> None:
    """Assert that the test split is a stratified 20% of the rows, rounded up.

    Each class must differ from its proportional share by less than one row.
    """
    class_counts = Counter(row[label_col] for row in rows)
    test_counts = Counter(row[label_col] for row in rows if row["split"] == "test")
    assert {row["split"] for row in rows} <= {"train", "test"}
    assert test_counts.total() == math.ceil(len(rows) / 5)
    assert all(
        abs(test_counts[label] - test_counts.total() * class_counts[label] / len(rows))
        < 1
        for label in class_counts
    )


def compute_test_accuracy(rows: Sequence[dict], label_col: str) -> float:
    """Return the fraction of test rows whose ``prediction`` equals their label."""
    return fmean(
        row["prediction"] == row[label_col] for row in rows if row["split"] == "test"
    )


def compute_majority_baseline(rows: Sequence[dict], label_col: str) -> float:
    """Return the accuracy of always predicting the majority class."""
    return max(Counter(row[label_col] for row in rows).values()) / len(rows)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _row_sort_key(row: dict) -> tuple[list[str], list[str]]:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]
