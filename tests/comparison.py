"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

import os
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from feedrecon.sources.tables import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_folder(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(query: str, folder: str) -> duckdb.DuckDBPyConnection:
    """Execute a query in DuckDB with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.execute(query)


def to_multiset(rows: Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats to ten significant digits."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that the DataFrame has the query's columns, types and rows, ignoring row order."""
    cursor = run_sql(query, folder)
    columns = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    expected = to_multiset(cursor.fetchall())
    actual = to_multiset(df.collect())
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert not missing and not extra, f"missing {missing[:3]}, surplus {extra[:3]}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame, or the given columns, as sorted tuples with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
