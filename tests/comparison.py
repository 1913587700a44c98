"""Helpers for comparing Spark results with reference SQL queries and expected rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlight.schemas import TABLE_SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each bank table in the folder."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that the column names, types and rows match the query, and return the row count.

    Duplicate rows count. Doubles may differ by rounding error; all other values must be equal.
    """
    actual, expected = df.toArrow(), connect(folder).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for index, (actual_value, expected_value) in enumerate(pairs):
            assert _values_match(actual_value, expected_value), [
                t.slice(index, 1).to_pylist() for t in (actual, expected)
            ]
    return actual.num_rows


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    assert collect_row_counts(df) == Counter(expected)


def _column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type) for field in table.schema]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11)
    return actual == expected
