"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same data."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from patentloom.sources.inputs import RAW_SCHEMAS
from patentloom.statements import with_clean_table_ctes

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per raw table."""
    connection = duckdb.connect()
    for table in RAW_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def exact(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the raw tables and derived clean tables, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_clean_table_ctes(sql)).fetchall()


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving the order in which Spark returns them."""
    return [plain(row) for row in df.collect()]


def sort_rows(rows) -> list[tuple]:
    """Sort the rows of a DataFrame or list canonically, excluding floats from the sort key."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else map(plain, rows)
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the SQL query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == list(expected.columns)
        for (name, actual_type), sql_type in zip(
            result.dtypes, map(str, expected.types)
        ):
            if not sql_type.endswith("[]"):
                assert actual_type == SPARK_TYPES.get(sql_type, sql_type.lower()), name
        assert_same_rows(result, expected.fetchall())


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other
