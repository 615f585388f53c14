"""Helpers for collecting results as Python values and comparing them against DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC, regardless of the session or system time zone."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def records(df: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dictionaries."""
    return _normalize_timestamps(df.toArrow()).to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected_rows = [
        tuple(row.values()) for row in records(df.select(*columns or ["*"]))
    ]
    return sorted(
        collected_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def query_duckdb_records(sql: str, data_dir: Path) -> list[dict]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return rows as dictionaries."""
    return _query_duckdb_table(sql, data_dir).to_pylist()


def _query_duckdb_table(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return _normalize_timestamps(pa.table(connection.sql(sql)))


def _normalize_value(value, is_inexact: bool):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, float) and (is_inexact or math.isnan(value)):
        return f"{value:.8e}"
    return value


def assert_equals_sql(df: DataFrame, sql: str, data_dir: Path, inexact=()) -> None:
    """Assert that `df` and the DuckDB query result have the same columns, types and rows.

    Floats in `inexact` columns are compared to nine significant digits; all else must be exact.
    """
    actual = _normalize_timestamps(df.toArrow())
    expected = _query_duckdb_table(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    actual_counts, expected_counts = (
        Counter(
            tuple(
                _normalize_value(value, name in inexact) for name, value in row.items()
            )
            for row in table.to_pylist()
        )
        for table in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"Surplus rows: {extra[:3]}; missing: {missing[:3]}"
