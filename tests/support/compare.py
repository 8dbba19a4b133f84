"""Helpers for comparing results as multisets of rows and running reference queries in DuckDB."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def to_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts, with timestamps in UTC."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted((tuple(row.values()) for row in to_dicts(result)), key=_sort_key)


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    columns = (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    assert actual.columns == columns
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(value) is type(other) and value == other


def _sort_key(row: tuple) -> list:
    def key(value):
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (1, value.timestamp() if isinstance(value, datetime) else value)

    return [key(value) for value in row]
