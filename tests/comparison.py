"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def fetch_sql_rows(data_dir, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timezone-aware timestamps converted to UTC."""
    return _normalize_rows(df.toArrow())


def assert_matches_sql(df: DataFrame, data_dir, sql: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_normalize_rows(actual), _normalize_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows are equal within floating-point tolerance."""
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def _is_close(got, wanted) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else got == wanted
    )


def _column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return ", ".join(
            f"{field.name}: {_type_name(field.type)}" for field in data_type
        )
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall time"
    return str(data_type)


def _normalize_rows(table: pa.Table) -> list[tuple]:
    normalized = [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(normalized, key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return [_normalize_value(element) for element in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc)
    return value


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(element) for element in value])
    return (0,) if value is None else (1, value)
