"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from examlake.sources.dataset import INPUT_TABLES


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against a dataset and return the result as an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> str:
    return repr(
        [
            round(value, 6) + 0.0 if isinstance(value, float) else str(value)
            for value in row
        ]
    )


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps in UTC."""
    table = _as_arrow(table.select(list(columns)) if columns else table)
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def assert_rows(
    table: DataFrame | pa.Table, expected: list[tuple], *columns: str
) -> None:
    """Assert that the table contains exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual = sorted_rows(table, *columns)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(x, rel=1e-9, abs=1e-12) if isinstance(x, float) else x
                for x in expected_row
            )
            assert (
                actual_row == approx_row
            ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple]:
    types = (
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, types, strict=True))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows(actual, sorted_rows(expected))
