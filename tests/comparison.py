"""Compare query results against DuckDB, ignoring row order and small floating-point differences."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return pa.table(connection.sql(sql))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | tuple | None)
    ]
    return exact_values, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_equal(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, as (found, expected): {mismatches[0]}"


def _iter_rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual_df` has the same columns and rows as the DuckDB query result."""
    expected = run_duckdb(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(_iter_rows(actual_df.toArrow()), _iter_rows(expected))
