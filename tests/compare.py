"""Order-insensitive row comparison helpers with floating-point tolerance."""

import datetime as dt
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fxstrata.queries.sql import duckdb_sql
from fxstrata.schemas import INPUT_TABLES

# A gain is the difference of two large sums, so rounding error scales with the sums, not the gain.
ABSOLUTE_TOLERANCES = {"month_end_revaluation": 1e-4}


def collect_sorted(
    result: DataFrame | pa.Table | Iterable, *columns: str
) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def assert_same_rows(
    actual, expected, tolerance: float = 1e-9, margin: float = 0.0
) -> None:
    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance, margin
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def run_reference_sql(query_name: str, dataset_dir: Path) -> pa.Table:
    """Run the query's reference SQL in DuckDB against the tables in `dataset_dir`."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{dataset_dir}/{table}.parquet'")
        return conn.sql(duckdb_sql(query_name)).to_arrow_table()


def assert_matches_sql(result: DataFrame, query_name: str, dataset_dir: Path) -> int:
    """Assert that `result` matches the reference SQL and return the number of rows compared."""
    expected = run_reference_sql(query_name, dataset_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected, margin=ABSOLUTE_TOLERANCES.get(query_name, 0.0))
    return expected.num_rows


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float, margin: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100 + margin
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        matches = (
            _is_close(*pair, tolerance, margin) for pair in zip(actual, expected)
        )
        return len(actual) == len(expected) and all(matches)
    return actual == expected
