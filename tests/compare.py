"""Helpers for comparing Spark results with expected rows computed in DuckDB or Python."""

import math
from collections import defaultdict, namedtuple
from collections.abc import Callable, Hashable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from callmeter.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over each input table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _to_tuples(table: pa.Table) -> list[tuple]:
    def normalize_timezone(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return [
        tuple(map(normalize_timezone, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and return its rows."""
    return _to_tuples(connect_duckdb(data_dir).sql(query).to_arrow_table())


def read_table_rows(data_dir: str, name: str = "agent_events") -> list[tuple]:
    """Read an input table as named tuples without using Spark."""
    table = pq.read_table(table_path(data_dir, name))
    return list(map(namedtuple("Row", table.column_names)._make, _to_tuples(table)))


def group_by_key(
    rows: Iterable[tuple], key: Callable[[tuple], Hashable]
) -> dict[Hashable, list]:
    """Group rows by key, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def truncate_to_hour(timestamp: datetime) -> datetime:
    """Truncate a timestamp to the start of its hour."""
    return timestamp.replace(minute=0, second=0, microsecond=0)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding error."""
    actual, expected = (
        sorted(
            collect_rows(side) if isinstance(side, DataFrame) else side,
            key=_row_sort_key,
        )
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
