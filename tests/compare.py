"""Helpers for comparing Spark results with DuckDB reference SQL run on the same tables."""

from __future__ import annotations

import inspect
import json
import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from types import ModuleType
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from ticketlake.session import run_concurrently
from ticketlake.sources.tables import INPUT_SCHEMAS, table_path

JSON_COLUMNS = ("data",)


def collect_sql_test_cases(*modules: ModuleType) -> list:
    """Return a test case for each function that has a matching ``<NAME>_SQL`` constant in its module."""
    return [
        pytest.param(function, sql, id=name)
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and (sql := getattr(module, f"{name.upper()}_SQL", None))
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(column: str, value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if column in JSON_COLUMNS:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def _rows(table: pa.Table, ordered: bool) -> list[tuple]:
    rows = [
        tuple(_normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    ]
    if ordered:
        return rows
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_table(
    actual: pa.Table, expected: pa.Table, *, ordered: bool = False
) -> None:
    """Assert that column names and rows match, comparing floats with a tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _rows(actual, ordered), _rows(expected, ordered), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, *, ordered: bool = False
) -> None:
    assert_same_table(actual.toArrow(), run_sql(sql, data_dir), ordered=ordered)


def assert_query_matches_sql(
    spark: SparkSession,
    query: Callable,
    sql: str,
    data_dirs: Iterable[str],
    *,
    ordered: bool = False,
) -> None:
    """Compare ``query`` with ``sql`` on all data directories concurrently, since small Spark jobs mostly wait."""

    def compare_results(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark, data_dir), sql, data_dir, ordered=ordered)
        except Exception as exc:
            exc.add_note(f"with the tables in {data_dir}")
            raise

    run_concurrently(spark, compare_results, data_dirs)
