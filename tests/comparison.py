"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from __future__ import annotations

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run ``query`` over views of the tables in ``data_dir`` and return column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    result = connection.sql(query)
    return list(result.columns), [tuple(row) for row in result.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert result_df.columns == columns
    assert_same_rows([tuple(row) for row in result_df.collect()], expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no cross or nested-loop join, Python UDF or unpartitioned window."""
    plan = get_executed_plan(df)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|Python", plan), plan
    assert not re.search(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan
    ), plan


def _row_sort_key(row: tuple) -> list:
    return [(value is not None, 0 if value is None else value) for value in row]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
