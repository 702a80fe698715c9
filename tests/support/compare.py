"""Helpers for comparing results as multisets of rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from indexpanel.sources.tables import SCHEMAS, table_path


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the input tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _row_sort_key(row: tuple) -> tuple:
    """Sort by the non-float columns first, so that floating-point error can't misalign the compared rows."""
    exact_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return type(left) is type(right) and left == right

    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra rows {actual_rows[len(expected_rows):][:3]}, missing rows {expected_rows[len(actual_rows):][:3]}"
