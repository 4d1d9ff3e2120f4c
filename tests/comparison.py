"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stockloom.sources.tables import TABLES
from stockloom.sql import load_sql


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            row, expected_row
        ), f"\nfound    {row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def query_tables(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(
    result_df: DataFrame, job: Callable, data_dir: str | Path
) -> None:
    """Assert that a job's result matches the output of its reference SQL."""
    columns, expected = query_tables(data_dir, load_sql(job))
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


def current_version(table_dir: Path) -> Path:
    """Return a table's latest version directory, which a non-Spark reader would use."""
    return max(table_dir.glob("version=*"))


def _sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(
        map(plain, rows), key=lambda row: (_sort_key(row, False), _sort_key(row, True))
    )


def _sort_key(value, include_floats: bool):
    if isinstance(value, tuple):
        return 1, [_sort_key(item, include_floats) for item in value]
    if value is None or (isinstance(value, float) and not include_floats):
        return (0,)
    return 1, value


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right
