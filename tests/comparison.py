"""Helpers for comparing Spark results with DuckDB results computed from the same Parquet inputs."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fillbook.schemas import INPUT_SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in the folder."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float fields first, so that floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_fields = [
            (value is None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return (
            [value is None for value in row],
            exact_fields,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert equal rows in any order, including duplicates. Floats must match to nine digits, other values exactly."""
    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result, ignoring ``refreshed_at``."""
    df = df.drop("refreshed_at")
    with connect(folder) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
        assert_same_rows(df.collect(), expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
