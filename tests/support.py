"""Helpers for running equivalent queries in Spark and DuckDB and comparing the results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillstar.queries.catalog import expected_sql, with_star_relations
from tillstar.schemas import RAW_SCHEMAS

EXPECTED_SQL = expected_sql()


def connect_duckdb(shop: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the shop's raw tables registered as views."""
    connection = duckdb.connect()
    for table in RAW_SCHEMAS:
        path = Path(shop) / f"{table}.parquet"
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def expected_rows(shop: str, query_name: str) -> list[tuple]:
    """Return the expected rows for a named query by running its reference SQL."""
    return connect_duckdb(shop).execute(EXPECTED_SQL[query_name]).fetchall()


def query_reference_star(shop: str, statement: str) -> list[tuple]:
    """Run a SQL statement against the star schema relations used by the reference SQL."""
    return connect_duckdb(shop).execute(with_star_relations(statement)).fetchall()


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: Sequence) -> list:
    return [(x is None, round(x, 6) if isinstance(x, float) else x) for x in row]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that two collections contain the same rows, including duplicates, in any order."""
    actual = rows_of(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
