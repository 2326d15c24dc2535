"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tests.support.rows import INPUT_TABLES

Rows = DataFrame | Iterable[dict]


def to_records(rows: Rows) -> list[dict]:
    return (
        [row.asDict() for row in rows.collect()]
        if isinstance(rows, DataFrame)
        else list(rows)
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row)
        for row in df.select(*columns)
        .coalesce(1)
        .sortWithinPartitions(*columns)
        .collect()
    ]


def load_into_duckdb(input_dir: str):
    """Return a DuckDB connection loaded with a copy of each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE TABLE {table.name} AS FROM read_parquet('{input_dir}/{table.name}.parquet')"
        )
    return connection


def query_records(connection, sql: str) -> list[dict]:
    relation = connection.sql(sql)
    columns = relation.columns
    return [dict(zip(columns, row)) for row in relation.fetchall()]


def replace_key_with_rank(rows: Rows, key: str) -> list[dict]:
    """Assert that a possibly non-contiguous key is unique, then replace it with its rank."""
    rows = sorted(to_records(rows), key=lambda row: row[key])
    assert len({row[key] for row in rows}) == len(rows)
    return [{**row, key: rank} for rank, row in enumerate(rows, 1)]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""

    def get_sort_key(row: dict) -> list:
        return [
            (value is None, value)
            for _, value in sorted(row.items())
            if not isinstance(value, float)
        ]

    actual, expected = (
        sorted(to_records(rows), key=get_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        floats_within_tolerance = {
            name: expected_row[name]
            for name, value in actual_row.items()
            if isinstance(value, float)
            and math.isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12)
        }
        assert actual_row | floats_within_tolerance == expected_row
    assert len(actual) == len(expected)
