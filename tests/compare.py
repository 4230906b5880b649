"""Helpers for comparing Spark results with DuckDB or plain Python reference results."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from policylens.definitions import build_sql_definition
from policylens.schema import TABLES
from policylens.sources.landed import Tables
from tests.books import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("set TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"create view {name} as from '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_dicts(rows: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Convert rows to dictionaries, with timestamps in UTC."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def index_by_key(df: DataFrame, key: str) -> dict:
    rows = to_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    actual, expected = to_dicts(actual), to_dicts(expected)
    float_columns = {
        column for row in actual for column in row if isinstance(row[column], float)
    }

    def sort_key(row: dict) -> list[tuple]:
        sort_columns = sorted(row, key=lambda column: (column in float_columns, column))
        return [(row[column] is None, row[column]) for column in sort_columns]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _values_match(actual_row[c], expected_row[c])
        }
        assert not mismatches, (mismatches, actual_row)


def assert_matches_definition(
    actual_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the columns, types and rows match the result of the query's SQL definition."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, build_sql_definition(query_name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_all_tables_merged(raw_tables: Tables, data_dir: str) -> None:
    """Assert that each raw table equals its source in `data_dir` with the full change log merged in."""
    merged = run_sql(data_dir, build_sql_definition("merged_rows"))
    for name, table in TABLES.items():
        expected = merged.filter(pc.field("table_name") == name)
        assert_same_rows(raw_tables[name], expected.select(table.landed_schema.names))
