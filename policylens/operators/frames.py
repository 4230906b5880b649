"""DataFrame helpers for unions, deduplication by key, and ranking."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, expr, lit, row_number


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same schema, adding each one's name as a leading `table_name` column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def row_counts(tables: Mapping[str, DataFrame], count_column: str) -> DataFrame:
    """Return one row per table, with its `table_name` and its row count in `count_column`."""
    row_count = count("*").alias(count_column)
    return union_with_table_name(
        {name: df.select(row_count) for name, df in tables.items()}
    )


def with_zeros(rows: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls with 0 in `columns`, typically counts and sums after an outer join."""
    return rows.fillna(0, list(columns))


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: str, **agg_overrides: str
) -> DataFrame:
    """Return the row with the highest `version` per key. Tied rows must be exact duplicates.

    Keyword arguments override a column's aggregate with a SQL expression. Unlike a window, an
    aggregation reduces frequently updated keys before the shuffle and allows column pruning.
    """
    agg_exprs = {
        column: agg_overrides.get(column, f"max_by(`{column}`, `{version}`)")
        for column in rows.columns
        if column not in keys
    }
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items())
    )


def add_position(summary: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based row number as a leading `position` column.

    The window runs in a single task, so use it only on small data, such as one row per product.
    """
    return summary.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n(rows: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first `n` rows in sort order with their `position`. Safe for any input size."""
    return add_position(rows.orderBy(*order_by).limit(n), *order_by)
