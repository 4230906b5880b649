"""Skew-tolerant, order-dependent operations per key.

A window or `collect_list` puts all rows of a key into one task. Here that happens only for
regular keys. A hot key's rows are split into consecutive blocks of bounded size, the blocks are
processed in parallel, and only one partial aggregate per block is merged.

`order_by` is always a list of column names, ascending with nulls first, and unique within a key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from policylens.runtime import checkpoint, get_numeric_setting
from policylens.sources.scratch import materialize_shared_table

BLOCK_COLUMN = "_block"
BLOCK_ROWS_SETTING = "spark.policylens.blockRows"
DEFAULT_BLOCK_ROWS = 20_000

# Hot key detection samples about this many rows from a key that fills one block.
_SAMPLES_PER_BLOCK = 200
# Maximum number of hot keys to list in a predicate. Above this, every key is treated as hot.
_LISTED_KEYS = 1_000


def split_hot_keys(
    rows: DataFrame, key: str, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into regular-key and hot-key rows. The latter is None if no key is hot.

    Hot rows get a `BLOCK_COLUMN` id that increases with `order_by`. Block boundaries are sampled,
    so a plan that reads the hot rows more than once must checkpoint them first.
    """
    rows_per_block = get_numeric_setting(
        rows.sparkSession, BLOCK_ROWS_SETTING, DEFAULT_BLOCK_ROWS
    )
    is_hot = _build_hot_key_predicate(rows, key, rows_per_block)
    if is_hot is None:
        return rows, None
    # Materialize first so that sampling the range boundaries doesn't rescan the whole input.
    hot_df = materialize_shared_table(rows.filter(is_hot))
    sorted_df = hot_df.repartitionByRange(key, *order_by).sortWithinPartitions(
        key, *order_by
    )
    blocks = sorted_df.withColumn(
        BLOCK_COLUMN, expr(f"monotonically_increasing_id() div {rows_per_block}")
    )
    return rows.filter(~is_hot), blocks


def _build_hot_key_predicate(
    rows: DataFrame, key: str, rows_per_block: int
) -> Column | None:
    fraction = min(1.0, _SAMPLES_PER_BLOCK / rows_per_block)
    sample_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_key_counts = sample_counts.filter(
        col("count") > rows_per_block * fraction
    ).take(_LISTED_KEYS + 1)
    if not hot_key_counts:
        return None
    if len(hot_key_counts) > _LISTED_KEYS:
        return lit(True)
    hot_keys = [row[key] for row in hot_key_counts]
    in_hot_keys = col(key).isin([value for value in hot_keys if value is not None])
    if None in hot_keys:
        return col(key).isNull() | in_hot_keys
    return col(key).isNotNull() & in_hot_keys


def add_running_totals(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per key for each entry in `value_exprs`. Values must be non-null."""

    def add_cumulative_sums(df: DataFrame, *partition_by: str) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {
                name: F.sum(value).over(running_window)
                for name, value in value_exprs.items()
            }
        )

    regular_df, hot_df = split_hot_keys(rows, key, order_by)
    result = add_cumulative_sums(regular_df, key)
    if hot_df is None:
        return result

    hot_df = checkpoint(hot_df)
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        hot_df.groupBy(key, BLOCK_COLUMN)
        .agg(*(F.sum(value).alias(name) for name, value in value_exprs.items()))
        .select(
            struct(key, BLOCK_COLUMN).alias("_place"),
            struct(
                *(
                    F.sum(name).over(preceding_blocks).alias(name)
                    for name in value_exprs
                )
            ).alias("_carried"),
        )
    )
    # Joining on a struct is null-safe: it matches even when the key inside it is null.
    joined = hot_df.withColumn("_place", struct(key, BLOCK_COLUMN)).join(
        block_offsets, "_place"
    )
    hot_totals = add_cumulative_sums(joined, "_place").withColumns(
        {
            name: col(name) + coalesce(col("_carried")[name], lit(0))
            for name in value_exprs
        }
    )
    return result.unionByName(hot_totals.select(result.columns))


def aggregate_in_order(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    build_aggregates: Callable[[Sequence[str]], list[Column]],
) -> DataFrame:
    """Reduce each key to one row using order-dependent aggregates.

    `build_aggregates(order_by)` returns the aggregates that combine consecutive rows. They must be
    associative and aliased to their input column names, since hot keys are aggregated in two
    stages: first within each block, then across blocks.
    """
    regular_df, hot_df = split_hot_keys(rows, key, order_by)
    result = regular_df.groupBy(key).agg(*build_aggregates(order_by))
    if hot_df is None:
        return result
    block_aggregates = hot_df.groupBy(key, BLOCK_COLUMN).agg(
        *build_aggregates(order_by)
    )
    return result.unionByName(
        block_aggregates.groupBy(key).agg(*build_aggregates([BLOCK_COLUMN]))
    )


def collect_ordered(column: str, order_by: Sequence[str]) -> Column:
    """Collect a group's values into an ordered array, for use with `aggregate_in_order`."""
    return sort_array(collect_list(struct(*order_by, column)))[column]
