"""Join helpers that let adaptive query execution (AQE) split skewed partitions.

Spark splits a skewed join partition only if both sides come directly from a shuffle, and in a
left join only on the left side. These helpers rewrite two other common patterns into that form.
None of them forces a broadcast: Spark picks one when runtime statistics show a side is small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, first, when


def join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join uniquely keyed parents to their children, tolerating skew on the child side.

    Unmatched parents get a null placeholder child so that an inner join can be used. If the caller
    later requires a non-null child column, the optimizer removes that step.
    """
    unmatched_keys = parents.select(key).join(
        children.select(key).distinct(), key, "left_anti"
    )
    return parents.join(
        children.unionByName(unmatched_keys, allowMissingColumns=True), key
    )


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a summary that was just aggregated or joined on the same key.

    Spark would reuse the summary's partitioning and propagate it downstream, keeping all rows of
    a hot key in one task. Avoiding that costs one extra shuffle of the summary.
    """
    return _hide_partitioning(df.join(_hide_partitioning(summary, key), key, how), key)


def join_optional(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a uniquely keyed lookup table, allowing join elimination if its columns are unused.

    Grouping by the join key leaves the data unchanged but proves its uniqueness to the optimizer.
    """
    agg_exprs = [
        first(column).alias(column) for column in lookup.columns if column != key
    ]
    return df.join(lookup.groupBy(key).agg(*agg_exprs), key, "left")


def _hide_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Wrap the key in a no-op expression so the planner can't reuse the existing partitioning."""
    return df.withColumn(key, when(col(key).isNotNull(), col(key)))
