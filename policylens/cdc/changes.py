"""Change log filtering, compaction and volume metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from policylens.functions.dates import utc_date
from policylens.operators.frames import get_latest_per_key
from policylens.schema import CDC_TABLES, Table

INSERT, UPDATE, DELETE = "I", "U", "D"


def row_key() -> Column:
    """Return the primary key of the changed or inserted row, or null for non-CDC tables."""
    cases = " ".join(
        f"WHEN '{name}' THEN {table.key}" for name, table in CDC_TABLES.items()
    )
    return expr(f"CASE table_name {cases} END")


def _is_row_change() -> Column:
    return col("op").isin(INSERT, UPDATE, DELETE)


def get_row_changes(log: DataFrame) -> DataFrame:
    """Add `row_key` and filter out heartbeats, unknown operations and entries with a null key."""
    keyed = log.withColumn("row_key", row_key())
    return keyed.filter(_is_row_change() & col("row_key").isNotNull())


def get_table_changes(log: DataFrame, table: Table) -> DataFrame:
    """Return the row changes for one table."""
    matches_table = (col("table_name") == table.name) & col(table.key).isNotNull()
    return log.filter(matches_table & _is_row_change())


def compact_change_log(log: DataFrame) -> DataFrame:
    """Return the latest change per key, with its full row image and delivery and change counts.

    Counts are aggregated separately over a narrow projection: a distinct count in the same
    aggregation would shuffle every row image instead of one per key.
    """
    changes = get_row_changes(log)
    keys = ["row_key", "table_name"]
    counts = changes.groupBy(*keys).agg(
        count("*").alias("deliveries"),
        count_distinct("seq").alias("change_count"),
        F.min("seq").alias("first_seq"),
    )
    packed = changes.select(
        *keys, "seq", struct(log.drop("table_name").columns).alias("entry")
    )
    return counts.join(
        get_latest_per_key(packed, keys, "seq").select(*keys, "entry.*"), keys
    )


def compute_daily_volume(log: DataFrame) -> DataFrame:
    """Count deliveries, distinct changes and replays by UTC commit date, table and operation."""
    return (
        log.groupBy(utc_date("committed_at").alias("commit_date"), "table_name", "op")
        .agg(
            count("*").alias("deliveries"), count_distinct("seq").alias("change_count")
        )
        .withColumn("replays", col("deliveries") - col("change_count"))
    )
