"""Claim status history (SCD Type 2), reconstructed from the change log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from policylens.cdc.changes import DELETE, get_table_changes
from policylens.operators.ordered import BLOCK_COLUMN, split_hot_keys
from policylens.runtime import checkpoint
from policylens.schema import CLAIMS


def build_claim_status_intervals(log: DataFrame) -> DataFrame:
    """Return one interval per maximal run of a claim's consecutive changes with the same status.

    A delete closes an interval and is not part of any. To handle skew, hot keys are first merged
    within blocks, and only each block's first and last intervals are then merged across blocks.
    """
    changes = (
        get_table_changes(log, CLAIMS)
        .select(
            "claim_id",
            col("seq").alias("from_seq"),
            "status",
            (col("op") == DELETE).alias("is_delete"),
            col("committed_at").alias("valid_from"),
        )
        .distinct()
        .withColumns(
            {
                "change_count": lit(1),
                "next": lit(None).cast(
                    "struct<valid_from:timestamp,is_delete:boolean>"
                ),
            }
        )
    )
    unskewed, skewed = split_hot_keys(changes, "claim_id", ["from_seq"])
    intervals = _merge_consecutive_intervals(unskewed, "claim_id")
    if skewed is not None:
        block_intervals = checkpoint(
            _merge_consecutive_intervals(skewed, "claim_id", BLOCK_COLUMN).drop(
                BLOCK_COLUMN
            )
        )
        is_boundary = (col("run") == 1) | col("next").isNull()
        boundary_intervals = _merge_consecutive_intervals(
            block_intervals.filter(is_boundary), "claim_id"
        )
        intervals = intervals.unionByName(
            block_intervals.filter(~is_boundary)
        ).unionByName(boundary_intervals)

    ends_in_delete = col("next.is_delete")
    return intervals.filter(~col("is_delete")).select(
        "claim_id",
        "from_seq",
        "status",
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        "change_count",
        when(ends_in_delete, "delete")
        .when(~ends_in_delete, "status")
        .alias("ended_by"),
    )


def _merge_consecutive_intervals(
    intervals: DataFrame, *partition_cols: str
) -> DataFrame:
    """Merge consecutive intervals with the same state, numbered from 1 per partition as `run`.

    `next` describes the change that follows an interval, or is null if that is not yet known.
    An interval with a non-null `next` is closed, so the following interval starts a new run.
    """
    seq_window = Window.partitionBy(*partition_cols).orderBy("from_seq")
    state = struct("status", "is_delete")
    prev_open_state = lag(when(col("next").isNull(), state)).over(seq_window)
    next_change = lead(struct("valid_from", "is_delete")).over(seq_window)
    numbered = intervals.withColumns(
        {
            "starts": ~prev_open_state.eqNullSafe(state),
            "following": coalesce("next", next_change),
        }
    ).withColumn("run", count_if("starts").over(seq_window))
    return numbered.groupBy(*partition_cols, "run", "status", "is_delete").agg(
        F.min("from_seq").alias("from_seq"),
        min_by("valid_from", "from_seq").alias("valid_from"),
        F.sum("change_count").alias("change_count"),
        max_by("following", "from_seq").alias("next"),
    )
