"""Snapshot source database tables into the raw layer to initialize or recover replication."""

import re
import threading
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from policylens.cdc.raw_layer import COPYING, REPLICATING, STOPPED, RawLayer
from policylens.operators.frames import row_counts, union_with_table_name
from policylens.runtime import run_in_parallel
from policylens.schema import DELETED, INSERTED_AT, UPDATED_AT
from policylens.sources.landed import Tables


def take_snapshot(
    source: Tables,
    raw: RawLayer,
    snapshot_at: datetime,
    pattern: str = ".*",
    again: bool = False,
    position: int | None = None,
) -> DataFrame:
    """Copy the source tables whose names match `pattern`, and return source and landed row counts.

    Names are lowercased. Each table is committed as soon as its copy completes, so a rerun copies
    only new or incomplete tables, unless `again` forces a full refresh. A table that no longer
    matches keeps its rows but stops replicating.

    `position` is the change log offset that the source's rows reflect. It is saved with each table
    so later merges skip changes up to that offset. A table with a different position is recopied.
    """
    selected = {
        name.lower(): name
        for name in source
        if re.fullmatch(pattern, name, re.IGNORECASE)
    }
    if not selected:
        raise ValueError(
            f"No source table matches {pattern!r}; there are {sorted(source)}"
        )

    def is_current(name: str) -> bool:
        same_position = position in (None, raw.snapshot_positions.get(name))
        return raw.states.get(name) == REPLICATING and same_position

    pending = [name for name in selected if again or not is_current(name)]
    raw.set_states(
        dict.fromkeys(raw.states.keys() - selected, STOPPED)
        | dict.fromkeys(pending, COPYING)
    )
    commit_lock = threading.Lock()

    def copy_table(name: str) -> None:
        staged = raw.store.stage(
            name, _add_cdc_columns(source[selected[name]], snapshot_at)
        )
        with commit_lock:
            raw.replace_tables({name: staged}, position)

    run_in_parallel(raw.spark, pending, copy_table)
    source_counts = row_counts(
        {name: source[selected[name]] for name in selected}, "source_rows"
    )
    landed_stats = union_with_table_name(
        {name: _summarize_table(raw[name]) for name in selected}
    )
    return source_counts.join(landed_stats, "table_name")


def _add_cdc_columns(df: DataFrame, snapshot_at: datetime) -> DataFrame:
    return df.toDF(*map(str.lower, df.columns)).withColumns(
        {
            INSERTED_AT: lit(snapshot_at),
            UPDATED_AT: lit(snapshot_at),
            DELETED: lit(False),
        }
    )


def _summarize_table(df: DataFrame) -> DataFrame:
    row_id = df[0].cast("string").try_cast("long")
    return df.agg(
        count("*").alias("landed_rows"),
        lit(len(df.columns)).alias("column_count"),
        F.min(row_id).alias("min_id"),
        F.max(row_id).alias("max_id"),
        F.max(INSERTED_AT).alias("snapshot_at"),
    )
