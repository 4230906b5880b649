"""Referential integrity checks for rows whose parent is missing or deleted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from policylens.cdc.merge import SEQ, to_table_updates
from policylens.functions.liveness import is_tombstone, live
from policylens.functions.measures import zero_if_null
from policylens.operators.frames import (
    get_latest_per_key,
    union_with_table_name,
    union_all,
)
from policylens.runtime import run_in_parallel
from policylens.schema import CDC_TABLES, TABLES, Field, Table
from policylens.sources.landed import Tables
from policylens.sources.scratch import materialize_shared_table

_FOREIGN_KEYS = [
    (name, key) for name, table in TABLES.items() for key in table.foreign_keys
]


def foreign_key_counts(raw: Tables) -> DataFrame:
    """Count live rows with a null reference, missing parent or deleted parent per foreign key.

    Child rows are pre-aggregated by parent id, so each key contributes only one row to the join.
    """
    is_null = col("parent_id").isNull()
    is_missing = ~is_null & col("parent_deleted").isNull()
    conditions = {
        "null_references": is_null,
        "references_checked": ~is_null,
        "missing_parent": is_missing,
        "deleted_parent": col("parent_deleted"),
    }
    measures = [
        *(
            zero_if_null(F.sum(when(cond, col("count")))).alias(n)
            for n, cond in conditions.items()
        ),
        count_if(is_missing).alias("distinct_missing_ids"),
    ]

    def count_references(name: str, key: Field) -> DataFrame:
        parent_id = col(key.name).alias("parent_id")
        parents = raw[key.parent].select(
            parent_id, is_tombstone().alias("parent_deleted")
        )
        child_counts = live(raw[name]).groupBy(parent_id).count()
        return child_counts.join(parents, "parent_id", "left").select(
            lit(name).alias("table_name"), lit(key.name).alias("column_name"), *measures
        )

    return union_all(count_references(name, key) for name, key in _FOREIGN_KEYS)


def orphans_after_changes(raw: Tables, change_log: DataFrame) -> DataFrame:
    """Return one row per live row and foreign key with no live parent after the CDC merge.

    `is_new` is true unless the row was already a live orphan with the same parent id before the
    merge. Rows carry before and after images, so one join checks both states. Merged parent
    tables are materialized because they are read several times.
    """
    images = {
        name: _get_before_and_after_images(raw[name], change_log, table)
        for name, table in TABLES.items()
    }
    cdc_parents = {key.parent for _, key in _FOREIGN_KEYS} & CDC_TABLES.keys()
    images |= run_in_parallel(
        change_log.sparkSession,
        cdc_parents,
        lambda name: materialize_shared_table(images[name]),
    )

    def find_orphans(table: Table) -> DataFrame:
        df = images[table.name].filter(~col("after.deleted"))
        delete_flags = struct(
            col("before.deleted").alias("was_deleted"), "after.deleted"
        )
        for key in table.foreign_keys:
            parents = images[key.parent].select(
                col("id").alias(key.name), delete_flags.alias(key.parent)
            )
            df = df.select("*", f"after.{key.name}").join(parents, key.name, "left")
        findings = array(*map(_orphan_reason, table.foreign_keys))
        return df.select(col("id").alias("row_key"), inline(findings)).dropna()

    return union_with_table_name(
        {name: find_orphans(TABLES[name]) for name in dict(_FOREIGN_KEYS)}
    )


def _orphan_reason(key: Field) -> Column:
    """Return the foreign key violation of a row joined to its parent, or null if there is none."""
    parent_id = col(key.name)
    parent = col(key.parent)
    had_same_parent = ~col("before.deleted") & (col("before")[key.name] == parent_id)
    was_orphan = had_same_parent.eqNullSafe(True) & ~parent["was_deleted"].eqNullSafe(
        False
    )
    finding = struct(
        lit(key.name).alias("column_name"),
        parent_id.alias("parent_id"),
        when(parent["deleted"], "deleted").otherwise("missing").alias("reason"),
        (~was_orphan).alias("is_new"),
    )
    return when(parent_id.isNotNull() & ~parent["deleted"].eqNullSafe(False), finding)


def _get_before_and_after_images(
    landed_df: DataFrame, change_log: DataFrame, table: Table
) -> DataFrame:
    """Return each row's `id` with its delete flag and foreign keys `before` and `after` merging."""
    image = struct(
        is_tombstone().alias("deleted"), *(key.name for key in table.foreign_keys)
    )
    row_id = col(table.key).alias("id")
    before_df = landed_df.select(row_id, image.alias("before"))
    if table.is_staff:
        return before_df.withColumn("after", col("before"))
    updates_df = to_table_updates(change_log, table).select(
        row_id, SEQ, image.alias("after")
    )
    joined_df = before_df.join(
        get_latest_per_key(updates_df, ["id"], SEQ), "id", "full"
    )
    return joined_df.select("id", "before", coalesce("after", "before").alias("after"))
