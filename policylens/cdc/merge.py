"""Merge row changes into a raw table. Deletes become tombstones; no row is ever removed.

Each stored row tracks its log position and whether it originated from the log. This makes merges
idempotent and independent of batch order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policylens.cdc.changes import DELETE, get_table_changes
from policylens.operators.frames import get_latest_per_key
from policylens.schema import DELETED, INSERTED_AT, UPDATED_AT, Table

SEQ = "_cdc_seq"
FROM_LOG = "_cdc_from_log"


def to_table_updates(log: DataFrame, table: Table) -> DataFrame:
    """Project a table's changes onto its raw schema, with the log position as `SEQ`."""
    return get_table_changes(log, table).selectExpr(
        *table.columns,
        f"received_at AS {INSERTED_AT}",
        f"received_at AS {UPDATED_AT}",
        f"op = '{DELETE}' AS {DELETED}",
        f"seq AS {SEQ}",
    )


def standing_updates(updates: DataFrame, key: str) -> DataFrame:
    """Deduplicate to the latest update per key by `SEQ`, keeping the earliest `INSERTED_AT`."""
    return get_latest_per_key(
        updates, [key], SEQ, **{INSERTED_AT: f"min({INSERTED_AT})"}
    )


def apply_updates(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Merge deduplicated updates with the matching existing rows and return the rows to upsert."""
    if SEQ not in existing.columns:
        existing = existing.selectExpr(
            "*", f"bigint(NULL) AS {SEQ}", f"false AS {FROM_LOG}"
        )

    is_newer = f"new.{SEQ} IS NOT NULL AND (old.{SEQ} IS NULL OR new.{SEQ} > old.{SEQ})"
    from_log = f"old.{key} IS NULL OR old.{FROM_LOG} IS TRUE"
    min_inserted_at = f"least(old.{INSERTED_AT}, new.{INSERTED_AT})"
    merge_exprs = {
        **{column: f"old.`{column}`" for column in existing.columns},
        **{
            column: f"if({is_newer}, new.{column}, old.{column})"
            for column in updates.columns
        },
        INSERTED_AT: f"if({from_log}, {min_inserted_at}, old.{INSERTED_AT})",
        FROM_LOG: from_log,
    }
    joined = updates.alias("new").join(
        existing.alias("old"), F.expr(f"old.{key} = new.{key}"), "left"
    )
    return joined.selectExpr(
        *(f"{expr} AS `{column}`" for column, expr in merge_exprs.items())
    )


def build_current_rows_sql(table: Table, base_sql: str, pending_sql: str | None) -> str:
    """Build the merge-on-read query for a raw table from its base and pending row queries."""
    schema = table.landed_schema
    casts = ", ".join(
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    )
    if pending_sql is None:
        return f"SELECT {casts} FROM ({base_sql})"
    latest_exprs = {name: f"max_by({name}, {SEQ})" for name in schema.names}
    latest_exprs |= {table.key: table.key, INSERTED_AT: f"min({INSERTED_AT})"}
    return f"""
        WITH pending AS ({pending_sql})
        SELECT {casts} FROM ({base_sql}) LEFT ANTI JOIN pending USING ({table.key})
        UNION ALL
        SELECT {", ".join(latest_exprs.values())} FROM pending GROUP BY {table.key}
    """
