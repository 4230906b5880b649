"""Apply a batch of statements to the warehouse tables.

The batch is resolved into changed rows, which are merged like CDC records. This avoids rewriting
large tables, and deleted rows remain as tombstones so their ids can't be reused. A warehouse is
updated either by statement batches or by a change log, not both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    size,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from policylens.cdc.merge import SEQ
from policylens.cdc.raw_layer import RawLayer
from policylens.functions.liveness import live
from policylens.operators.frames import row_counts, union_all
from policylens.runtime import run_in_parallel
from policylens.schema import (
    AMOUNT,
    CDC_TABLES,
    CLAIMS,
    DELETED,
    INSERTED_AT,
    STATEMENT_SCHEMA,
    TABLES,
    UPDATED_AT,
    Table,
)
from policylens.sources.landed import LazyTables, Tables
from policylens.sources.scratch import intermediate_tables
from policylens.sources.store import Store
from policylens.statements import deletes, inserts, updates
from policylens.statements.deletes import PRE_BATCH_STMT_NO, SINCE_STMT_NO
from policylens.statements.kinds import filter_by_kind
from policylens.statements.updates import LAST_STATEMENT

HIGHEST_IDS = "highest_ids"
REFUSED_STATEMENTS = "refused_statements"
BATCH_REPORT = "batch_report"
EXECUTED_STATEMENTS = "statements_run"

_UPDATE_HANDLERS = {
    "customers": ("address", updates.change_addresses),
    "policies": ("policy_status", updates.change_policy_statuses),
    "underwriting_decisions": ("override", updates.override_decisions),
    "claims": ("claim_status", updates.move_claims),
}


class RenumberedBatchError(RuntimeError):
    """Raised when a new statement is numbered at or below the last executed statement."""


def save_highest_ids(raw: RawLayer) -> DataFrame:
    """Save and return each table's maximum id, so batch authors can allocate ids above it."""
    raw.store.replace({HIGHEST_IDS: inserts.highest_ids(raw)})
    return raw.store[HIGHEST_IDS]


def run_batch(raw: RawLayer, statements: DataFrame) -> DataFrame:
    """Apply the statements that haven't been executed yet and return per-table row counts.

    The changed tables, rejected statements, report and statement digests are committed atomically.
    A restart therefore either reruns the whole batch or, if it was committed, skips it and returns
    the saved report. Statement numbers must increase across batches.

    Inserts with a duplicate id and approvals that overflow the amount column are rejected. Both
    are recorded in `refused_statements`; the report counts only the rejected inserts.
    """
    store = raw.store
    if store.state.get(LAST_STATEMENT) is not None:
        is_new = col("stmt_no") > store.state[LAST_STATEMENT]
        _require_already_executed(statements.filter(~is_new), store)
        statements = statements.filter(is_new)
    last_stmt_no, end_micros = statements.agg(
        F.max("stmt_no"), F.max(unix_micros("issued_at"))
    ).first()
    if last_stmt_no is None and BATCH_REPORT in store:
        return store[BATCH_REPORT]
    landed_at = timestamp_micros(lit(end_micros).cast("long"))
    position = max(raw.log_positions.values(), default=0) + 1
    cdc_metadata = {
        INSERTED_AT: landed_at,
        UPDATED_AT: landed_at,
        SEQ: lit(position).cast("long"),
    }

    save_highest_ids(raw)
    before = LazyTables(TABLES, raw.read)
    with intermediate_tables(raw.spark) as materialize:
        keys = materialize(inserts.assign_keys(before, statements))
        upserts = run_in_parallel(
            raw.spark,
            CDC_TABLES,
            lambda name: materialize(
                _build_upserts(TABLES[name], before[name], statements, keys)
            ),
        )
        changed = {
            name: df.filter("is_changed").select(*TABLES[name].columns, SINCE_STMT_NO)
            for name, df in upserts.items()
        }
        before_deletes = LazyTables(
            changed,
            lambda name: _get_rows_before_deletes(TABLES[name], before, changed),
        )
        deleted_keys = materialize(
            deletes.deleted_rows(before_deletes, statements).select(
                "table_name", "row_key"
            )
        )
        staged = raw.stage_updates(
            LazyTables(
                changed,
                lambda name: _build_after_images(
                    TABLES[name], before, changed, deleted_keys, cdc_metadata
                ),
            )
        )
        after = LazyTables(TABLES, lambda name: raw.read(name, staged))
        audit_tables = {
            EXECUTED_STATEMENTS: store.stage_append(
                EXECUTED_STATEMENTS, _compute_digests(statements)
            ),
            REFUSED_STATEMENTS: store.stage_append(
                REFUSED_STATEMENTS, _get_refused_statements(keys, upserts["claims"])
            ),
            BATCH_REPORT: store.stage(
                BATCH_REPORT, _build_batch_report(before, after, keys, deleted_keys)
            ),
        }
    raw.commit(
        staged | audit_tables,
        dict.fromkeys(changed, position),
        **{LAST_STATEMENT: last_stmt_no},
    )
    return store[BATCH_REPORT]


def _compute_digests(statements: DataFrame) -> DataFrame:
    statement_json = to_json(struct(STATEMENT_SCHEMA.names), {"timeZone": "UTC"})
    return statements.select("stmt_no", xxhash64(statement_json).alias("digest"))


def _require_already_executed(statements: DataFrame, store: Store) -> None:
    unexecuted_df = _compute_digests(statements)
    if EXECUTED_STATEMENTS in store:
        unexecuted_df = unexecuted_df.join(
            store[EXECUTED_STATEMENTS], unexecuted_df.columns, "left_anti"
        )
    if row := unexecuted_df.first():
        raise RenumberedBatchError(
            f"Statement {row.stmt_no} has not run, but earlier batches reached number "
            f"{store.state[LAST_STATEMENT]}. Number the batch on from there."
        )


def _get_refused_statements(keys: DataFrame, claims: DataFrame) -> DataFrame:
    approvals = claims.select(
        explode("failed").alias("stmt_no"),
        lit(CLAIMS.name).alias("table_name"),
        col(CLAIMS.key).alias("row_key"),
    )
    return (
        keys.filter(col("outcome") == inserts.REFUSED)
        .drop("outcome")
        .unionByName(approvals)
    )


def _get_pre_batch_rows(table: Table, df: DataFrame) -> DataFrame:
    return live(df).select(*table.columns, lit(PRE_BATCH_STMT_NO).alias(SINCE_STMT_NO))


def _build_upserts(
    table: Table, existing_df: DataFrame, statements: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return the final values of the rows that the batch inserts, updates or fails to update.

    An update is a no-op if its target row is inserted later or has already been deleted.
    """
    inserted_df = inserts.build_inserted_rows(
        table, statements, keys
    ).withColumnRenamed("stmt_no", SINCE_STMT_NO)
    if table.name not in _UPDATE_HANDLERS:
        return inserted_df.withColumn("is_changed", lit(True))

    kind, apply_updates = _UPDATE_HANDLERS[table.name]
    df = _get_pre_batch_rows(table, existing_df).unionByName(inserted_df)
    inserted_keys = inserts.get_accepted_keys(keys, table).toDF(
        SINCE_STMT_NO, table.key
    )
    after_insert = col(SINCE_STMT_NO).isNull() | (col("stmt_no") > col(SINCE_STMT_NO))
    applicable_df = (
        filter_by_kind(statements, kind)
        .join(inserted_keys, table.key, "left")
        .filter(after_insert)
    )
    if kind == "override":
        targets = df.join(applicable_df, table.key, "left_semi")
        purges = deletes.find_next_purges(targets, table.key, statements)
        before_purge = col("purged_at").isNull() | (col("stmt_no") < col("purged_at"))
        applicable_df = applicable_df.join(purges, table.key, "left").filter(
            before_purge
        )
    if kind == "claim_status":
        applicable_df = _flag_oversized_approvals(applicable_df, df)

    df = apply_updates(df, applicable_df)
    if kind == "policy_status":
        df = df.withColumn(SINCE_STMT_NO, coalesce(LAST_STATEMENT, SINCE_STMT_NO))
    is_changed = (col(SINCE_STMT_NO) != PRE_BATCH_STMT_NO) | col(
        LAST_STATEMENT
    ).isNotNull()
    failed = col("failed") if "failed" in df.columns else array().cast("array<bigint>")
    return df.filter(is_changed | (size(failed) > 0)).select(
        *(col(field.name).cast(field.type) for field in table.fields),
        SINCE_STMT_NO,
        is_changed.alias("is_changed"),
        failed.alias("failed"),
    )


def _flag_oversized_approvals(statements: DataFrame, claims: DataFrame) -> DataFrame:
    estimates = claims.select(CLAIMS.key, "estimated_amount")
    amount = updates.compute_approved_amount(col("approval_factor"))
    is_oversized = amount.isNotNull() & amount.try_cast(AMOUNT).isNull()
    return (
        statements.drop("estimated_amount")
        .join(estimates, CLAIMS.key)
        .withColumn(updates.FAILS, (col("status") == "APPROVED") & is_oversized)
    )


def _get_rows_before_deletes(
    table: Table, before: Tables, changed: Tables
) -> DataFrame:
    """Return a table's live and inserted rows, with the changes needed to resolve deletes.

    Updates never move a row to another policy, so only policy status changes matter. An updated
    policy appears twice, but its pre-batch row was active and is therefore never purged.
    """
    new_versions = changed[table.name].filter(col(SINCE_STMT_NO) != PRE_BATCH_STMT_NO)
    return _get_pre_batch_rows(table, before[table.name]).unionByName(new_versions)


def _build_after_images(
    table: Table,
    before: Tables,
    changed: Tables,
    deleted_keys: DataFrame,
    cdc_metadata: dict[str, Column],
) -> DataFrame:
    """Build the final after-image of each affected row, ready to merge into the raw layer."""
    df = changed[table.name].drop(SINCE_STMT_NO)
    if table.name not in deletes.PURGED_TABLES:
        return df.withColumns(cdc_metadata | {DELETED: lit(False)})
    ids = deleted_keys.filter(col("table_name") == table.name).select(
        col("row_key").alias(table.key)
    )
    ids = ids.withColumn(DELETED, lit(True))
    delete_only_df = (
        before[table.name]
        .select(table.columns)
        .join(ids, table.key)
        .join(df, table.key, "left_anti")
    )
    df = df.join(ids, table.key, "left").fillna(False, DELETED)
    return df.unionByName(delete_only_df).withColumns(cdc_metadata)


def _build_batch_report(
    before: Tables, after: Tables, keys: DataFrame, deleted_keys: DataFrame
) -> DataFrame:
    """Count each table's inserts, rejected inserts, deletes, and live rows before and after."""

    def count_live_rows(tables: Tables, measure: str) -> DataFrame:
        counts = row_counts({name: live(tables[name]) for name in TABLES}, "count")
        return counts.withColumn("measure", lit(measure))

    insert_outcome = when(col("outcome") == inserts.REFUSED, "refused").otherwise(
        "inserted"
    )
    counts = union_all(
        [
            count_live_rows(before, "rows_before"),
            keys.groupBy("table_name", insert_outcome.alias("measure")).count(),
            deleted_keys.groupBy("table_name", lit("deleted").alias("measure")).count(),
            count_live_rows(after, "rows_after"),
        ]
    )
    measures = ["rows_before", "inserted", "refused", "deleted", "rows_after"]
    return (
        counts.groupBy("table_name").pivot("measure", measures).sum("count").fillna(0)
    )
