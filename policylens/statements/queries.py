"""Statement jobs over a data directory. Writes go to `target`, or a scratch path by default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from policylens.cdc.raw_layer import RawLayer
from policylens.functions.liveness import live
from policylens.runtime import new_scratch_path
from policylens.schema import POLICIES
from policylens.sources.landed import batch_statements, read_landed_tables
from policylens.sources.store import Store
from policylens.statements import batch, deletes, inserts, kinds, updates


def _read_with_old_value(
    spark: SparkSession, data_dir: str, name: str, column: str
) -> DataFrame:
    """Read a table's live rows and copy `column` to `old_<column>`."""
    return live(read_landed_tables(spark, data_dir)[name]).withColumn(
        f"old_{column}", col(column)
    )


def incremental_batch_apply(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply all pending statements and report each table's row counts before and after."""
    raw = RawLayer(spark, target or new_scratch_path(spark, "warehouse")).adopt(
        data_dir
    )
    return batch.run_batch(raw, batch_statements(spark, data_dir))


def statement_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending inserts, updates and deletes by day, table and kind."""
    return kinds.count_daily_statements(batch_statements(spark, data_dir))


def assign_insert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insert's id and outcome, rejecting explicit ids that are already in use."""
    return inserts.assign_keys(
        read_landed_tables(spark, data_dir), batch_statements(spark, data_dir)
    )


def insert_policies_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserted policies with ids, policy numbers and defaults populated."""
    statements = batch_statements(spark, data_dir)
    keys = inserts.assign_keys(
        read_landed_tables(spark, data_dir), statements, [POLICIES.name]
    )
    return inserts.build_inserted_rows(POLICIES, statements, keys).drop("stmt_no")


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's status and approved amount after the guarded status transitions."""
    claims = _read_with_old_value(spark, data_dir, "claims", "status")
    return updates.move_claims(claims, batch_statements(spark, data_dir)).select(
        "claim_id",
        "old_status",
        "status",
        "approved_amount",
        "updated_at",
        "applied",
        "skipped",
    )


def policy_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's status after applying expiries, cancellations and suspensions."""
    policies = _read_with_old_value(spark, data_dir, "policies", "status")
    return updates.change_policy_statuses(
        policies, batch_statements(spark, data_dir)
    ).select("policy_id", "old_status", "status", "updated_at", "applied", "skipped")


def customer_address_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's address after applying the address updates."""
    customers = _read_with_old_value(spark, data_dir, "customers", "state")
    return updates.change_addresses(
        customers, batch_statements(spark, data_dir)
    ).select(
        "customer_id",
        "address_line1",
        "city",
        "state",
        "zip_code",
        "updated_at",
        "old_state",
        col("applied").alias("update_count"),
    )


def decision_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each underwriting decision after applying the overrides."""
    decisions = _read_with_old_value(
        spark, data_dir, "underwriting_decisions", "decision"
    )
    return updates.override_decisions(
        decisions, batch_statements(spark, data_dir)
    ).select(
        "decision_id",
        "policy_id",
        "decision_date",
        "old_decision",
        "decision",
        "premium_adjustment_pct",
        "notes",
        col("applied").alias("override_count"),
    )


def policy_cascade_delete(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the risk factor deletes and policy purges, and return the deleted rows."""
    store = Store(spark, target or new_scratch_path(spark, "purged"))
    return deletes.run_deletes(
        read_landed_tables(spark, data_dir), batch_statements(spark, data_dir), store
    )


def deletable_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled policies without claims and counts of the child rows a purge would delete."""
    return deletes.deletable_policies(read_landed_tables(spark, data_dir))
