"""Resolve single risk factor deletes and cascading policy deletes (purges).

A purge always deletes the policy's factors and decisions. The policy itself is deleted only if it
is cancelled and has no claims. A claim with a null policy id could belong to any policy, so it
blocks the deletion of every policy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, when

from policylens.functions.liveness import live
from policylens.operators.frames import union_with_table_name, with_zeros
from policylens.operators.joins import join_summary
from policylens.operators.ordered import add_running_totals
from policylens.schema import TABLES
from policylens.sources.landed import LazyTables, Tables
from policylens.sources.store import Store
from policylens.statements.kinds import filter_by_kind

# The number of the statement that inserted a row or, for a policy, set its current status.
SINCE_STMT_NO = "since_stmt_no"
PRE_BATCH_STMT_NO = -(2**63)

PURGED_TABLES = ("risk_factors", "underwriting_decisions", "policies")


def deleted_rows(live_tables: Tables, statements: DataFrame) -> DataFrame:
    """Return the `table_name`, `row_key`, `policy_id` and cause of each deleted row.

    Rows in `live_tables` must have `SINCE_STMT_NO`. `stmt_no` and `kind` identify the first
    statement that deletes a row, or the policy's last purge for a child inserted between purges.
    """
    purges = filter_by_kind(statements, "purge_policy").select("policy_id", "stmt_no")
    purge_bounds = purges.groupBy("policy_id").agg(
        F.min("stmt_no").alias("first_purge"), F.max("stmt_no").alias("last_purge")
    )
    purge_cause = _delete_cause(
        coalesce(
            _stmt_no_if_row_exists("first_purge"), _stmt_no_if_row_exists("last_purge")
        ),
        "purge_policy",
    )
    factor_deletes = (
        filter_by_kind(statements, "delete_factor")
        .groupBy("factor_id")
        .agg(
            F.min("stmt_no").alias("first_delete"),
            F.max("stmt_no").alias("last_delete"),
        )
    )
    direct_cause = _delete_cause(
        coalesce(
            _stmt_no_if_row_exists("first_delete"),
            _stmt_no_if_row_exists("last_delete"),
        ),
        "delete_factor",
    )

    def select_deleted(df: DataFrame, key: str, cause: Column) -> DataFrame:
        df = df.select(col(key).alias("row_key"), "policy_id", cause.alias("cause"))
        return df.filter(col("cause").isNotNull()).select(
            "row_key", "policy_id", "cause.*"
        )

    factors = join_summary(
        live_tables["risk_factors"], purge_bounds, "policy_id", "left"
    )
    decisions = join_summary(
        live_tables["underwriting_decisions"], purge_bounds, "policy_id"
    )
    return union_with_table_name(
        {
            "risk_factors": select_deleted(
                factors.join(factor_deletes, "factor_id", "left"),
                "factor_id",
                least(purge_cause, direct_cause),
            ),
            "underwriting_decisions": select_deleted(
                decisions, "decision_id", purge_cause
            ),
            "policies": select_deleted(
                _find_successful_purges(live_tables, purges),
                "policy_id",
                _delete_cause(col("stmt_no"), "purge_policy"),
            ),
        }
    )


def find_next_purges(children: DataFrame, key: str, statements: DataFrame) -> DataFrame:
    """Find the first purge of each child's policy at or after `SINCE_STMT_NO`, if any.

    Returns `key` and `purged_at`, the purge's statement number. Purges are numbered per policy, so
    each child joins only to the next one.
    """
    purges = filter_by_kind(statements, "purge_policy").select(
        "policy_id", col("stmt_no").alias(SINCE_STMT_NO)
    )
    events = purges.unionByName(
        children.select(key, "policy_id", SINCE_STMT_NO), allowMissingColumns=True
    )
    is_purge = col(key).isNull()
    running_counts = add_running_totals(
        events, "policy_id", [SINCE_STMT_NO, key], {"purges": is_purge.cast("long")}
    )
    child_events = running_counts.filter(~is_purge).withColumn(
        "purges", col("purges") + 1
    )
    join_keys = ["policy_id", "purges"]
    numbered_purges = running_counts.filter(is_purge).select(
        *join_keys, col(SINCE_STMT_NO).alias("purged_at")
    )
    return child_events.join(numbered_purges, join_keys).select(key, "purged_at")


def _stmt_no_if_row_exists(stmt_no: str) -> Column:
    return when(col(stmt_no) >= col(SINCE_STMT_NO), col(stmt_no))


def _delete_cause(stmt_no: Column, kind: str) -> Column:
    return when(
        stmt_no.isNotNull(), struct(stmt_no.alias("stmt_no"), lit(kind).alias("kind"))
    )


def _find_successful_purges(live_tables: Tables, purges: DataFrame) -> DataFrame:
    """Find each policy's first purge after its cancellation and before its first claim."""
    claims = live_tables["claims"]
    first_claims = claims.groupBy("policy_id").agg(
        F.min(SINCE_STMT_NO).alias("first_claim")
    )
    first_orphan_claim = (
        claims.filter(col("policy_id").isNull()).agg(F.min(SINCE_STMT_NO)).scalar()
    )
    cancelled_policies = (
        live_tables["policies"]
        .filter(col("status") == "CANCELLED")
        .join(first_claims, "policy_id", "left")
        .select(
            "policy_id",
            SINCE_STMT_NO,
            least("first_claim", first_orphan_claim).alias("claimed"),
        )
    )
    stmt_no = col("stmt_no")
    claim_stmt_no = col("claimed")
    return (
        join_summary(purges, cancelled_policies, "policy_id")
        .filter(
            (stmt_no >= col(SINCE_STMT_NO))
            & (claim_stmt_no.isNull() | (stmt_no < claim_stmt_no))
        )
        .groupBy("policy_id")
        .agg(F.min("stmt_no").alias("stmt_no"))
    )


def run_deletes(raw: Tables, statements: DataFrame, store: Store) -> DataFrame:
    """Apply the deletes, commit the three tables and a log of deleted rows, and return the log."""
    pre_batch_stmt_no = lit(PRE_BATCH_STMT_NO)
    live_tables = LazyTables(
        raw, lambda name: live(raw[name]).withColumn(SINCE_STMT_NO, pre_batch_stmt_no)
    )
    delete_log = store.stage("deleted_rows", deleted_rows(live_tables, statements))

    def exclude_deleted(name: str) -> DataFrame:
        table = TABLES[name]
        deleted_df = store.read(delete_log).filter(col("table_name") == name)
        ids = deleted_df.select(col("row_key").alias(table.key))
        return live_tables[name].join(ids, table.key, "left_anti").select(table.columns)

    store.commit(
        store.stage_all(LazyTables(PURGED_TABLES, exclude_deleted))
        | {"deleted_rows": delete_log}
    )
    return store["deleted_rows"]


def deletable_policies(raw: Tables) -> DataFrame:
    """Return the policies that a purge would delete now, with their child row counts."""

    def count_children(name: str, count_col: str) -> DataFrame:
        return live(raw[name]).groupBy("policy_id").agg(count("*").alias(count_col))

    claims = live(raw["claims"]).select("policy_id")
    has_orphan_claim = claims.filter(col("policy_id").isNull()).exists()
    return (
        live(raw["policies"])
        .filter((col("status") == "CANCELLED") & ~has_orphan_claim)
        .select("policy_id", "policy_number", "customer_id")
        .join(claims.distinct(), "policy_id", "left_anti")
        .join(
            count_children("underwriting_decisions", "decision_count"),
            "policy_id",
            "left",
        )
        .join(count_children("risk_factors", "factor_count"), "policy_id", "left")
        .transform(with_zeros, "decision_count", "factor_count")
    )
