"""Resolve last-write-wins updates and guarded status transitions.

Each update function returns its input rows with the updates applied, plus `applied` and `skipped`
(the row's counts of applied and skipped statements) and `last_stmt_no` (the number of the last
applied statement).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    create_map,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    max_by,
    struct,
    try_element_at,
    when,
)

from policylens.functions.measures import zero_if_null
from policylens.operators.ordered import aggregate_in_order, collect_ordered
from policylens.statements.kinds import TARGET_TABLES, filter_by_kind

LAST_STATEMENT = "last_stmt_no"

# Optional flag on guarded statements. If its guard matches, a flagged statement fails as a no-op.
FAILS = "fails"

# Maps a row's initial status to the net effect of a sequence of guarded statements. `ruling` is the
# last approval or denial that was applied.
_TRANSITION_MAP_TYPE = """map<string, struct<
    status: string, applied: bigint, stmt_no: bigint, issued_at: timestamp,
    ruling: struct<status: string, approval_factor: decimal(3,2)>, failed: array<bigint>
>>"""


def change_addresses(customers: DataFrame, statements: DataFrame) -> DataFrame:
    """Overwrite each customer's full address from their latest address statement."""
    columns = ("address_line1", "city", "state", "zip_code", "updated_at")
    timestamped_df = statements.withColumn("updated_at", col("issued_at"))
    return _apply_latest_updates(customers, timestamped_df, "address", columns)


def override_decisions(decisions: DataFrame, statements: DataFrame) -> DataFrame:
    """Update each decision's outcome, premium adjustment and notes from its latest override."""
    columns = ("decision", "premium_adjustment_pct", "notes")
    return _apply_latest_updates(decisions, statements, "override", columns)


def _apply_latest_updates(
    df: DataFrame, statements: DataFrame, kind: str, columns: Sequence[str]
) -> DataFrame:
    key = TARGET_TABLES[kind].key
    latest_updates = (
        filter_by_kind(statements, kind)
        .groupBy(key)
        .agg(
            max_by(struct(*columns), "stmt_no").alias("new"),
            count("*").alias("applied"),
            F.max("stmt_no").alias(LAST_STATEMENT),
        )
    )
    new = col("new")
    values = {
        name: when(new.isNull(), col(name)).otherwise(new[name]) for name in columns
    }
    counts = {"applied": zero_if_null("applied"), "skipped": lit(0).cast("long")}
    return df.join(latest_updates, key, "left").withColumns(values | counts).drop("new")


def change_policy_statuses(policies: DataFrame, statements: DataFrame) -> DataFrame:
    """Apply each policy status update only if the policy is active at that point in the batch."""
    guarded_df = statements.withColumn("guard_status", lit("ACTIVE"))
    return _apply_guarded_transitions(policies, guarded_df, "policy_status").drop(
        "ruling", "failed"
    )


def move_claims(claims: DataFrame, statements: DataFrame) -> DataFrame:
    """Apply each claim status transition only if the claim has the expected status at that point.

    An approval sets the approved amount to the estimate times the approval factor; a denial sets it
    to 0. The result has two extra digits of precision because the factor can exceed 1. `failed`
    lists the numbers of the claim's statements flagged with `FAILS` whose guard matched.
    """
    ruling = col("ruling")
    approved_amount = (
        when(ruling.isNull(), col("approved_amount"))
        .when(ruling["status"] == "DENIED", 0)
        .otherwise(compute_approved_amount(ruling["approval_factor"]))
    )
    return (
        _apply_guarded_transitions(claims, statements, "claim_status")
        .withColumn("approved_amount", approved_amount.cast("decimal(14,2)"))
        .drop("ruling")
    )


def compute_approved_amount(factor: Column) -> Column:
    return F.round(col("estimated_amount") * factor, 2)


def _apply_guarded_transitions(
    df: DataFrame, statements: DataFrame, kind: str
) -> DataFrame:
    """Apply compare-and-set status updates in statement order.

    Whether a statement applies depends on all earlier ones, but they need not run sequentially.
    Each is a map from initial status to effect, and these maps compose associatively, so any
    contiguous segment of a row's statements can be pre-aggregated without knowing its initial status.
    """
    key = TARGET_TABLES[kind].key
    fails = col(FAILS).eqNullSafe(True) if FAILS in statements.columns else lit(False)
    is_ruling = col("status").isin("APPROVED", "DENIED") & ~fails
    effect = struct(
        when(fails, col("guard_status")).otherwise(col("status")).alias("status"),
        (~fails).cast("long").alias("applied"),
        *(when(~fails, col(name)).alias(name) for name in ("stmt_no", "issued_at")),
        when(is_ruling, struct("status", "approval_factor")).alias("ruling"),
        when(fails, array("stmt_no")).otherwise(array()).alias("failed"),
    )
    can_apply = col("guard_status").isNotNull() & col("status").isNotNull()
    transitions = filter_by_kind(statements, kind).select(
        key,
        "stmt_no",
        lit(1).alias("statements"),
        when(can_apply, array(struct("guard_status", effect))).alias("effects"),
    )

    def merge_segments(order_by: Sequence[str]) -> list[Column]:
        segments = array_compact(collect_ordered("effects", order_by))
        composed = aggregate(
            segments, create_map().cast(_TRANSITION_MAP_TYPE), _compose_transitions
        )
        return [
            F.sum("statements").alias("statements"),
            map_entries(composed).alias("effects"),
        ]

    net_transitions = aggregate_in_order(transitions, key, ["stmt_no"], merge_segments)
    outcome = col("outcome")
    return (
        df.join(net_transitions, key, "left")
        .withColumn("outcome", try_element_at(map_from_entries("effects"), "status"))
        .withColumns(
            {
                "status": coalesce(outcome["status"], "status"),
                "updated_at": coalesce(outcome["issued_at"], "updated_at"),
                "applied": zero_if_null(outcome["applied"]),
                "skipped": zero_if_null("statements")
                - zero_if_null(outcome["applied"]),
                LAST_STATEMENT: outcome["stmt_no"],
                "ruling": outcome["ruling"],
                "failed": outcome["failed"],
            }
        )
        .drop("statements", "effects", "outcome")
    )


def _compose_transitions(earlier: Column, later_entries: Column) -> Column:
    """Compose the transition maps of two consecutive statement segments."""
    later = map_from_entries(later_entries)

    def compose_effects(
        _initial_status: Column, first: Column, later_effect: Column
    ) -> Column:
        second = try_element_at(later, first["status"])
        chained = struct(
            second["status"].alias("status"),
            (first["applied"] + second["applied"]).alias("applied"),
            *(
                coalesce(second[n], first[n]).alias(n)
                for n in ("stmt_no", "issued_at", "ruling")
            ),
            concat(first["failed"], second["failed"]).alias("failed"),
        )
        return (
            when(first.isNull(), later_effect)
            .when(second.isNull(), first)
            .otherwise(chained)
        )

    return map_zip_with(earlier, later, compose_effects)
