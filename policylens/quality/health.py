"""Freshness and reconciliation checks for monitoring replication."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from policylens.functions.liveness import is_live, is_strictly_live, is_tombstone, live
from policylens.functions.measures import zero_if_null, total
from policylens.operators.frames import union_with_table_name, union_all
from policylens.schema import DELETED, INSERTED_AT, TABLES, UPDATED_AT
from policylens.sources.landed import Tables

RECENT = timedelta(minutes=5)


def replication_health(
    raw: Tables, as_of: datetime, lookback: timedelta = RECENT
) -> DataFrame:
    """Report row counts, max id, tombstones and updates within `lookback` for each raw table."""
    return union_with_table_name(
        {
            name: raw[name].agg(
                count("*").alias("row_count"),
                F.max(table.key).alias("max_id"),
                count_if(is_live()).alias("live_rows"),
                count_if(is_strictly_live()).alias("strictly_live_rows"),
                count_if(is_tombstone()).alias("tombstones"),
                count_if(col(UPDATED_AT) > as_of - lookback).alias("recent_updates"),
                F.max(UPDATED_AT).alias("last_updated_at"),
            )
            for name, table in TABLES.items()
        }
    )


def claim_spot_checks(
    claims: DataFrame, above_id: int, like: str, number: str
) -> DataFrame:
    """Run three spot checks on the raw claims, including tombstones.

    `newest` returns the five highest ids above `above_id`, `pattern` the ten highest ids whose
    claim number matches the SQL pattern `like`, and `lookup` all claims numbered exactly `number`.
    """
    newest_first = desc("claim_id")
    checks = {
        "newest": claims.filter(col("claim_id") > above_id)
        .orderBy(newest_first)
        .limit(5),
        "pattern": claims.filter(col("claim_number").like(like))
        .orderBy(newest_first)
        .limit(10),
        "lookup": claims.filter(col("claim_number") == number),
    }
    output_columns = ("claim_id", "claim_number", "status", INSERTED_AT, DELETED)
    return union_all(
        df.select(lit(name).alias("check_name"), *output_columns)
        for name, df in checks.items()
    )


def layer_reconciliation(raw: Tables) -> DataFrame:
    """Reconcile raw claims and payments with the claims views.

    Rows are grouped by outcome (the `fate` column): `reported`, or the reason for exclusion.
    Payments are pre-aggregated per claim, so claims are joined to their parents only once.
    """

    def select_live_keys(name: str, flag_column: str) -> DataFrame:
        return live(raw[name]).select(TABLES[name].key, lit(True).alias(flag_column))

    outcome = (
        when(is_tombstone(), "deleted")
        .when(col("has_policy").isNull(), "no_policy")
        .when(col("has_customer").isNull(), "no_customer")
        .otherwise("reported")
    )
    has_null_flag = col(DELETED).isNull()
    claims = (
        raw["claims"]
        .join(select_live_keys("policies", "has_policy"), "policy_id", "left")
        .join(select_live_keys("customers", "has_customer"), "customer_id", "left")
        .select(
            "claim_id",
            outcome.alias("fate"),
            has_null_flag.alias("null_flag"),
            "approved_amount",
        )
    )
    payments = (
        raw["claim_payments"]
        .groupBy("claim_id")
        .agg(
            count_if(is_live()).alias("live"),
            count_if(has_null_flag).alias("null_flags"),
            F.sum(when(is_live(), col("amount"))).alias("live_amount"),
            count_if(is_tombstone()).alias("deleted"),
            F.sum(when(is_tombstone(), col("amount"))).alias("deleted_amount"),
        )
    )

    def build_entry(
        table: str,
        outcome: Column,
        row_count: Column,
        null_flags: Column,
        amount_column: str,
    ) -> Column:
        return struct(
            lit(table).alias("table_name"),
            outcome.alias("fate"),
            row_count.cast("long").alias("rows"),
            null_flags.cast("long").alias("null_flags"),
            col(amount_column).alias("amount"),
        )

    claim_outcome = col("fate")
    payment_outcome = when(claim_outcome != "deleted", claim_outcome).otherwise(
        "no_claim"
    )
    entries = array(
        build_entry(
            "claims",
            claim_outcome,
            claim_outcome.isNotNull(),
            col("null_flag"),
            "approved_amount",
        ),
        build_entry(
            "claim_payments",
            payment_outcome,
            col("live"),
            col("null_flags"),
            "live_amount",
        ),
        build_entry(
            "claim_payments", lit("deleted"), col("deleted"), lit(0), "deleted_amount"
        ),
    )
    return (
        claims.join(payments, "claim_id", "full")
        .select(inline(entries))
        .filter(col("rows") > 0)
        .groupBy("table_name", "fate")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("null_flags").alias("null_flag_rows"),
            zero_if_null(total("amount")).alias("total_amount"),
        )
    )
