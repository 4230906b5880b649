"""Claims dashboard datasets: claim volume, status, fraud and adjuster performance."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from policylens.dashboards.widgets import (
    ALL_CLAIMS,
    ClaimSelection,
    ColumnSelector,
    bars,
    sort_by_month,
    aggregate_by_selection,
    divide_or_zero,
)
from policylens.functions.measures import zero_if_null, round_to_decimal
from policylens.operators.frames import add_position

# Display labels for the leaderboard columns.
COLUMN_LABELS = {
    "adjuster_name": "Adjuster",
    "adjuster_region": "Region",
    "total_claims": "Claims",
    "open_claims": "Open",
    "settled_claims": "Settled",
    "denied_claims": "Denied",
    "settlement_rate": "Settlement %",
    "total_approved": "Approved $",
    "total_paid": "Paid $",
    "avg_claim_amount": "Avg Claim",
    "avg_days_to_report": "Avg Days",
    "fraud_flags": "Fraud",
    "high_priority_claims": "High Priority",
}


def trend(kpi_claims: DataFrame, selection: ClaimSelection | None = None) -> DataFrame:
    """Return the monthly KPIs sorted by month, optionally filtered by `selection`."""
    return sort_by_month(
        kpi_claims.filter(selection.matches()) if selection else kpi_claims
    )


def page_kpis(
    kpi_claims: DataFrame, selections: Mapping[str, ClaimSelection]
) -> DataFrame:
    """Compute the KPI card metrics for each selection.

    Unlike the leaderboard, these metrics do not count closed claims as settled.
    """

    def build_aggregates(masked_col: ColumnSelector) -> list[Column]:
        claim_count = F.sum(masked_col("total_claims"))
        return [
            zero_if_null(claim_count).alias("total_claims"),
            divide_or_zero(F.sum(masked_col("total_approved")), claim_count).alias(
                "avg_claim"
            ),
            divide_or_zero(F.sum(masked_col("fraud_flags")) * 100, claim_count).alias(
                "fraud_rate"
            ),
            divide_or_zero(
                F.sum(masked_col("settled_claims")) * 100, claim_count
            ).alias("settlement_rate"),
            zero_if_null(F.sum(masked_col("high_priority_claims"))).alias(
                "high_priority_claims"
            ),
        ]

    return aggregate_by_selection(kpi_claims, selections, build_aggregates)


def by_status(
    kpi_claims: DataFrame, selection: ClaimSelection = ALL_CLAIMS
) -> DataFrame:
    """Count claims in each of the six statuses."""
    status_columns = {
        "Open": "open_claims",
        "Under Review": "under_review_claims",
        "Approved": "approved_claims",
        "Settled": "settled_claims",
        "Denied": "denied_claims",
        "Closed": "closed_claims",
    }
    return bars(
        kpi_claims.filter(selection.matches()),
        status_columns,
        "status_label",
        "claim_count",
    )


def by_type_and_product(
    kpi_claims: DataFrame, selection: ClaimSelection = ALL_CLAIMS
) -> DataFrame:
    return (
        kpi_claims.filter(selection.matches())
        .groupBy("claim_type", "product_type")
        .agg(F.sum("total_claims").alias("claim_count"))
    )


def monthly_volume(
    kpi_claims: DataFrame, selection: ClaimSelection = ALL_CLAIMS
) -> DataFrame:
    """Count claims by reported month, excluding null months because they cannot be plotted."""
    return (
        kpi_claims.filter(selection.matches() & col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("total_claims").alias("claim_count"))
    )


def fraud_trend(fraud_summary: DataFrame) -> DataFrame:
    return sort_by_month(fraud_summary.drop("fraud_paid_amount"))


def fraud_heatmap(fraud_summary: DataFrame) -> DataFrame:
    """Count fraud-flagged claims by product and claim type. Page filters do not apply."""
    return (
        fraud_summary.filter(ALL_CLAIMS.matches())
        .groupBy("product_type", "claim_type")
        .agg(F.sum("fraud_claim_count").alias("fraud_count"))
    )


def leaderboard(adjuster_performance: DataFrame) -> DataFrame:
    """Rank adjusters by claim count, with metrics rounded for display."""
    decimal_places = {
        "total_approved": 0,
        "total_paid": 0,
        "avg_claim_amount": 0,
        "avg_days_to_report": 1,
    }
    display_df = adjuster_performance.drop(
        "total_estimated", "avg_payout_pct"
    ).withColumns(
        {
            column: round_to_decimal(column, places)
            for column, places in decimal_places.items()
        }
    )
    return add_position(
        display_df,
        desc("total_claims"),
        "adjuster_name",
        asc_nulls_last("adjuster_region"),
    )
