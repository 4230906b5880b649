"""Underwriting dashboard datasets: decision volume, outcomes and underwriter performance."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    lit,
    when,
)

from policylens.dashboards.widgets import (
    ALL_DECISIONS,
    DecisionSelection,
    ColumnSelector,
    bars,
    sort_by_month,
    aggregate_by_selection,
    divide_or_zero,
)
from policylens.functions.measures import (
    HALF_EVEN,
    zero_if_null,
    percentage,
    round_to_decimal,
)
from policylens.operators.frames import add_position
from policylens.schema import RISK_CATEGORIES

# Display labels for the leaderboard columns.
HEADINGS = {
    "underwriter_name": "Name",
    "uw_specialization": "Specialty",
    "uw_experience": "Exp (yrs)",
    "total_decisions": "Decisions",
    "approved_count": "Approved",
    "declined_count": "Declined",
    "approval_rate": "Approval %",
    "avg_risk_score": "Avg Risk",
    "total_premium_written": "Premium Written",
    "review_flag_rate": "Review %",
    "high_risk_decisions": "High Risk",
}


def trend(
    kpi_underwriting: DataFrame, selection: DecisionSelection | None = None
) -> DataFrame:
    """Return the monthly KPIs sorted by month, optionally filtered by `selection`."""
    filtered_df = (
        kpi_underwriting.filter(selection.matches()) if selection else kpi_underwriting
    )
    return sort_by_month(filtered_df.drop("avg_coverage"))


def page_kpis(
    kpi_underwriting: DataFrame, selections: Mapping[str, DecisionSelection]
) -> DataFrame:
    """Compute the KPI card metrics for each selection.

    The risk score is an unweighted average across (month, product) rows.
    """

    def build_aggregates(masked_col: ColumnSelector) -> list[Column]:
        decision_count = F.sum(masked_col("total_decisions"))
        return [
            zero_if_null(decision_count).alias("total_decisions"),
            divide_or_zero(F.sum(masked_col("approved")) * 100, decision_count).alias(
                "approval_rate"
            ),
            avg(masked_col("avg_risk_score")).alias("avg_risk_score"),
            zero_if_null(F.sum(masked_col("review_flag_count"))).alias(
                "reviews_flagged"
            ),
        ]

    return aggregate_by_selection(kpi_underwriting, selections, build_aggregates)


def decision_funnel(
    kpi_underwriting: DataFrame, selection: DecisionSelection = ALL_DECISIONS
) -> DataFrame:
    """Count decisions for each of the four outcomes."""
    outcome_columns = {
        "Approved": "approved",
        "Declined": "declined",
        "Referred": "referred",
        "Counter-Offer": "counter_offers",
    }
    filtered_df = kpi_underwriting.filter(selection.matches())
    return bars(filtered_df, outcome_columns, "decision_label", "decision_count")


def monthly_approval_rate(
    kpi_underwriting: DataFrame, selection: DecisionSelection = ALL_DECISIONS
) -> DataFrame:
    """Compute the approval rate by month and product, rounded to one decimal place."""
    approval_rate = percentage(
        "approved", "total_decisions", places=1, rounding=HALF_EVEN
    )
    return kpi_underwriting.filter(selection.matches()).select(
        "month",
        "product_type",
        "approved",
        "total_decisions",
        approval_rate.alias("approval_rate"),
    )


def decision_risk_distribution(underwriting_detail: DataFrame) -> DataFrame:
    """Count decisions by outcome and risk category, with a sort order for the heatmap axis."""
    category_order = array_position(
        lit(list(RISK_CATEGORIES)), col("risk_category")
    ).cast("int")
    return (
        underwriting_detail.filter(col("decision").isNotNull())
        .groupBy("decision", "risk_category")
        .agg(count("*").alias("decision_count"))
        .select(
            "decision",
            "risk_category",
            when(category_order > 0, category_order).alias("category_order"),
            "decision_count",
        )
    )


def leaderboard(underwriter_performance: DataFrame) -> DataFrame:
    """Rank underwriters by decision count, with metrics rounded for display."""
    key_columns = ("underwriter_name", "uw_specialization", "uw_experience")
    display_df = underwriter_performance.select(
        *key_columns,
        "total_decisions",
        "approved_count",
        "declined_count",
        "referred_count",
        "approval_rate",
        round_to_decimal("avg_risk_score", 1).alias("avg_risk_score"),
        round_to_decimal("total_premium_written", 0).alias("total_premium_written"),
        round_to_decimal("review_flag_rate", 1).alias("review_flag_rate"),
        "high_risk_decisions",
    )
    return add_position(
        display_df, desc("total_decisions"), *map(asc_nulls_last, key_columns)
    )
