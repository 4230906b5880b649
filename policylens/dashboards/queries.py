"""Queries that compute the dashboard datasets from a data directory."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policylens.dashboards import claims, risk, slicers, underwriting
from policylens.dashboards.widgets import (
    ALL_CLAIMS,
    ALL_DECISIONS,
    ClaimSelection,
    DecisionSelection,
    format_ranking,
)
from policylens.plans import queries as views
from policylens.sources.landed import DEFAULT_AS_OF_DATE, read_landed_tables

# Default filter selections compared on the KPI cards.
CLAIM_SELECTIONS = {
    "all": ALL_CLAIMS,
    "chosen": ClaimSelection(("FIRE", "THEFT", "WATER"), ("HOME", "COMMERCIAL")),
}
DECISION_SELECTIONS = {
    "all": ALL_DECISIONS,
    "chosen": DecisionSelection(("AUTO", "HOME"), date(2024, 1, 1), date(2025, 6, 1)),
}


def kpi_underwriting_trend(
    spark: SparkSession, data_dir: str, selection: DecisionSelection | None = None
) -> DataFrame:
    """Return the monthly underwriting KPIs sorted by month."""
    return underwriting.trend(views.kpi_underwriting(spark, data_dir), selection)


def underwriting_page_kpis(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, DecisionSelection] = DECISION_SELECTIONS,
) -> DataFrame:
    """Compute decision count, approval rate, average risk score and review count per selection."""
    return underwriting.page_kpis(views.kpi_underwriting(spark, data_dir), selections)


def decision_funnel(
    spark: SparkSession, data_dir: str, selection: DecisionSelection = ALL_DECISIONS
) -> DataFrame:
    """Count decisions by outcome: approved, declined, referred or counter-offer."""
    return underwriting.decision_funnel(
        views.kpi_underwriting(spark, data_dir), selection
    )


def monthly_approval_rate(
    spark: SparkSession, data_dir: str, selection: DecisionSelection = ALL_DECISIONS
) -> DataFrame:
    """Compute the approval rate by month and product."""
    return underwriting.monthly_approval_rate(
        views.kpi_underwriting(spark, data_dir), selection
    )


def decision_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decisions by outcome and risk category."""
    return underwriting.decision_risk_distribution(
        views.underwriting_detail(spark, data_dir)
    )


def underwriter_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank underwriters by decision count."""
    return underwriting.leaderboard(views.underwriter_performance(spark, data_dir))


def underwriter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the underwriter leaderboard with display labels as column names."""
    return format_ranking(
        underwriter_leaderboard(spark, data_dir), underwriting.HEADINGS
    )


def kpi_claims_trend(
    spark: SparkSession, data_dir: str, selection: ClaimSelection | None = None
) -> DataFrame:
    """Return the monthly claims KPIs sorted by month."""
    return claims.trend(views.kpi_claims(spark, data_dir), selection)


def claims_page_kpis(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, ClaimSelection] = CLAIM_SELECTIONS,
) -> DataFrame:
    """Compute claim count, average amount, fraud rate and settlement rate per selection."""
    return claims.page_kpis(views.kpi_claims(spark, data_dir), selections)


def claims_by_status(
    spark: SparkSession, data_dir: str, selection: ClaimSelection = ALL_CLAIMS
) -> DataFrame:
    """Count claims by status."""
    return claims.by_status(views.kpi_claims(spark, data_dir), selection)


def claims_by_type_product(
    spark: SparkSession, data_dir: str, selection: ClaimSelection = ALL_CLAIMS
) -> DataFrame:
    """Count claims by claim type and product."""
    return claims.by_type_and_product(views.kpi_claims(spark, data_dir), selection)


def claims_monthly_volume(
    spark: SparkSession, data_dir: str, selection: ClaimSelection = ALL_CLAIMS
) -> DataFrame:
    """Count claims by reported month."""
    return claims.monthly_volume(views.kpi_claims(spark, data_dir), selection)


def fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly metrics for fraud-flagged claims, sorted by month."""
    return claims.fraud_trend(views.fraud_summary(spark, data_dir))


def fraud_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud-flagged claims by product and claim type."""
    return claims.fraud_heatmap(views.fraud_summary(spark, data_dir))


def adjuster_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank adjusters by claim count."""
    return claims.leaderboard(views.adjuster_performance(spark, data_dir))


def adjuster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjuster leaderboard with display labels as column names."""
    return format_ranking(adjuster_leaderboard(spark, data_dir), claims.COLUMN_LABELS)


def risk_factor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and impact of each risk factor value by product."""
    return risk.factor_stats(read_landed_tables(spark, data_dir))


def risk_factor_heatmap(
    spark: SparkSession, data_dir: str, focus: str = risk.ALL_PRODUCTS
) -> DataFrame:
    """Compute the count and average impact of each factor type by product."""
    return risk.factor_heatmap(risk_factor_stats(spark, data_dir), focus)


def top_risk_factors(
    spark: SparkSession,
    data_dir: str,
    focuses: Sequence[str] = (risk.ALL_PRODUCTS, "HOME"),
) -> DataFrame:
    """Return the ten most frequent factor types for each product filter."""
    return risk.top_factors(risk_factor_stats(spark, data_dir), focuses)


def customer_risk(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the risk score, premium and losses for each policyholder."""
    return risk.customer_risk(views.customer_360(spark, data_dir, as_of))


def risk_page_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute policyholder count, average credit score, claim frequency and high-risk count."""
    return risk.page_kpis(customer_risk(spark, data_dir))


def credit_band_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average loss ratio by credit band for customers with claims."""
    return risk.credit_band_loss_ratio(customer_risk(spark, data_dir))


def age_band_risk(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Aggregate risk score, premium and claims by age band."""
    return risk.age_band_risk(customer_risk(spark, data_dir, as_of))


def high_risk_policies(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the highest-risk policies scoring above 80, joined to their decisions."""
    return risk.high_risk_policies(read_landed_tables(spark, data_dir), count=count)


def high_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-risk policies with display labels as column names."""
    return format_ranking(high_risk_policies(spark, data_dir), risk.HEADINGS)


def slicer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product, claim type and month options for the dashboard filters."""
    return slicers.slicer_values(
        views.kpi_underwriting(spark, data_dir),
        views.kpi_claims(spark, data_dir),
        risk_factor_stats(spark, data_dir),
    )
