"""Analytics views: KPIs by month, product, state and employee.

Each view takes its curated inputs as DataFrames, so it can run on either published tables or
their view definitions, where the optimizer prunes unused columns and joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from policylens.functions.dates import start_of_month, utc_date
from policylens.functions.measures import (
    count_by_code,
    mean,
    percentage_or_zero,
    safe_divide,
    percentage_where,
    round_to_decimal,
    total,
    sum_if,
)
from policylens.operators.frames import with_zeros
from policylens.plans.curated import join_claims_to_policies
from policylens.sources.landed import Tables

# Curated view columns required by the analytics views.
CURATED_COLUMNS = {
    "underwriting_detail": """
        product_type coverage_amount premium_amount policy_status policy_risk_score customer_state
        credit_score decision risk_category decision_risk_score premium_adjustment_pct
        decision_date review_flag underwriter_name uw_specialization uw_experience
    """.split(),
    "claims_detail": """
        reported_date days_to_report claim_type estimated_amount approved_amount claim_status
        priority fraud_flag product_type customer_state adjuster_name adjuster_region total_paid
        payout_pct
    """.split(),
}


def _reported_month() -> Column:
    return start_of_month("reported_date").alias("month")


def _claim_totals() -> list[Column]:
    return [
        total("estimated_amount").alias("total_estimated"),
        total("approved_amount").alias("total_approved"),
        total("total_paid").alias("total_paid"),
    ]


def _fraud_and_priority_counts() -> list[Column]:
    return [
        count_if(col("fraud_flag") == 1).alias("fraud_flags"),
        count_if(col("priority").isin("HIGH", "URGENT")).alias("high_priority_claims"),
    ]


def kpi_underwriting(underwriting_detail: DataFrame) -> DataFrame:
    """Aggregate decisions by UTC month and product. A policy is counted once per decision."""
    return (
        underwriting_detail.filter(col("decision_date").isNotNull())
        .groupBy(
            start_of_month(utc_date("decision_date")).alias("month"), "product_type"
        )
        .agg(
            count("*").alias("total_decisions"),
            *count_by_code(
                "decision",
                approved="APPROVED",
                declined="DECLINED",
                referred="REFERRED",
                counter_offers="COUNTER_OFFER",
            ),
            percentage_where(col("decision") == "APPROVED").alias("approval_rate"),
            mean("decision_risk_score").alias("avg_risk_score"),
            mean("coverage_amount").alias("avg_coverage"),
            mean("premium_amount").alias("avg_premium"),
            total("premium_amount").alias("total_premium"),
            total("coverage_amount").alias("total_coverage"),
            mean("credit_score").alias("avg_credit_score"),
            count_if(col("review_flag") == 1).alias("review_flag_count"),
        )
    )


def kpi_claims(claims_detail: DataFrame) -> DataFrame:
    """Aggregate claims by reported month, claim type and product.

    `avg_payout_pct` covers only claims with an approved amount above 0.
    """
    payout_ratio = when(
        col("approved_amount") > 0, safe_divide("total_paid", "approved_amount")
    )
    # Round off precision error first, so that ratios like 1/3 and 1/6 add up to exactly 0.5.
    avg_payout_ratio = F.round(try_divide(F.sum(payout_ratio), count(payout_ratio)), 14)
    return claims_detail.groupBy(_reported_month(), "claim_type", "product_type").agg(
        count("*").alias("total_claims"),
        *_claim_totals(),
        mean("days_to_report").alias("avg_days_to_report"),
        *count_by_code(
            "claim_status",
            open_claims="OPEN",
            under_review_claims="UNDER_REVIEW",
            approved_claims="APPROVED",
            settled_claims="SETTLED",
            denied_claims="DENIED",
            closed_claims="CLOSED",
        ),
        *_fraud_and_priority_counts(),
        round_to_decimal(F.round(avg_payout_ratio, 4) * 100, 2).alias("avg_payout_pct"),
    )


def loss_ratio(raw: Tables) -> DataFrame:
    """Compute the ratio of approved losses to premium by reported month and product.

    `earned_premium` counts a policy's premium once per claim and excludes policies without claims.
    See `policylens.actuarial.earning` for the ratio based on premium earned over time.
    """
    incurred = total("approved_amount")
    premium = total("premium_amount")
    return (
        join_claims_to_policies(raw, "product_type", "premium_amount")
        .groupBy(_reported_month(), "product_type")
        .agg(
            count("*").alias("total_claims"),
            incurred.alias("incurred_losses"),
            premium.alias("earned_premium"),
            percentage_or_zero(incurred, premium).alias("loss_ratio_pct"),
            mean("approved_amount").alias("avg_claim_amount"),
            percentage_or_zero(incurred, total("estimated_amount")).alias(
                "estimated_vs_approved"
            ),
        )
    )


def fraud_summary(claims_detail: DataFrame) -> DataFrame:
    """Aggregate fraud-flagged claims by reported month, product and claim type."""
    return (
        claims_detail.filter(col("fraud_flag") == 1)
        .groupBy(_reported_month(), "product_type", "claim_type")
        .agg(
            count("*").alias("fraud_claim_count"),
            total("estimated_amount").alias("fraud_estimated_amount"),
            total("approved_amount").alias("fraud_approved_amount"),
            total("total_paid").alias("fraud_paid_amount"),
            mean("estimated_amount").alias("avg_fraud_claim_amount"),
            *count_by_code(
                "claim_status", fraud_open_count="OPEN", fraud_denied_count="DENIED"
            ),
        )
    )


def geographic_summary(
    underwriting_detail: DataFrame, claims_detail: DataFrame
) -> DataFrame:
    """Summarize policies, claims and loss ratio by customer state.

    A policy is counted once per decision, so `get_weighted_policies` can replace the detail view.
    Policy totals and claim totals with a null state remain separate rows.
    """
    state = col("customer_state").alias("state")
    risk_score = col("policy_risk_score")
    weight = col("weight") if "weight" in underwriting_detail.columns else lit(1)
    scored_count = F.sum(when(risk_score.isNotNull(), weight))
    scaled_score_sum = (F.sum(risk_score * weight) * 100).cast("double")
    policy_totals = underwriting_detail.groupBy(state).agg(
        F.sum(weight).alias("total_policies"),
        F.sum(when(col("policy_status") == "ACTIVE", weight)).alias("active_policies"),
        total(col("premium_amount") * weight).alias("total_premium"),
        total(col("coverage_amount") * weight).alias("total_coverage"),
        try_divide(scaled_score_sum, scored_count * 100.0).alias("avg_risk_score"),
    )
    claim_totals = claims_detail.groupBy(state).agg(
        count("*").alias("total_claims"),
        *_claim_totals(),
        count_if(col("fraud_flag") == 1).alias("fraud_count"),
    )
    joined = policy_totals.join(claim_totals, "state", "full")
    return with_zeros(
        joined, *joined.drop("state", "avg_risk_score").columns
    ).withColumn(
        "loss_ratio_pct", percentage_or_zero("total_approved", "total_premium")
    )


def underwriter_performance(underwriting_detail: DataFrame) -> DataFrame:
    """Aggregate decisions and written business by underwriter.

    Underwriters with the same name, specialization and experience are grouped together.
    """
    is_approved = col("decision") == "APPROVED"
    is_high_risk = col("risk_category").isin("HIGH", "VERY_HIGH")
    return (
        underwriting_detail.filter(col("underwriter_name").isNotNull())
        .groupBy("underwriter_name", "uw_specialization", "uw_experience")
        .agg(
            count("*").alias("total_decisions"),
            *count_by_code(
                "decision",
                approved_count="APPROVED",
                declined_count="DECLINED",
                referred_count="REFERRED",
            ),
            percentage_where(is_approved).alias("approval_rate"),
            mean("decision_risk_score").alias("avg_risk_score"),
            mean("coverage_amount").alias("avg_coverage_amount"),
            sum_if(is_approved, "premium_amount").alias("total_premium_written"),
            sum_if(is_approved, "coverage_amount").alias("total_coverage_written"),
            mean("premium_adjustment_pct").alias("avg_premium_adjustment"),
            percentage_where(col("review_flag") == 1).alias("review_flag_rate"),
            count_if(is_high_risk).alias("high_risk_decisions"),
        )
    )


def adjuster_performance(claims_detail: DataFrame) -> DataFrame:
    """Aggregate workload and payouts by adjuster, grouping those with the same name and region.

    Closed claims count toward `settlement_rate`. Claims with nothing approved have a payout of 0.
    """
    return (
        claims_detail.filter(col("adjuster_name").isNotNull())
        .groupBy("adjuster_name", "adjuster_region")
        .agg(
            count("*").alias("total_claims"),
            *count_by_code(
                "claim_status",
                open_claims="OPEN",
                settled_claims="SETTLED",
                denied_claims="DENIED",
            ),
            percentage_where(col("claim_status").isin("SETTLED", "CLOSED")).alias(
                "settlement_rate"
            ),
            *_claim_totals(),
            mean("estimated_amount").alias("avg_claim_amount"),
            mean("days_to_report").alias("avg_days_to_report"),
            *_fraud_and_priority_counts(),
            round_to_decimal(safe_divide(F.sum("payout_pct"), count("*")), 2).alias(
                "avg_payout_pct"
            ),
        )
    )
