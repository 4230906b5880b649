"""Risk dashboard datasets: risk factors, customer risk and high-risk policies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from policylens.dashboards.widgets import divide_or_zero
from policylens.functions.bands import AGE_BANDS, CREDIT_BANDS, assign_band
from policylens.functions.liveness import live, filter_strictly_live
from policylens.functions.measures import HALF_EVEN, mean, safe_divide, round_to_decimal
from policylens.operators.frames import top_n
from policylens.operators.joins import join_children
from policylens.plans.curated import get_policyholders
from policylens.runtime import checkpoint
from policylens.sources.landed import Tables

ALL_PRODUCTS = "All"

# Risk scores above which a customer or a policy counts as high risk.
HIGH_RISK_CUSTOMER_SCORE = 70
HIGH_RISK_POLICY_SCORE = 80
# Average loss ratio, in percent, above which a credit band is flagged.
CREDIT_BAND_LIMIT = 50

# Display labels for the columns of the high-risk policies table.
HEADINGS = {
    "policy_number": "Policy #",
    "product_type": "Product",
    "customer_name": "Customer",
    "customer_state": "State",
    "coverage_amount": "Coverage",
    "premium_amount": "Premium",
    "policy_risk_score": "Risk Score",
    "risk_category": "Risk Cat",
    "decision": "Decision",
    "credit_score": "Credit",
    "annual_income": "Income",
}


def _matches_product(focus: str) -> Column:
    return lit(True) if focus == ALL_PRODUCTS else col("product_type") == focus


def _pooled_factor_aggregates() -> list[Column]:
    """Return the total count and average impact aggregates.

    The average is unweighted: each factor value counts equally, regardless of its frequency.
    """
    return [
        F.sum("factor_count").alias("factor_count"),
        mean("avg_impact").alias("avg_impact"),
    ]


def factor_stats(raw: Tables) -> DataFrame:
    """Compute the count, average impact and maximum impact of each factor value by product."""
    policy_products = filter_strictly_live(raw["policies"]).select(
        "policy_id", "product_type"
    )
    avg_impact = safe_divide(F.sum("impact_score"), F.count("impact_score"))
    return (
        filter_strictly_live(raw["risk_factors"])
        .join(policy_products, "policy_id")
        .groupBy("factor_type", "factor_value", "product_type")
        .agg(
            F.count("*").alias("factor_count"),
            round_to_decimal(avg_impact, 2).cast("decimal(5,2)").alias("avg_impact"),
            F.max("impact_score").alias("max_impact"),
        )
    )


def factor_heatmap(stats: DataFrame, focus: str = ALL_PRODUCTS) -> DataFrame:
    """Aggregate `factor_stats` by product and factor type."""
    has_group_keys = col("product_type").isNotNull() & col("factor_type").isNotNull()
    return (
        stats.filter(_matches_product(focus) & has_group_keys)
        .groupBy("product_type", "factor_type")
        .agg(*_pooled_factor_aggregates())
    )


def top_factors(
    stats: DataFrame, focuses: Sequence[str] = (ALL_PRODUCTS,), count: int = 10
) -> DataFrame:
    """Return the most frequent factor types in `factor_stats` per product filter in `focuses`."""
    matching_filters = array(
        *(when(_matches_product(focus), focus) for focus in dict.fromkeys(focuses))
    )
    rank_window = Window.partitionBy("focus").orderBy(
        desc("factor_count"), "factor_type"
    )
    return (
        stats.filter(col("factor_type").isNotNull())
        .withColumn("focus", explode(array_compact(matching_filters)))
        .groupBy("focus", "factor_type")
        .agg(*_pooled_factor_aggregates())
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
        .select("focus", "position", "factor_type", "factor_count", "avg_impact")
    )


def customer_risk(customer_360: DataFrame) -> DataFrame:
    """Select customers with at least one policy, the input to all of the page's customer metrics."""
    return customer_360.filter(col("total_policies") > 0).select(
        "customer_id",
        "customer_name",
        "credit_score",
        "total_policies",
        "total_premium",
        "total_claims",
        "total_approved",
        "loss_ratio",
        "avg_risk_score",
        "occupation",
        "annual_income",
        "state",
        "customer_age",
    )


def page_kpis(customers: DataFrame) -> DataFrame:
    """Compute the KPI card metrics from `customer_risk`."""
    claimant_count = count_if(col("total_claims") > 0)
    return customers.agg(
        F.count("*").alias("customer_count"),
        mean("credit_score").alias("avg_credit_score"),
        divide_or_zero(claimant_count * 100, F.count("*")).alias("claim_frequency_pct"),
        count_if(col("avg_risk_score") > HIGH_RISK_CUSTOMER_SCORE).alias(
            "high_risk_customers"
        ),
    )


def credit_band_loss_ratio(customers: DataFrame) -> DataFrame:
    """Compute the average loss ratio by credit band for `customer_risk` rows with claims."""
    return (
        customers.withColumn("credit_band", assign_band("credit_score", CREDIT_BANDS))
        .filter(col("credit_band").isNotNull() & (col("total_claims") > 0))
        .groupBy("credit_band")
        .agg(
            F.count("*").alias("customer_count"),
            mean("loss_ratio").alias("avg_loss_ratio"),
            mean("total_premium").alias("avg_premium"),
            (mean("loss_ratio") > CREDIT_BAND_LIMIT).alias("above_limit"),
        )
    )


def age_band_risk(customers: DataFrame) -> DataFrame:
    """Aggregate risk score, premium and claims from `customer_risk` by age band."""
    claims_per_customer = safe_divide(F.sum("total_claims"), F.count("*"))
    return (
        customers.withColumn("age_band", assign_band("customer_age", AGE_BANDS))
        .filter(col("age_band").isNotNull())
        .groupBy("age_band")
        .agg(
            F.count("*").alias("customer_count"),
            avg("avg_risk_score").alias("avg_risk"),
            F.sum("total_claims").alias("claim_count"),
            mean("total_premium").alias("avg_premium"),
            round_to_decimal(claims_per_customer, 2, HALF_EVEN).alias("claim_rate"),
        )
    )


def high_risk_policies(
    raw: Tables, above: int = HIGH_RISK_POLICY_SCORE, count: int = 100
) -> DataFrame:
    """Return the highest-risk policies for the alert list, with one row per decision.

    Every policy yields at least one row, so only the top `count` policies can appear in the
    result. Applying that limit before the join avoids shuffling the decisions table.
    """
    decision_columns = ("risk_category", "decision")
    sort_keys = desc("policy_risk_score"), "policy_id"
    top_policies = checkpoint(
        live(raw["policies"])
        .filter(col("risk_score") > above)
        .withColumnRenamed("risk_score", "policy_risk_score")
        .join(get_policyholders(raw), "customer_id")
        .select(
            "policy_id",
            *(column for column in HEADINGS if column not in decision_columns)
        )
        .orderBy(*sort_keys)
        .limit(count)
    )
    decisions = (
        raw["underwriting_decisions"]
        .select("policy_id", "decision_id", *decision_columns)
        .join(broadcast(top_policies), "policy_id", "left_semi")
    )
    candidates = join_children(top_policies, decisions, "policy_id")
    ranked_df = top_n(candidates, count, *sort_keys, "decision_id")
    return ranked_df.select("position", "policy_id", *HEADINGS)
