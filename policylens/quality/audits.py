"""Business rule checks for inconsistencies between policies, decisions, claims and payments."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
    when,
)

from policylens.functions.bands import risk_band
from policylens.functions.liveness import live
from policylens.functions.measures import MONEY, zero_if_null
from policylens.functions.text import sha256
from policylens.operators.frames import top_n
from policylens.plans.curated import join_claims_to_policies, aggregate_claim_payments
from policylens.schema import UNDERWRITING_STATUSES
from policylens.sources.landed import Tables

# Policy statuses that are eligible for claims.
ELIGIBLE_STATUSES = ("ACTIVE", "EXPIRED")

# Claim statuses that are eligible for payment.
PAYABLE_STATUSES = ("APPROVED", "SETTLED", "CLOSED")

# Claim types covered by each product.
COVERED_CLAIM_TYPES = {
    "AUTO": ("COLLISION", "THEFT", "LIABILITY"),
    "HOME": ("FIRE", "WATER", "THEFT", "PROPERTY"),
    "LIFE": ("MEDICAL",),
    "HEALTH": ("MEDICAL",),
    "COMMERCIAL": ("PROPERTY", "LIABILITY", "FIRE"),
}


def _explode_violations(rules: Mapping[str, Column]) -> Column:
    """Explode a row into the names of the rules it violates. Null conditions are not violations."""
    rule_names = array(
        *(when(is_violation, name) for name, is_violation in rules.items())
    )
    return explode(array_compact(rule_names)).alias("rule")


def claim_rule_breaks(raw: Tables) -> DataFrame:
    """Validate claims against their policy, dates and payments, returning one row per violation."""
    claims = join_claims_to_policies(
        raw,
        col("status").alias("policy_status"),
        col("customer_id").alias("policyholder_id"),
        "product_type",
        "coverage_amount",
        "effective_date",
        "expiration_date",
    ).join(aggregate_claim_payments(raw), "claim_id", "left")

    incident = col("incident_date")
    start = col("effective_date")
    end = col("expiration_date")
    is_covered = coalesce(
        *(
            when(col("product_type") == product, col("claim_type").isin(*claim_types))
            for product, claim_types in COVERED_CLAIM_TYPES.items()
        )
    )
    rules = {
        "policy_not_eligible": ~col("policy_status").isin(*ELIGIBLE_STATUSES),
        "outside_term": start.isNotNull()
        & end.isNotNull()
        & ~incident.between(start, end),
        "reported_before_incident": col("reported_date") < incident,
        "above_coverage": col("estimated_amount") > col("coverage_amount"),
        "other_customer": col("customer_id") != col("policyholder_id"),
        "overpaid": zero_if_null("total_paid") > col("approved_amount"),
        "type_not_covered": ~is_covered,
    }
    return claims.select("claim_id", _explode_violations(rules), "policy_id")


def policy_rule_breaks(raw: Tables, as_of: date) -> DataFrame:
    """Validate each policy's terms, expiry and latest decision, returning one row per violation."""
    latest_decision = F.max(struct("decision_date", "decision_id", "decision"))[
        "decision"
    ]
    decisions = (
        live(raw["underwriting_decisions"])
        .groupBy("policy_id")
        .agg(latest_decision.alias("decision"))
    )
    policies = live(raw["policies"]).join(decisions, "policy_id", "left")

    is_active = col("status") == "ACTIVE"
    decision = col("decision")
    rules = {
        "no_premium": col("premium_amount") <= 0,
        "deductible_above_coverage": col("deductible") > col("coverage_amount"),
        "ends_before_start": col("expiration_date") <= col("effective_date"),
        "active_after_expiry": is_active & (col("expiration_date") < as_of),
        "expired_early": (col("status") == "EXPIRED")
        & (col("expiration_date") > as_of),
        "active_though_declined": is_active & (decision == "DECLINED"),
        "status_differs_from_decision": decision.isin(*UNDERWRITING_STATUSES)
        & (decision != col("underwriting_status")),
    }
    return policies.select("policy_id", _explode_violations(rules), "customer_id")


def payment_rule_breaks(raw: Tables) -> DataFrame:
    """Validate payments on non-deleted claims, returning one row per violation with its amount."""
    claims = live(raw["claims"]).select("claim_id", "status", "reported_date")
    is_outgoing = col("amount") > 0
    rules = {
        "claim_not_approved": is_outgoing & ~col("status").isin(*PAYABLE_STATUSES),
        "paid_before_report": col("payment_date") < col("reported_date"),
    }
    payments = live(raw["claim_payments"]).join(claims, "claim_id")
    return payments.select(
        "payment_id", _explode_violations(rules), "claim_id", "amount"
    )


def duplicate_payments(raw: Tables) -> DataFrame:
    """Find duplicate outgoing payments with the same claim, date, amount and payee."""
    return (
        live(raw["claim_payments"])
        .dropna(subset=["claim_id", "payment_date"])
        .filter(col("amount") > 0)
        .groupBy("claim_id", "payment_date", "amount", "payee_name")
        .agg(
            count("*").alias("bookings"),
            F.min("payment_id").alias("first_payment_id"),
            F.max("payment_id").alias("last_payment_id"),
            (F.sum("amount") - col("amount")).cast(MONEY).alias("overpaid_amount"),
        )
        .filter(col("bookings") > 1)
    )


def risk_category_agreement(raw: Tables) -> DataFrame:
    """Count decisions by risk score band and recorded category, and flag whether the two match."""
    return (
        live(raw["underwriting_decisions"])
        .groupBy(risk_band("risk_score").alias("score_band"), "risk_category")
        .agg(count("*").alias("decision_count"))
        .withColumn("agrees", col("score_band") == col("risk_category"))
    )


def approval_limit_breaches(raw: Tables) -> DataFrame:
    """Find approvals whose coverage exceeds the limit of the underwriter, current or former."""
    policies = live(raw["policies"]).select(
        "policy_id", "product_type", "coverage_amount"
    )
    limits = raw["underwriters"].select("underwriter_id", "approval_limit")
    excess = col("coverage_amount") - col("approval_limit")
    return (
        live(raw["underwriting_decisions"])
        .filter(col("decision") == "APPROVED")
        .join(policies, "policy_id")
        .join(limits, "underwriter_id")
        .filter(excess > 0)
        .select(
            "decision_id",
            "policy_id",
            "underwriter_id",
            "product_type",
            "decision_date",
            "coverage_amount",
            "approval_limit",
            excess.cast(MONEY).alias("excess_amount"),
        )
    )


def sample_policies(raw: Tables, sample_size: int, seed: int) -> DataFrame:
    """Randomly sample eligible policies without replacement for a file review.

    Policies are ordered by a hash of the seed and policy ID, so an auditor can reproduce the sample
    with any tool and increase its size without losing the policies already reviewed.
    """
    eligible = (
        live(raw["policies"])
        .filter(col("status").isin(*ELIGIBLE_STATUSES))
        .withColumn(
            "draw", sha256(concat(lit(f"{seed}:"), col("policy_id").cast("string")))
        )
    )
    return top_n(eligible, sample_size, "draw", "policy_id").select(
        "policy_id",
        "position",
        "policy_number",
        "customer_id",
        "product_type",
        "status",
    )
