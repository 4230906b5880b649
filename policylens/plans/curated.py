"""Curated views: raw tables joined into one row per decision, claim, policy or customer.

Child tables are pre-aggregated wherever the view's grain allows, so a hot key such as a fleet
customer or a master policy contributes a single row to each join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from policylens.functions.dates import calendar_age
from policylens.functions.liveness import live
from policylens.functions.measures import (
    count_by_code,
    mean,
    percentage_or_zero,
    total,
    sum_if,
)
from policylens.functions.text import full_name, sha256
from policylens.operators.frames import with_zeros
from policylens.operators.joins import join_children, join_optional
from policylens.operators.ordered import (
    aggregate_in_order,
    add_running_totals,
    collect_ordered,
)
from policylens.sources.landed import Tables

_FACTOR_SORT_COLUMNS = ("weakness", "factor_id")


def aggregate_claim_payments(raw: Tables) -> DataFrame:
    """Aggregate live payments into `total_paid` and `payment_count` per claim id."""
    return (
        live(raw["claim_payments"])
        .groupBy("claim_id")
        .agg(total("amount").alias("total_paid"), count("*").alias("payment_count"))
    )


def join_claims_to_policies(raw: Tables, *policy_columns: Column | str) -> DataFrame:
    """Inner join live claims to live policies, adding the selected policy columns."""
    policies = live(raw["policies"]).select("policy_id", *policy_columns)
    return live(raw["claims"]).join(policies, "policy_id")


def get_policyholders(raw: Tables) -> DataFrame:
    """Return live customers with columns aliased for joining to policies or claims."""
    return live(raw["customers"]).select(
        "customer_id",
        full_name().alias("customer_name"),
        col("state").alias("customer_state"),
        col("city").alias("customer_city"),
        "credit_score",
        "annual_income",
        "occupation",
        "date_of_birth",
    )


def underwriting_detail(raw: Tables, as_of: date) -> DataFrame:
    """Return one row per policy and decision, or a single row for a policy without decisions.

    The policy and customer must be live. Deleted decisions and underwriters are retained because
    they are part of the policy's underwriting history.
    """
    decisions = raw["underwriting_decisions"].select(
        "policy_id",
        "underwriter_id",
        "decision",
        "risk_category",
        col("risk_score").alias("decision_risk_score"),
        "premium_adjustment_pct",
        "conditions",
        "decision_date",
        "review_flag",
    )
    underwriters = raw["underwriters"].select(
        "underwriter_id",
        full_name().alias("underwriter_name"),
        col("specialization").alias("uw_specialization"),
        col("experience_years").alias("uw_experience"),
    )
    policy_decisions = join_children(_get_live_policies(raw), decisions, "policy_id")
    policy_decisions = policy_decisions.join(get_policyholders(raw), "customer_id")
    return join_optional(policy_decisions, underwriters, "underwriter_id").select(
        "policy_id",
        "policy_number",
        "product_type",
        "coverage_amount",
        "premium_amount",
        "deductible",
        "effective_date",
        "expiration_date",
        "policy_status",
        "underwriting_status",
        "policy_risk_score",
        "customer_id",
        "customer_name",
        "customer_state",
        "credit_score",
        "annual_income",
        "occupation",
        calendar_age("date_of_birth", as_of).alias("customer_age"),
        "date_of_birth",
        *decisions.drop("policy_id", "underwriter_id").columns,
        *underwriters.drop("underwriter_id").columns,
    )


def get_weighted_policies(raw: Tables) -> DataFrame:
    """Return one row per policy in `underwriting_detail`, with its row count there as `weight`."""
    decision_counts = raw["underwriting_decisions"].groupBy("policy_id").count()
    return (
        _get_live_policies(raw)
        .join(decision_counts, "policy_id", "left")
        .join(get_policyholders(raw), "customer_id")
        .withColumn("weight", coalesce("count", lit(1)))
    )


def _get_live_policies(raw: Tables) -> DataFrame:
    column_renames = {"status": "policy_status", "risk_score": "policy_risk_score"}
    return live(raw["policies"]).withColumnsRenamed(column_renames)


def _describe_factors(raw: Tables) -> DataFrame:
    """Return live factors with a description and the `weakness` key for `_FACTOR_SORT_COLUMNS`."""
    return live(raw["risk_factors"]).withColumns(
        {
            "weakness": -F.abs("impact_score"),
            "factor_details": concat("factor_type", lit(": "), "factor_value"),
        }
    )


def _concat_factor_details(order_by: Sequence[str]) -> Column:
    return concat_ws("; ", collect_ordered("factor_details", order_by))


def risk_factor_summary(raw: Tables) -> DataFrame:
    """Aggregate live risk factors into counts, impact metrics and descriptions per policy id.

    A "negative" factor increases risk, so its score is above 0. `factor_details` lists all factors
    by descending absolute impact, with null scores first and ties broken by id.
    """
    score = col("impact_score")
    factor_metrics = _describe_factors(raw).select(
        "policy_id",
        *_FACTOR_SORT_COLUMNS,
        lit(1).alias("total_factors"),
        when(score > 0, 1).otherwise(0).alias("negative_factors"),
        when(score <= 0, 1).otherwise(0).alias("positive_factors"),
        (score * 100).cast("long").alias("impact_hundredths"),
        score.alias("max_impact"),
        "factor_details",
    )

    def build_aggregates(order_by: Sequence[str]) -> list[Column]:
        sum_columns = (
            "total_factors",
            "negative_factors",
            "positive_factors",
            "impact_hundredths",
        )
        return [
            *(F.sum(column).alias(column) for column in sum_columns),
            F.max("max_impact").alias("max_impact"),
            when(count("factor_details") > 0, _concat_factor_details(order_by)).alias(
                "factor_details"
            ),
        ]

    scored_count = col("negative_factors") + col("positive_factors")
    return aggregate_in_order(
        factor_metrics, "policy_id", _FACTOR_SORT_COLUMNS, build_aggregates
    ).select(
        "policy_id",
        "total_factors",
        "negative_factors",
        "positive_factors",
        try_divide("impact_hundredths", scored_count * 100).alias("avg_impact"),
        "max_impact",
        coalesce("factor_details", lit("")).alias("factor_details"),
    )


def risk_factor_parts(raw: Tables, factors_per_part: int) -> DataFrame:
    """Return `factor_details` from `risk_factor_summary` in numbered parts of `factors_per_part`.

    This avoids the 2 GB string size limit, so it works for a policy with any number of factors.
    """
    factors = _describe_factors(raw).select(
        "policy_id", *_FACTOR_SORT_COLUMNS, "factor_details"
    )
    factors_with_details = factors.filter(col("factor_details").isNotNull())
    return (
        add_running_totals(
            factors_with_details, "policy_id", _FACTOR_SORT_COLUMNS, {"place": lit(1)}
        )
        .groupBy("policy_id", ceil(col("place") / factors_per_part).alias("part_no"))
        .agg(
            count("*").alias("factor_count"),
            _concat_factor_details(["place"]).alias("factor_details"),
        )
    )


def claims_detail(raw: Tables) -> DataFrame:
    """Return one row per live claim whose policy and own customer are live, with payment totals."""
    policy_terms = ("product_type", "coverage_amount", "deductible", "premium_amount")
    adjusters = raw["adjusters"].select(
        "adjuster_id",
        full_name().alias("adjuster_name"),
        col("region").alias("adjuster_region"),
    )
    claims = (
        join_claims_to_policies(raw, "policy_number", *policy_terms)
        .join(get_policyholders(raw), "customer_id")
        .join(aggregate_claim_payments(raw), "claim_id", "left")
        .transform(with_zeros, "total_paid", "payment_count")
    )
    return join_optional(claims, adjusters, "adjuster_id").select(
        "claim_id",
        "claim_number",
        "incident_date",
        "reported_date",
        datediff("reported_date", "incident_date").alias("days_to_report"),
        "claim_type",
        "description",
        "estimated_amount",
        "approved_amount",
        col("status").alias("claim_status"),
        "priority",
        "fraud_flag",
        "policy_number",
        "policy_id",
        *policy_terms,
        "customer_id",
        "customer_name",
        "customer_state",
        "customer_city",
        "adjuster_name",
        "adjuster_region",
        "total_paid",
        "payment_count",
        percentage_or_zero("total_paid", "approved_amount").alias("payout_pct"),
    )


def claim_payments_summary(raw: Tables) -> DataFrame:
    """Return one row per live claim with live payments, broken down by payment type and method."""
    first_date = F.min("payment_date")
    last_date = F.max("payment_date")
    method = col("payment_method")
    payments = (
        live(raw["claim_payments"])
        .groupBy("claim_id")
        .agg(
            total("amount").alias("total_paid"),
            count("*").alias("payment_count"),
            first_date.alias("first_payment_date"),
            last_date.alias("last_payment_date"),
            datediff(last_date, first_date).alias("days_between_first_last"),
            *count_by_code(
                "payment_type",
                partial_payments="PARTIAL",
                final_payments="FINAL",
                supplement_payments="SUPPLEMENT",
            ),
            sum_if(method == "CHECK", "amount").alias("check_amount"),
            sum_if(method == "ACH", "amount").alias("ach_amount"),
            sum_if(method == "WIRE", "amount").alias("wire_amount"),
        )
    )
    claims = live(raw["claims"]).select(
        "claim_id", "claim_number", col("status").alias("claim_status")
    )
    return claims.join(payments, "claim_id")


def customer_360(raw: Tables, as_of: date) -> DataFrame:
    """Return one row per live customer, with their policy and claim totals."""
    customers = live(raw["customers"]).select(
        "customer_id",
        full_name().alias("customer_name"),
        "date_of_birth",
        calendar_age("date_of_birth", as_of).alias("customer_age"),
        "gender",
        "email",
        "phone",
        "city",
        "state",
        "zip_code",
        "credit_score",
        "occupation",
        "annual_income",
    )
    policies = (
        live(raw["policies"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_policies"),
            *count_by_code("status", active_policies="ACTIVE"),
            total("premium_amount").alias("total_premium"),
            total("coverage_amount").alias("total_coverage"),
            mean("risk_score").alias("avg_risk_score"),
            F.min("effective_date").alias("first_policy_date"),
            F.max("effective_date").alias("latest_policy_date"),
        )
    )
    claims = (
        live(raw["claims"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_claims"),
            *count_by_code("status", open_claims="OPEN"),
            count_if(col("fraud_flag") == 1).alias("fraud_flags"),
            total("estimated_amount").alias("total_estimated"),
            total("approved_amount").alias("total_approved"),
        )
    )
    return (
        customers.join(policies, "customer_id", "left")
        .join(claims, "customer_id", "left")
        .transform(with_zeros, "total_policies", "active_policies")
        .transform(with_zeros, "total_premium", "total_coverage")
        .transform(with_zeros, *claims.drop("customer_id").columns)
        .withColumns(
            {
                "loss_ratio": percentage_or_zero("total_approved", "total_premium"),
                "customer_tenure_days": datediff(lit(as_of), "first_policy_date"),
            }
        )
    )


def policy_risk_profile(raw: Tables) -> DataFrame:
    """Return one row per live policy, with its underwriting risk metrics and claim costs."""
    policies = live(raw["policies"]).select(
        "policy_id", "product_type", "premium_amount", "risk_score"
    )
    factors = (
        live(raw["risk_factors"])
        .groupBy("policy_id")
        .agg(
            count("*").alias("total_factors"),
            count_if(col("impact_score") > 0).alias("negative_factors"),
            mean("impact_score").alias("avg_impact"),
        )
    )
    latest = F.max(struct("decision_date", "decision_id", "decision", "risk_category"))
    decisions = (
        live(raw["underwriting_decisions"])
        .groupBy("policy_id")
        .agg(
            latest["decision"].alias("latest_decision"),
            latest["risk_category"].alias("latest_risk_category"),
        )
    )
    claims = (
        live(raw["claims"])
        .join(aggregate_claim_payments(raw), "claim_id", "left")
        .groupBy("policy_id")
        .agg(
            count("*").alias("total_claims"),
            total("approved_amount").alias("total_approved"),
            total("total_paid").alias("total_paid"),
        )
    )
    return (
        policies.join(factors, "policy_id", "left")
        .join(decisions, "policy_id", "left")
        .join(claims, "policy_id", "left")
        .transform(with_zeros, "total_factors", "negative_factors")
        .transform(with_zeros, "total_claims", "total_approved", "total_paid")
    )


def pseudonymized_customers(raw: Tables) -> DataFrame:
    """Return live customers with direct identifiers removed and contact details hashed.

    The hashes are unsalted so they can serve as join keys across exports. Anyone who guesses a
    phone number or email address can therefore confirm it, so the result is still personal data.
    """
    return live(raw["customers"]).select(
        "customer_id",
        sha256("email").alias("email_hash"),
        sha256("phone").alias("phone_hash"),
        year("date_of_birth").alias("birth_year"),
        "gender",
        "state",
        "credit_score",
        "occupation",
        "annual_income",
    )
