"""Loss ratio on daily pro rata earned premium across all policies."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    months_between,
    sequence,
    when,
)

from policylens.functions.dates import start_of_month
from policylens.functions.liveness import live
from policylens.functions.measures import safe_divide, total
from policylens.operators.frames import with_zeros
from policylens.sources.landed import Tables


def compute_earned_loss_ratio(raw: Tables, as_of: date) -> DataFrame:
    """Compute earned premium, incurred losses and loss ratio by month and product before `as_of`.

    Premium is earned evenly from the effective date (inclusive) to the expiration date (exclusive).
    Losses are assigned to the incident month. Policies are pre-aggregated by product and term
    before exploding into months, so the explode does not grow with the number of policies.
    """
    start = col("effective_date")
    end = col("expiration_date")
    policies = (
        live(raw["policies"])
        .dropna(subset=["product_type", "premium_amount"])
        .filter(end > start)
    )

    cutoff = least(end, lit(as_of))
    month_span = months_between(
        start_of_month(date_sub(cutoff, 1)), start_of_month(start)
    ).cast("int")
    earned_days = datediff(
        least(cutoff, add_months("month", 1)), greatest(start, "month")
    )
    prorated_premium = safe_divide(col("premium") * earned_days, datediff(end, start))
    earned = (
        policies.filter(start < as_of)
        .groupBy("product_type", start, end)
        .agg(count("*").alias("policies"), F.sum("premium_amount").alias("premium"))
        .withColumn("months_in", explode(sequence(lit(0), month_span)))
        .withColumn("month", add_months(start_of_month(start), "months_in"))
        .groupBy("month", "product_type")
        .agg(
            F.sum(col("policies") * earned_days).alias("policy_days"),
            # Round so that a premium and its refund net to exactly 0.
            F.round(F.sum(prorated_premium), 12).cast("double").alias("earned_premium"),
        )
    )
    incurred = (
        live(raw["claims"])
        .filter(col("incident_date") < as_of)
        .join(policies.select("policy_id", "product_type"), "policy_id")
        .groupBy(start_of_month("incident_date").alias("month"), "product_type")
        .agg(
            count("*").alias("claim_count"),
            total("approved_amount").alias("incurred_losses"),
        )
    )
    joined = earned.join(incurred, ["month", "product_type"], "full")
    premium = col("earned_premium")
    return with_zeros(joined, *joined.drop("month", "product_type").columns).withColumn(
        "loss_ratio_pct", when(premium > 0, col("incurred_losses") * 100 / premium)
    )
