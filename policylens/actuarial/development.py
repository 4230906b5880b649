"""Paid loss development by claim and by incident quarter."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    product,
    sequence,
    struct,
    trunc,
    when,
)

from policylens.functions.dates import quarters_between
from policylens.functions.liveness import live
from policylens.functions.measures import MONEY, zero_if_null, total, sum_if
from policylens.operators.ordered import add_running_totals
from policylens.plans.curated import join_claims_to_policies
from policylens.runtime import checkpoint
from policylens.sources.landed import Tables


def build_payment_ledger(raw: Tables) -> DataFrame:
    """Return payments with a per-claim sequence number, running total and remaining approved amount.

    Payments are ordered by date (nulls last), then by id.
    """
    payments = (
        live(raw["claim_payments"])
        .filter(col("claim_id").isNotNull())
        .select("payment_id", "claim_id", "payment_date", "payment_type", "amount")
        .withColumn("is_undated", col("payment_date").isNull())
    )
    ledger = add_running_totals(
        payments,
        "claim_id",
        ["is_undated", "payment_date", "payment_id"],
        {"payment_no": lit(1), "paid_so_far": zero_if_null("amount")},
    )
    approved = live(raw["claims"]).select("claim_id", "approved_amount")
    return ledger.join(approved, "claim_id").select(
        "payment_id",
        "claim_id",
        col("payment_no").cast("int"),
        "payment_date",
        "payment_type",
        "amount",
        col("paid_so_far").cast(MONEY),
        (col("approved_amount") - col("paid_so_far")).cast(MONEY).alias("remaining"),
    )


def build_paid_triangle(raw: Tables) -> DataFrame:
    """Return incremental and cumulative paid losses by product, incident and development quarter.

    Payments dated before the incident are assigned to development quarter 0. Quarters without
    payments are omitted.
    """
    paid_per_quarter = (
        live(raw["claim_payments"])
        .dropna(subset=["payment_date", "amount"])
        .groupBy("claim_id", trunc("payment_date", "quarter").alias("payment_quarter"))
        .agg(F.sum("amount").alias("amount"))
    )
    claims = (
        join_claims_to_policies(raw, "product_type")
        .filter(col("incident_date").isNotNull())
        .withColumn("incident_quarter", trunc("incident_date", "quarter"))
    )
    cohort_keys = ["product_type", "incident_quarter"]
    dev_quarter = greatest(
        quarters_between("incident_quarter", "payment_quarter"), lit(0)
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("development_quarter")
    return (
        paid_per_quarter.join(claims, "claim_id")
        .groupBy(*cohort_keys, dev_quarter.alias("development_quarter"))
        .agg(
            count_distinct("claim_id").alias("claims_paid"),
            total("amount").alias("paid_amount"),
        )
        .withColumn("cumulative_paid", F.sum("paid_amount").over(cumulative_window))
    )


def estimate_chain_ladder_reserves(raw: Tables, as_of: date) -> DataFrame:
    """Estimate reserves by product and incident quarter from payments through `as_of`.

    Paid losses through the last closed quarter are projected to `ultimate` using volume-weighted
    development factors from the product's older quarters, with no tail factor. The open quarter,
    and any other with nothing paid by the last close, falls back to expected losses: its claim
    estimates are scaled by the ultimate-to-estimate ratio of the product's projected quarters, or
    left unscaled if that ratio is unavailable. Reserves are floored at zero.
    """
    tables_as_of = {
        "policies": raw["policies"],
        "claims": raw["claims"].filter(col("incident_date") <= as_of),
        "claim_payments": raw["claim_payments"].filter(col("payment_date") <= as_of),
    }
    cohort_keys = ["product_type", "incident_quarter"]
    dev_quarter = col("step")
    age = col("age")
    claim_totals = (
        join_claims_to_policies(tables_as_of, "product_type")
        .groupBy(
            "product_type", trunc("incident_date", "quarter").alias("incident_quarter")
        )
        .agg(
            count("*").alias("claim_count"),
            total("estimated_amount").alias("estimated_amount"),
        )
    )
    paid = build_paid_triangle(tables_as_of).withColumnRenamed(
        "development_quarter", "step"
    )
    cells = checkpoint(
        claim_totals.unionByName(
            paid.select(*cohort_keys, dev_quarter, "paid_amount"),
            allowMissingColumns=True,
        )
    ).withColumn("age", quarters_between("incident_quarter", lit(as_of)) - 1)

    cohorts = cells.groupBy(*cohort_keys, age).agg(
        F.max("claim_count").alias("claim_count"),
        zero_if_null(F.max("estimated_amount")).alias("estimated_amount"),
        zero_if_null(total("paid_amount")).alias("paid_to_date"),
        sum_if(dev_quarter <= age, "paid_amount").alias("paid_at_close"),
    )
    factors = _compute_development_factors(cells)
    is_projected = col("paid_at_close") > 0
    estimate = col("estimated_amount").cast("double")
    factor = when(is_projected, coalesce("factor", lit(1.0)))
    projected = col("paid_at_close") * factor
    product_window = Window.partitionBy("product_type")
    estimate_total = F.sum(when(is_projected, estimate)).over(product_window)
    ultimate_ratio = when(
        estimate_total > 0, F.sum(projected).over(product_window) / estimate_total
    )
    ultimate = greatest(
        coalesce(projected, estimate * ultimate_ratio, estimate), "paid_to_date"
    )
    return cohorts.join(
        factors, struct("product_type", age) == factors["at"], "left"
    ).select(
        *cohort_keys,
        lit(as_of).alias("valuation_date"),
        "claim_count",
        "estimated_amount",
        "paid_to_date",
        when(is_projected, "chain_ladder").otherwise("expected_losses").alias("method"),
        factor.alias("development_factor"),
        ultimate.alias("ultimate"),
        (ultimate - col("paid_to_date")).alias("reserve"),
    )


def _compute_development_factors(cells: DataFrame) -> DataFrame:
    """Compute the age-to-ultimate `factor` per product and age (`at`) from closed quarters only.

    The age-to-age factor defaults to 1 unless cumulative paid losses are positive at both ages.
    """
    dev_quarter = col("step")
    from_age = col("earlier")
    paid, next_paid = (
        sum_if(dev_quarter <= from_age + n, "paid_amount").cast("double")
        for n in (0, 1)
    )
    to_ultimate_window = Window.partitionBy("product_type").orderBy(from_age.desc())
    return (
        cells.filter(col("age") > 0)
        .withColumn("earlier", explode(sequence(lit(0), col("age") - 1)))
        .groupBy("product_type", from_age)
        .agg(
            when((paid > 0) & (next_paid > 0), next_paid / paid)
            .otherwise(1.0)
            .alias("growth")
        )
        .select(
            struct("product_type", from_age.alias("age")).alias("at"),
            product("growth").over(to_ultimate_window).alias("factor"),
        )
    )
