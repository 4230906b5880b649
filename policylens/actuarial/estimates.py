"""Sketch-based approximate aggregates, computed in a single pass with fixed memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from policylens.functions.dates import start_of_month
from policylens.functions.liveness import filter_strictly_live
from policylens.plans.curated import join_claims_to_policies
from policylens.sources.landed import Tables

# 2**14 registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_policyholders(raw: Tables) -> DataFrame:
    """Count policies and approximate distinct customers by start month and product, with subtotals.

    Subtotals merge the finest-grain HLL sketches to avoid rescanning the policies.
    """
    sketches = (
        filter_strictly_live(raw["policies"])
        .dropna(subset=["customer_id", "product_type", "effective_date"])
        .groupBy(start_of_month("effective_date").alias("month"), "product_type")
        .agg(
            count("*").alias("policies"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )
    levels = lit(["month_product", "month", "product", "total"])
    return (
        sketches.cube("month", "product_type")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.sum("policies").alias("policy_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
        .select("level", "month", "product_type", "policy_count", "approx_customers")
    )


def estimate_claim_size_quantiles(raw: Tables) -> DataFrame:
    """Approximate the p50, p90 and p99 of estimated claim amounts by product and claim type."""
    quantiles = percentile_approx(
        "estimated_amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        join_claims_to_policies(raw, "product_type")
        .filter(col("estimated_amount").isNotNull())
        .groupBy("product_type", "claim_type")
        .agg(
            count("*").alias("claim_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
