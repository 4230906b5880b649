"""Reserving and pricing queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policylens.actuarial import development, earning, estimates, rating
from policylens.sources.landed import DEFAULT_AS_OF_DATE, read_landed_tables


def payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with the claim's running total and remaining approved amount."""
    return development.build_payment_ledger(read_landed_tables(spark, data_dir))


def loss_development_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid losses by product, incident quarter and development quarter."""
    return development.build_paid_triangle(read_landed_tables(spark, data_dir))


def chain_ladder_reserves(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return chain-ladder reserves by product and incident quarter."""
    return development.estimate_chain_ladder_reserves(
        read_landed_tables(spark, data_dir), as_of
    )


def earned_loss_ratio(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the earned loss ratio across all policies by month and product."""
    return earning.compute_earned_loss_ratio(read_landed_tables(spark, data_dir), as_of)


def rating_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim frequency relativities for each product, state and risk band."""
    return rating.compute_relativities(read_landed_tables(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct policyholder counts by month and product, with subtotals."""
    return estimates.estimate_distinct_policyholders(
        read_landed_tables(spark, data_dir)
    )


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 claim sizes by product and claim type."""
    return estimates.estimate_claim_size_quantiles(read_landed_tables(spark, data_dir))
