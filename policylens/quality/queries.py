"""Entry points for running data quality checks and audits on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policylens.functions.dates import start_of_day
from policylens.quality import audits, constraints, health, parents
from policylens.sources.landed import (
    DEFAULT_AS_OF_DATE,
    change_log,
    read_export_lines,
    read_landed_tables,
)


def dq_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table in the CSV export for missing or duplicate primary keys."""
    return constraints.check_export_primary_keys(read_export_lines(spark, data_dir))


def dq_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each required column for nulls."""
    return constraints.required_values(read_landed_tables(spark, data_dir))


def dq_enum_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each enum column for invalid values."""
    return constraints.enum_domains(read_landed_tables(spark, data_dir))


def dq_widths_and_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check columns for strings over the maximum length and out-of-range scores."""
    return constraints.widths_and_ranges(read_landed_tables(spark, data_dir))


def dq_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate policy, claim and employee numbers."""
    return constraints.shared_business_keys(read_landed_tables(spark, data_dir))


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a missing or deleted parent for each foreign key."""
    return parents.foreign_key_counts(read_landed_tables(spark, data_dir))


def orphans_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with no live parent after the change log is merged."""
    return parents.orphans_after_changes(
        read_landed_tables(spark, data_dir), change_log(spark, data_dir)
    )


def replication_health(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Report each raw table's row counts, max id, tombstones and recent updates at start of day."""
    return health.replication_health(
        read_landed_tables(spark, data_dir), start_of_day(as_of)
    )


def claim_spot_checks(
    spark: SparkSession,
    data_dir: str,
    above_id: int = 4000,
    like: str = "CLM-%-9%",
    number: str = "CLM-DESK-00001",
) -> DataFrame:
    """Spot-check claims by highest id, claim number pattern and exact claim number."""
    claims = read_landed_tables(spark, data_dir)["claims"]
    return health.claim_spot_checks(claims, above_id, like, number)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw claims and payments with the claims views, giving reasons for exclusions."""
    return health.layer_reconciliation(read_landed_tables(spark, data_dir))


def claim_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that are inconsistent with their policy, dates or payments."""
    return audits.claim_rule_breaks(read_landed_tables(spark, data_dir))


def policy_rule_audit(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Find policies that are inconsistent with their terms, `as_of` or their latest decision."""
    return audits.policy_rule_breaks(read_landed_tables(spark, data_dir), as_of)


def payment_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments made on unapproved claims or dated before the claim was reported."""
    return audits.payment_rule_breaks(read_landed_tables(spark, data_dir))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments and the amount to recover."""
    return audits.duplicate_payments(read_landed_tables(spark, data_dir))


def risk_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between recorded risk categories and decision risk scores."""
    return audits.risk_category_agreement(read_landed_tables(spark, data_dir))


def approval_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approvals that exceed the underwriter's limit."""
    return audits.approval_limit_breaches(read_landed_tables(spark, data_dir))


def policy_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 2_000, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of active and expired policies."""
    return audits.sample_policies(read_landed_tables(spark, data_dir), size, seed)
