"""Model jobs for a data directory. Each saves its run to `target`, or else to a scratch path."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policylens.models import approval, fraud, severity
from policylens.runtime import new_scratch_path
from policylens.sources.landed import read_landed_tables
from policylens.sources.store import Store

# Default train/test split date. Rows on or after it are scored and excluded from training.
CUTOFF = date(2025, 7, 1)


def fraud_score_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, target: str | None = None
) -> DataFrame:
    """Train on the fraud flags of claims before `cutoff` and return probabilities for the rest."""
    store = Store(spark, target or new_scratch_path(spark, "fraud_model"))
    return fraud.train_and_score(read_landed_tables(spark, data_dir), cutoff, store)


def underwriting_approval_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, target: str | None = None
) -> DataFrame:
    """Train on decisions before `cutoff` and return approval probabilities for the rest."""
    store = Store(spark, target or new_scratch_path(spark, "approval_model"))
    return approval.train_and_score(read_landed_tables(spark, data_dir), cutoff, store)


def claim_severity_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, target: str | None = None
) -> DataFrame:
    """Train on claims before `cutoff` and return predicted approved amounts for the rest."""
    store = Store(spark, target or new_scratch_path(spark, "severity_model"))
    return severity.train_and_score(read_landed_tables(spark, data_dir), cutoff, store)
