"""Statement kinds and their target tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from policylens.functions.dates import utc_date
from policylens.schema import (
    CLAIMS,
    CUSTOMERS,
    POLICIES,
    RISK_FACTORS,
    UNDERWRITING_DECISIONS,
)

INSERT = "insert"
DELETE_KINDS = ("delete_factor", "purge_policy")

# The table whose primary key each kind of update or delete references.
TARGET_TABLES = {
    "claim_status": CLAIMS,
    "policy_status": POLICIES,
    "address": CUSTOMERS,
    "override": UNDERWRITING_DECISIONS,
    "delete_factor": RISK_FACTORS,
    "purge_policy": POLICIES,
}


def filter_by_kind(statements: DataFrame, kind: str) -> DataFrame:
    """Return the updates or deletes of the given kind that have a non-null target key."""
    return statements.filter(
        (col("kind") == kind) & col(TARGET_TABLES[kind].key).isNotNull()
    )


def count_daily_statements(statements: DataFrame) -> DataFrame:
    """Count statements by UTC issue date, table, kind and operation (insert, update or delete)."""
    kind = col("kind")
    operation = (
        when(kind == INSERT, "insert")
        .when(kind.isin(*DELETE_KINDS), "delete")
        .when(kind.isin(*TARGET_TABLES), "update")
    )
    issue_date = utc_date("issued_at").alias("issue_date")
    return statements.groupBy(
        issue_date, "table_name", kind, operation.alias("operation")
    ).agg(count("*").alias("statement_count"))
