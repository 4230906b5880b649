"""Run all raw-layer data quality checks as one job, after a load or on a schedule."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from policylens.functions.measures import zero_if_null
from policylens.operators.frames import union_all
from policylens.quality import audits, constraints, health, parents
from policylens.sources.landed import Tables
from policylens.sources.store import Store

# Check name -> (check function, SQL expression for the violation count of each result row).
CHECKS = {
    "required_values": (constraints.required_values, "violations"),
    "enum_domains": (constraints.enum_domains, "violations"),
    "widths_and_ranges": (constraints.widths_and_ranges, "violations"),
    "business_keys": (constraints.shared_business_keys, "int(is_violation)"),
    "foreign_keys": (parents.foreign_key_counts, "missing_parent + deleted_parent"),
    "claim_rules": (audits.claim_rule_breaks, "1"),
    "payment_rules": (audits.payment_rule_breaks, "1"),
    "duplicate_payments": (audits.duplicate_payments, "bookings - 1"),
    "approval_limits": (audits.approval_limit_breaches, "1"),
}


def run_checks(raw: Tables, store: Store, as_of: datetime) -> DataFrame:
    """Save all findings and health reports, and return the violation count for each check."""
    reports = {
        "replication_health": health.replication_health(raw, as_of),
        "layer_reconciliation": health.layer_reconciliation(raw),
    }
    check_policy_rules = partial(audits.policy_rule_breaks, as_of=as_of.date())
    checks = CHECKS | {"policy_rules": (check_policy_rules, "1")}
    findings = {name: check(raw) for name, (check, _) in checks.items()}
    store.replace(findings | reports, checked_at=as_of.isoformat())
    return union_all(
        store[name].select(
            lit(name).alias("check_name"),
            zero_if_null(F.sum(expr(count_expr))).alias("violations"),
        )
        for name, (_, count_expr) in checks.items()
    )
