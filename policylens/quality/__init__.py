"""Data quality checks: schema constraints, replication health, reconciliation and audits."""
