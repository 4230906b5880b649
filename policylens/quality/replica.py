"""Row- and column-level reconciliation of the raw layer against a copy of its source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from policylens.functions.liveness import live
from policylens.operators.frames import row_counts, union_with_table_name, with_zeros
from policylens.schema import TABLES, Table
from policylens.sources.landed import Tables
from policylens.sources.store import Store

FINDINGS = "replica_findings"
REPORT = "replica_report"

MISSING, SURPLUS, DIFFERENT = KINDS = ("missing", "surplus", "different")


def compare_with_source(source: Tables, raw: Tables, store: Store) -> DataFrame:
    """Save all mismatches between the live raw rows and the source, and return counts per table.

    Every declared table present in `source` is compared. Table names are case-insensitive.
    """
    source_tables = {
        name.lower(): source[name] for name in source if name.lower() in TABLES
    }
    if not source_tables:
        raise ValueError(f"The source has none of the tables {', '.join(TABLES)}.")
    replica_tables = {name: live(raw[name]) for name in source_tables}
    diffs = {
        n: diff_table(source_tables[n], replica_tables[n], TABLES[n])
        for n in replica_tables
    }
    findings = store.stage(FINDINGS, union_with_table_name(diffs))
    finding_counts = (
        store.read(findings).groupBy("table_name").pivot("finding", list(KINDS)).count()
    )
    report = (
        row_counts(source_tables, "source_rows")
        .join(row_counts(replica_tables, "replica_rows"), "table_name")
        .join(finding_counts, "table_name", "left")
    )
    store.commit(
        {FINDINGS: findings, REPORT: store.stage(REPORT, with_zeros(report, *KINDS))}
    )
    return store[REPORT]


def diff_table(source: DataFrame, replica: DataFrame, table: Table) -> DataFrame:
    """Return keys that are missing, surplus or different in the replica, with differing columns."""

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        row_key = col(table.key).cast("long").alias("row_key")
        return df.select(row_key, struct(table.columns[1:]).alias(alias))

    source_row = col("source")
    replica_row = col("replica")
    differing_columns = (
        when(~source_row[name].eqNullSafe(replica_row[name]), name)
        for name in table.columns[1:]
    )
    finding = (
        when(replica_row.isNull(), MISSING)
        .when(source_row.isNull(), SURPLUS)
        .otherwise(DIFFERENT)
    )
    return (
        pack_values(source, "source")
        .join(pack_values(replica, "replica"), "row_key", "full")
        .filter(~source_row.eqNullSafe(replica_row))
        .select(
            "row_key",
            finding.alias("finding"),
            when(finding == DIFFERENT, concat_ws(",", *differing_columns)).alias(
                "differing_columns"
            ),
        )
    )
