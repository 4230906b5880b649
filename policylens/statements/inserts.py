"""Resolve inserts by assigning primary keys and applying column defaults."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from policylens.cdc.changes import row_key
from policylens.functions.measures import zero_if_null
from policylens.functions.text import format_business_number
from policylens.operators.frames import union_with_table_name
from policylens.operators.ordered import add_running_totals
from policylens.runtime import checkpoint
from policylens.schema import CDC_TABLES, AUDIT_TIMESTAMP_COLUMNS, TABLES, Field, Table
from policylens.sources.landed import Tables
from policylens.statements.kinds import INSERT

GIVEN = "given"
ASSIGNED = "assigned"
REFUSED = "refused"

# The prefix of each business number and the date column that supplies its year.
NUMBER_FORMATS = {
    "policy_number": ("POL", "effective_date"),
    "claim_number": ("CLM", "reported_date"),
}


def highest_ids(raw: Tables) -> DataFrame:
    """Return each table's maximum id, including tombstones because ids are never reused."""
    return union_with_table_name(
        {
            name: raw[name].agg(F.max(table.key).alias("max_id"))
            for name, table in TABLES.items()
        }
    )


def assign_keys(
    raw: Tables, statements: DataFrame, names: Sequence[str] = tuple(CDC_TABLES)
) -> DataFrame:
    """Return the id (`row_key`) and `outcome` of every insert into the named tables.

    An explicit id is rejected if it conflicts with an existing row or an earlier insert. Inserts
    without an id get consecutive ids in statement order, after the highest existing or explicit id.
    """
    inserts = statements.filter(
        (col("kind") == INSERT) & col("table_name").isin(*names)
    ).select("stmt_no", "table_name", row_key().alias("row_key"))
    inserts_with_id = inserts.filter(col("row_key").isNotNull())
    existing_ids = union_with_table_name(
        {
            name: raw[name].select(col(TABLES[name].key).alias("row_key"))
            for name in names
        }
    )

    join_keys = ["row_key", "table_name"]
    first_inserts = inserts_with_id.groupBy(join_keys).agg(
        F.min("stmt_no").alias("stmt_no")
    )
    # Scan the existing ids once, keeping those that conflict with an insert and the max of the rest.
    conflicting_id = when(col("stmt_no").isNotNull(), col("row_key"))
    used_ids = checkpoint(
        existing_ids.join(first_inserts, join_keys, "left")
        .groupBy("table_name", conflicting_id)
        .agg(F.max("row_key").alias("row_key"))
        .select(join_keys)
    )

    non_conflicting_df = first_inserts.join(used_ids, join_keys, "left_anti")
    accepted_df = non_conflicting_df.select("stmt_no", lit(GIVEN).alias("outcome"))
    explicit_keys = inserts_with_id.join(accepted_df, "stmt_no", "left").fillna(
        REFUSED, "outcome"
    )

    max_ids = (
        used_ids.unionByName(inserts_with_id.drop("stmt_no"))
        .groupBy("table_name")
        .agg(F.max("row_key").alias("base"))
    )
    inserts_without_id = inserts.filter(col("row_key").isNull()).drop("row_key")
    generated_keys = (
        add_running_totals(
            inserts_without_id, "table_name", ["stmt_no"], {"place": lit(1)}
        )
        .join(broadcast(max_ids), "table_name", "left")
        .select(
            "stmt_no",
            "table_name",
            (zero_if_null("base") + col("place")).alias("row_key"),
            lit(ASSIGNED).alias("outcome"),
        )
    )
    return explicit_keys.unionByName(generated_keys)


def get_accepted_keys(keys: DataFrame, table: Table) -> DataFrame:
    """Return `stmt_no` and `row_key` for the inserts into a table that `assign_keys` accepted."""
    is_accepted = (col("table_name") == table.name) & (col("outcome") != REFUSED)
    return keys.filter(is_accepted).select("stmt_no", "row_key")


def build_inserted_rows(
    table: Table, statements: DataFrame, keys: DataFrame
) -> DataFrame:
    """Build the rows for a table's accepted inserts, each with the `stmt_no` of its insert.

    `keys` is the result of `assign_keys`. Omitted columns take their defaults; foreign keys and
    other constraints are not validated.
    """
    return (
        statements.filter((col("table_name") == table.name) & (col("kind") == INSERT))
        .join(get_accepted_keys(keys, table), "stmt_no")
        .select(
            col("row_key").alias(table.key),
            *map(_value_or_default, table.fields[1:]),
            "stmt_no",
        )
    )


def _value_or_default(field: Field) -> Column | str:
    name = field.name
    if name in AUDIT_TIMESTAMP_COLUMNS:
        return col("issued_at").alias(name)
    if name in NUMBER_FORMATS:
        return coalesce(
            name, format_business_number(*NUMBER_FORMATS[name], "row_key")
        ).alias(name)
    if field.default is not None:
        return coalesce(name, lit(field.default).cast(field.type)).alias(name)
    return name
