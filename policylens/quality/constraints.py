"""Validate the source database's constraints on data where they are not enforced.

Each check scans a table once, regardless of how many columns it validates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    regexp_extract,
    struct,
    when,
)

from policylens.functions.liveness import is_live, live
from policylens.functions.measures import zero_if_null
from policylens.functions.text import ascii_upper
from policylens.loading.records import data_lines
from policylens.operators.frames import union_with_table_name
from policylens.schema import TABLES, Field
from policylens.sources.landed import Tables


def _aggregate_per_column(
    raw: Tables,
    field_filter: Callable[[Field], object],
    build_metrics: Callable[[Field], list[Column]],
) -> DataFrame:
    """Aggregate non-deleted rows into one row of metrics per column matching `field_filter`."""
    results = {}
    for name, table in TABLES.items():
        checks = [
            struct(lit(field.name).alias("column_name"), *build_metrics(field))
            for field in table.fields
            if field_filter(field)
        ]
        if checks:
            metrics_df = live(raw[name]).agg(array(*checks).alias("checks"))
            results[name] = metrics_df.select(inline("checks"))
    return union_with_table_name(results)


def required_values(raw: Tables) -> DataFrame:
    """Count nulls in required columns. Empty strings are not violations."""

    def build_metrics(field: Field) -> list[Column]:
        return [
            count("*").alias("rows_checked"),
            count_if(col(field.name).isNull()).alias("violations"),
        ]

    return _aggregate_per_column(raw, lambda field: field.required, build_metrics)


def enum_domains(raw: Tables) -> DataFrame:
    """Count invalid enum values, ignoring nulls. Matching is case- and whitespace-sensitive."""

    def build_metrics(field: Field) -> list[Column]:
        value = col(field.name)
        invalid_value = when(~value.isin(*field.codes), value)
        return [
            count(value).alias("values_checked"),
            count(invalid_value).alias("violations"),
            count_distinct(invalid_value).alias("distinct_bad_values"),
        ]

    return _aggregate_per_column(raw, lambda field: field.codes, build_metrics)


def widths_and_ranges(raw: Tables) -> DataFrame:
    """Count strings that exceed their column's maximum length and scores that are out of range."""

    def build_metrics(field: Field) -> list[Column]:
        value = col(field.name)
        is_violation = (
            length(value) > field.width
            if field.width
            else ~value.between(*field.bounds)
        )
        return [
            lit("width" if field.width else "range").alias("rule"),
            count(value).alias("values_checked"),
            count_if(is_violation).alias("violations"),
        ]

    return _aggregate_per_column(
        raw, lambda field: field.width or field.bounds, build_metrics
    )


def shared_business_keys(raw: Tables) -> DataFrame:
    """Find duplicate business keys (policy, claim and employee numbers), ignoring case.

    A key reused after a delete is reported but not flagged as a violation.
    """
    business_keys = union_with_table_name(
        {
            name: raw[name]
            .filter(col(field.name).isNotNull())
            .select(
                ascii_upper(field.name).alias("business_key"),
                col(table.key).alias("row_key"),
                is_live().alias("is_live"),
            )
            for name, table in TABLES.items()
            for field in table.fields
            if field.unique
        }
    )
    return (
        business_keys.groupBy("table_name", "business_key")
        .agg(
            count("*").alias("row_count"),
            count_if("is_live").alias("live_rows"),
            F.min("row_key").alias("min_id"),
            F.max("row_key").alias("max_id"),
        )
        .filter(col("row_count") > 1)
        .withColumn("is_violation", col("live_rows") > 1)
    )


def check_export_primary_keys(lines: DataFrame) -> DataFrame:
    """Count missing, duplicate and conflicting primary keys per table in a CSV export.

    Only the minimum and maximum record strings for each ID are shuffled.
    """
    id_text = regexp_extract("record", r'\A("?)(-?[0-9]{1,18})\1(?:,|\z)', 2)
    id_stats = (
        data_lines(lines)
        .groupBy("table_name", id_text.try_cast("long").alias("id"))
        .agg(
            count("*").alias("lines"),
            (F.min("record") != F.max("record")).alias("differs"),
        )
    )
    is_valid = col("id").isNotNull()
    line_count = col("lines")
    return id_stats.groupBy("table_name").agg(
        F.sum(line_count).alias("data_lines"),
        zero_if_null(F.sum(when(~is_valid, line_count))).alias("invalid_ids"),
        count("id").alias("distinct_ids"),
        count_if(is_valid & (line_count > 1)).alias("repeated_ids"),
        count_if(is_valid & col("differs")).alias("conflicting_ids"),
        zero_if_null(F.sum(when(is_valid, line_count - 1))).alias("surplus_lines"),
    )
