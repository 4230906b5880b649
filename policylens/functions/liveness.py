"""Soft-delete filters. The raw layer keeps deleted rows as tombstones, and the flag is nullable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from policylens.schema import DELETED


def is_tombstone() -> Column:
    return expr(f"{DELETED} IS TRUE")


def is_live() -> Column:
    return expr(f"{DELETED} IS NULL OR NOT {DELETED}")


def is_strictly_live() -> Column:
    return expr(f"{DELETED} IS FALSE")


def live(df: DataFrame) -> DataFrame:
    """Keep rows whose delete flag is false or null. Used by the curated and analytics views."""
    return df.filter(is_live())


def filter_strictly_live(df: DataFrame) -> DataFrame:
    """Keep rows whose delete flag is false. Used by dashboard metrics that read raw tables."""
    return df.filter(is_strictly_live())
