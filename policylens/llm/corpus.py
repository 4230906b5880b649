"""Helpers for reading corpus tables and materializing intermediate tables in shared storage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from policylens.runtime import session_settings
from policylens.sources.landed import table_path
from policylens.sources.scratch import (
    MaterializeFn,
    intermediate_tables,
    materialize_shared_table,
)

# Shuffle files aren't needed once a step's output is written, so let Spark clean them up eagerly.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def clean_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), clean_text().alias("text"))


def materialize(df: DataFrame) -> DataFrame:
    """Write to a new table in shared storage and read it back, so the data survives executor loss."""
    with session_settings(df.sparkSession, _STEP_SPARK_CONF):
        return materialize_shared_table(df)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function like `materialize` whose tables are deleted when the `with` block exits."""
    with session_settings(spark, _STEP_SPARK_CONF), intermediate_tables(
        spark
    ) as materialize_fn:
        yield materialize_fn


def sample_by_hash(df: DataFrame, hash_col: Column, count: int) -> DataFrame:
    """Sample the rows with the `count` lowest distinct hash values, independent of partitioning.

    Rows with equal hashes are included or excluded together, and the result stays distributed.
    """
    hashes = df.select(hash_col.alias("draw")).distinct()
    threshold = hashes.orderBy("draw").limit(count).agg(F.max("draw")).first()[0]
    return df.filter(hash_col <= lit(threshold))
