"""Read source database tables over JDBC or from a Spark catalog schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from policylens.runtime import generate_run_name
from policylens.sources.landed import LazyTables, Tables

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


def catalog_database(spark: SparkSession, schema: str) -> Tables:
    """Return a schema's tables and views, keyed by their names in the catalog."""
    catalog_tables = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:schema)", {"schema": schema}
    ).collect()
    names = [table.tableName for table in catalog_tables if not table.isTemporary]
    return LazyTables(names, lambda name: spark.table(f"{schema}.`{name}`"))


def jdbc_database(
    spark: SparkSession, url: str, schema: str, connections: int = 8, **options: str
) -> Tables:
    """Return the tables of a schema in a JDBC database; `options` are Spark's JDBC options.

    If a table's first column is an integer, the read is range-partitioned on that column into
    `connections` parallel partitions.
    """
    catalog = generate_run_name("source")
    spark.conf.set(f"spark.sql.catalog.{catalog}", _JDBC_CATALOG)
    for option, value in {"url": url, "fetchsize": "10000", **options}.items():
        spark.conf.set(f"spark.sql.catalog.{catalog}.{option}", value)
    tables = catalog_database(spark, f"{catalog}.`{schema}`")

    def read_partitioned(name: str) -> DataFrame:
        key = tables[name].schema[0]
        if not isinstance(key.dataType, IntegralType):
            return tables[name]
        lower_bound, upper_bound = (
            tables[name].agg(F.min(key.name), F.max(key.name)).first()
        )
        if lower_bound is None:
            return tables[name]
        return spark.read.options(
            partitionColumn=key.name,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=connections,
        ).table(f"{catalog}.`{schema}`.`{name}`")

    return LazyTables(tables, read_partitioned)
