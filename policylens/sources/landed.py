"""Read landed data with declared schemas, from one `<name>.parquet` file or directory per table."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policylens.schema import CHANGE_LOG_SCHEMA, LINE_SCHEMA, STATEMENT_SCHEMA, TABLES

Tables = Mapping[str, DataFrame]

# Default reporting date for queries.
DEFAULT_AS_OF_DATE = date(2026, 3, 27)


class LazyTables(Tables):
    """A mapping of tables, each loaded on first access so a job lists only the files it reads."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._opened: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        if self._opened[name] is None:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._opened

    def __iter__(self) -> Iterator[str]:
        return iter(self._opened)

    def __len__(self) -> int:
        return len(self._opened)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_landed_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the eight raw tables, including replication columns and tombstones."""
    return LazyTables(
        TABLES,
        lambda name: spark.read.schema(TABLES[name].landed_schema).parquet(
            table_path(data_dir, name)
        ),
    )


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CDC events in delivery order, including duplicate deliveries."""
    return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(
        table_path(data_dir, "change_log")
    )


def batch_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending insert, update and delete statements."""
    return spark.read.schema(STATEMENT_SCHEMA).parquet(
        table_path(data_dir, "batch_statements")
    )


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of a CSV export of all tables."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(data_dir, "load_lines"))
