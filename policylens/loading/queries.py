"""Load and export jobs for a data directory. Output goes to `target`, or else to a scratch path."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policylens.loading.bulk_load import REJECTED_LINES, load_lines
from policylens.loading.chain import run_pipeline
from policylens.loading.export import export_csv
from policylens.loading.records import parse_lines
from policylens.runtime import generate_run_name, new_scratch_path
from policylens.schema import CLAIMS
from policylens.sources.landed import (
    DEFAULT_AS_OF_DATE,
    read_export_lines,
    read_landed_tables,
)
from policylens.sources.store import Store


def csv_parse_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of the claims files into typed rows, flagging malformed lines."""
    parsed_df = parse_lines(read_export_lines(spark, data_dir), CLAIMS)
    return parsed_df.select("line_id", "malformed", *CLAIMS.columns)


def csv_bulk_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the export's lines into the eight tables and count each table's lines by outcome."""
    store = Store(spark, target or new_scratch_path(spark, "source"))
    return load_lines(read_export_lines(spark, data_dir), store)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the export and return the rejected lines with their file, line number and reason."""
    store = Store(spark, target or new_scratch_path(spark, "source"))
    load_lines(read_export_lines(spark, data_dir), store)
    return store[REJECTED_LINES]


def csv_export_roundtrip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export all tables as CSV and read back the underwriting decisions, which contain free text."""
    store = Store(spark, target or new_scratch_path(spark, "export"))
    export_csv(read_landed_tables(spark, data_dir), store)
    return store["underwriting_decisions"]


def load_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Build a scratch warehouse from the export's lines and return its home page KPIs."""
    warehouse = new_scratch_path(spark, "warehouse")
    prefix = f"{generate_run_name('trial')}_"
    return run_pipeline(read_export_lines(spark, data_dir), warehouse, as_of, prefix)[
        "home_page_kpis"
    ]
