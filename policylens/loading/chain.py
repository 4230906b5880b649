"""End-to-end pipeline from a CSV export to the raw layer, both view layers and the dashboards."""

from datetime import date

from pyspark.sql import DataFrame

from policylens.cdc.raw_layer import RawLayer
from policylens.dashboards.publish import publish_dashboards
from policylens.functions.dates import start_of_day
from policylens.loading.bulk_load import load_lines, require_equal_counts
from policylens.loading.snapshot import take_snapshot
from policylens.plans.layers import build_layers
from policylens.schema import TABLES
from policylens.sources.store import Store


def run_pipeline(
    lines: DataFrame, warehouse: str, as_of: date, prefix: str = ""
) -> Store:
    """Rebuild a warehouse from the lines of a CSV export and return its dashboard datasets.

    The pipeline is idempotent: every step fully overwrites its output and none depends on the
    current time, so rerunning after a failure at any point produces the same outputs.
    """
    spark = lines.sparkSession
    source = Store(spark, f"{warehouse}/source")
    raw = RawLayer(spark, warehouse)
    load_report = load_lines(lines, source)
    tables = {name: source[name] for name in TABLES}
    snapshot_report = take_snapshot(tables, raw, start_of_day(as_of), again=True)
    counts = load_report.join(snapshot_report, "table_name").select(
        "table_name", "loaded", "landed_rows"
    )
    require_equal_counts(counts, "loaded", "landed_rows")

    views = build_layers(spark, warehouse, raw, as_of, force=True, prefix=prefix)
    dashboards = Store(spark, f"{warehouse}/dashboards")
    publish_dashboards(views, dashboards)
    return dashboards
