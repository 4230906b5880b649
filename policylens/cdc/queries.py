"""CDC jobs over a data directory. Output is written to `target`, or to a scratch path by default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from policylens.cdc import changes, history
from policylens.cdc.raw_layer import RawLayer, merge_and_report
from policylens.runtime import new_scratch_path
from policylens.sources.landed import change_log
from policylens.sources.store import Store


def cdc_merge_raw(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the change log into the six CDC tables and return per-table merge metrics."""
    raw = RawLayer(spark, target or new_scratch_path(spark, "warehouse"))
    return merge_and_report(raw.adopt(data_dir), change_log(spark, data_dir))


def cdc_merge_claims(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the change log into the claims table and return all of its rows."""
    raw = RawLayer(spark, target or new_scratch_path(spark, "warehouse"))
    raw.adopt(data_dir, ["claims"]).merge(change_log(spark, data_dir))
    return raw["claims"]


def cdc_latest_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the compacted change log and return a summary of the latest change per key."""
    store = Store(spark, target or new_scratch_path(spark, "compacted_log"))
    store.replace(
        {"change_log": changes.compact_change_log(change_log(spark, data_dir))}
    )
    return store["change_log"].select(
        "table_name",
        "row_key",
        "deliveries",
        "change_count",
        "first_seq",
        *(
            col(column).alias(f"last_{column}")
            for column in ("seq", "op", "committed_at")
        ),
    )


def cdc_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captured changes and replays by day, table and operation."""
    return changes.compute_daily_volume(change_log(spark, data_dir))


def claim_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each claim entered and left each status."""
    return history.build_claim_status_intervals(change_log(spark, data_dir))
