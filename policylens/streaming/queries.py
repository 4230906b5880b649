"""Queries that run each streaming job over a data directory's change log in several micro-batches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.cdc.raw_layer import RawLayer
from policylens.runtime import generate_run_name, new_scratch_path
from policylens.sources.landed import DEFAULT_AS_OF_DATE, table_path
from policylens.sources.store import Store
from policylens.streaming import claim_states, lag
from policylens.streaming.feed import ChangeFeed

# KPI columns that `live_dashboards` returns for each dashboard page, keyed by dataset.
_HEADLINE_KPIS = {
    "underwriting_page_kpis": ["total_decisions"],
    "claims_page_kpis": ["total_claims"],
    "risk_page_kpis": ["customer_count"],
}


def _open_change_feed(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("*",)
) -> ChangeFeed:
    return ChangeFeed.of_stored_log(
        spark, table_path(data_dir, "change_log"), columns=columns
    )


def cdc_stream_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claim changes and return every changed claim's current state."""
    store = Store(spark, new_scratch_path(spark, "claim_states"))
    feed = _open_change_feed(spark, data_dir, claim_states.LOG_COLUMNS)
    claim_states.start(feed, store).awaitTermination()
    return claim_states.published(store)


def stream_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all changes and return their hourly volume and replication lag."""
    store = Store(spark, new_scratch_path(spark, "lag"))
    lag.start(
        _open_change_feed(spark, data_dir, lag.LOG_COLUMNS), store
    ).awaitTermination()
    return lag.published(store)
