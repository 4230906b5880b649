import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from policylens.plans.layers import analytics_layer, build_layers, curated_layer
from policylens.sources.landed import change_log
from policylens.sources.store import Store
from policylens.streaming import claim_states, lag
from policylens.streaming.feed import ChangeFeed
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
)
from tests.faults import stop_while_writing

MONITORS = {"cdc_stream_state": claim_states, "stream_replication_lag": lag}


@pytest.fixture
def feed(tmp_path):
    return ChangeFeed(str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def deliver(spark, hostile_dir, feed):
    """Provide a function that writes change log buckets (seq % 5) to the inbox and returns them.

    Buckets may arrive out of order. Each write is backdated by another 30 days to simulate a
    backfill that preserves file modification times.
    """
    seen_files, mtime = set(), time.time()

    def write_changes(*buckets: int):
        nonlocal mtime
        changes_df = change_log(spark, hostile_dir).filter(
            (col("seq") % 5).isin(*buckets)
        )
        changes_df.write.mode("append").parquet(feed.inbox)
        for path in set(Path(feed.inbox).glob("*.parquet")) - seen_files:
            os.utime(path, (mtime, mtime))
            seen_files.add(path)
        mtime -= 30 * 86_400
        return changes_df

    return write_changes


@pytest.mark.parametrize("files", [1, 6])
def test_stored_log_is_fully_replayed_in_micro_batches(
    spark, hostile_dir, tmp_path, files
):
    log_df = change_log(spark, hostile_dir)
    log_path = str(tmp_path / "log")
    batch_sizes = []
    log_df.repartition(files).write.parquet(log_path)
    feed = ChangeFeed.of_stored_log(spark, log_path, batches=3)
    query = feed.start(
        feed.read(spark),
        str(tmp_path / "checkpoint"),
        lambda df: batch_sizes.append(df.count()),
    )
    query.awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, log_df.count())
    assert (feed.inbox == log_path) == (files > 1)


@pytest.mark.parametrize("name", MONITORS)
def test_monitor_publishes_each_batch_without_double_counting(
    spark, hostile_dir, tmp_path, feed, deliver, name
):
    monitor = MONITORS[name]

    def run_monitor():
        monitor.start(feed, Store(spark, str(tmp_path / "monitor"))).awaitTermination()
        return monitor.published(Store(spark, str(tmp_path / "monitor")))

    initial_changes_df = deliver(3, 4)
    assert_same_rows(run_monitor(), monitor.summarize(initial_changes_df))

    deliver(0, 3)
    deliver(1, 2, 4)
    with stop_while_writing(monitor.TABLE, StreamingQueryException):
        run_monitor()
    assert_matches_definition(run_monitor(), name, hostile_dir)
