"""Streaming job that tracks the current state of each changed claim and publishes it per micro-batch.

No watermark is used because changes can arrive arbitrarily late. The state store holds one row
per claim and uses RocksDB on executor disk instead of the JVM heap.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from policylens.cdc.changes import DELETE, get_table_changes
from policylens.operators.frames import get_latest_per_key
from policylens.runtime import session_settings, get_numeric_setting
from policylens.schema import CLAIMS
from policylens.sources.store import Store, Stored
from policylens.sources.upserts import UpsertTable, open_versioned_table
from policylens.streaming.feed import ChangeFeed

TABLE = "claim_states"
STATE_PARTITIONS_SETTING = "spark.policylens.statePartitions"

_STATE_COLUMNS = (
    "committed_at",
    "policy_id",
    "status",
    "estimated_amount",
    "approved_amount",
    "fraud_flag",
)
LOG_COLUMNS = ("seq", "table_name", "op", "claim_id", *_STATE_COLUMNS)

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def summarize(changes: DataFrame) -> DataFrame:
    """Return the latest state of each claim by sequence number, including deleted claims."""
    states = get_table_changes(changes, CLAIMS).select(
        "claim_id",
        col("seq").alias("last_seq"),
        col("op").alias("last_op"),
        *_STATE_COLUMNS,
        (col("op") == DELETE).alias("is_deleted"),
    )
    return get_latest_per_key(states, ["claim_id"], "last_seq")


def _open_state_table(store: Store) -> UpsertTable:
    return open_versioned_table(store, TABLE, ["claim_id"], "last_seq")


def published(store: Store) -> DataFrame:
    """Return all claim states as of the last completed micro-batch."""
    return _open_state_table(store).rows()


def start(feed: ChangeFeed, store: Store) -> StreamingQuery:
    """Start the streaming query or resume it from its checkpoint.

    The number of state partitions is fixed on the first run. It defaults to one per core and can
    be overridden with `STATE_PARTITIONS_SETTING`.
    """
    spark = store.spark
    states = summarize(feed.read(spark))
    if TABLE not in store:
        store.commit({TABLE: Stored.empty(states.schema)})
    num_partitions = get_numeric_setting(
        spark, STATE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
    )
    with session_settings(
        spark, _ROCKSDB_SETTINGS | {"spark.sql.shuffle.partitions": num_partitions}
    ):
        return feed.start(
            states,
            f"{store.folder.uri}/_checkpoints/{TABLE}",
            _open_state_table(store).upsert,
        )
