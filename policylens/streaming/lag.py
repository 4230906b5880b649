"""Hourly change volume and replication lag (commit to arrival) for the CDC stream.

Each change is counted once no matter how late it is redelivered, so the job must track every
sequence number it has processed. Streaming state would grow without bound on the executors, so
these are stored in a narrow table, and each micro-batch reads only its own `seq` range from it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from policylens.functions.dates import utc_hour
from policylens.runtime import cached
from policylens.sources.store import Store, Stored
from policylens.sources.upserts import UpsertTable
from policylens.streaming.feed import ChangeFeed

TABLE = "hourly_lag"
COUNTED_POSITIONS = "counted_positions"
LOG_COLUMNS = ("seq", "table_name", "committed_at", "received_at")

LAG_TARGET_SECONDS = 60
_MICROS_PER_SECOND = 1_000_000


def _compute_lags(changes: DataFrame) -> DataFrame:
    lag_micros = unix_micros("received_at") - unix_micros("committed_at")
    return changes.select(
        "seq",
        utc_hour("committed_at").alias("hour_start"),
        "table_name",
        lag_micros.alias("lag"),
    )


def _to_partial_aggregates(lags: DataFrame) -> DataFrame:
    return lags.select(
        "hour_start",
        "table_name",
        lit(1).alias("change_count"),
        (col("lag") > LAG_TARGET_SECONDS * _MICROS_PER_SECOND)
        .cast("int")
        .alias("slow_changes"),
        col("lag").cast("decimal(38,0)").alias("summed_micros"),
        col("lag").alias("longest_micros"),
    )


def _merge_aggregates(aggregates: DataFrame) -> DataFrame:
    return aggregates.groupBy("hour_start", "table_name").agg(
        *(
            F.sum(name).alias(name)
            for name in ("change_count", "slow_changes", "summed_micros")
        ),
        F.max("longest_micros").alias("longest_micros"),
    )


def _convert_to_seconds(aggregates: DataFrame) -> DataFrame:
    mean_micros = col("summed_micros").cast("double") / col("change_count")
    return aggregates.withColumns(
        {
            "avg_lag_seconds": mean_micros / _MICROS_PER_SECOND,
            "max_lag_seconds": col("longest_micros") / _MICROS_PER_SECOND,
        }
    ).drop("summed_micros", "longest_micros")


def summarize(changes: DataFrame) -> DataFrame:
    """Compute change counts, slow change counts and lag per UTC commit hour and table for a stored log."""
    return _convert_to_seconds(
        _merge_aggregates(_to_partial_aggregates(_compute_lags(changes).distinct()))
    )


def published(store: Store) -> DataFrame:
    """Return the same metrics as `summarize`, as of the last completed micro-batch."""
    return _convert_to_seconds(store[TABLE])


def start(feed: ChangeFeed, store: Store) -> StreamingQuery:
    """Start the streaming query or resume it from its checkpoint.

    Aggregates and processed sequence numbers are committed together, so batch replays are idempotent.
    """
    lags = _compute_lags(feed.read(store.spark))
    if TABLE not in store:
        tables = {
            TABLE: _merge_aggregates(_to_partial_aggregates(lags)),
            COUNTED_POSITIONS: lags.select("seq"),
        }
        store.commit({name: Stored.empty(df.schema) for name, df in tables.items()})
    processed_seqs = UpsertTable(store, COUNTED_POSITIONS, ["seq"], lambda df: df)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            min_seq, max_seq = batch_df.agg(F.min("seq"), F.max("seq")).first()
            processed_df = processed_seqs.rows().filter(
                col("seq").between(min_seq, max_seq)
            )
            with cached(
                batch_df.dropDuplicates(["seq"]).join(processed_df, "seq", "left_anti")
            ) as new_df:
                staged_aggregates = store.stage(
                    TABLE,
                    _merge_aggregates(
                        store[TABLE].unionByName(_to_partial_aggregates(new_df))
                    ),
                )
                store.commit(
                    {
                        TABLE: staged_aggregates,
                        **processed_seqs.stage(new_df.select("seq")),
                    }
                )

    return feed.start(lags, f"{store.folder.uri}/_checkpoints/{TABLE}", process_batch)
