"""File-based CDC stream source and streaming query runner."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from policylens.runtime import new_scratch_path
from policylens.schema import CHANGE_LOG_SCHEMA
from policylens.sources.files import Folder

# Spark ignores files more than maxFileAge (default: 7 days) older than the newest file it has seen.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class ChangeFeed:
    """An input directory of Parquet change files, with its trigger and batch size settings.

    `every` is the processing-time trigger interval, such as "30 seconds". If it is unset, the query
    processes all available files and then stops.
    """

    inbox: str
    every: str | None = None
    files_per_batch: int | None = None

    @staticmethod
    def of_stored_log(
        spark: SparkSession,
        path: str,
        batches: int = 3,
        columns: Sequence[str] = ("*",),
    ) -> "ChangeFeed":
        """Create a backfill or test feed that replays a stored log in about `batches` micro-batches.

        The log is read in place unless it has too few files. In that case, all its rows are first
        rewritten to smaller files, keeping only the `columns` that the job reads.
        """
        reader = spark.read.schema(CHANGE_LOG_SCHEMA)
        log_df = reader.parquet(path)
        if len(log_df.inputFiles()) < batches:
            path = new_scratch_path(spark, "inbox")
            rows_per_file = math.ceil(log_df.count() / batches)
            log_df.select(*columns).write.option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(path)
            log_df = reader.parquet(path)
        return ChangeFeed(
            path, files_per_batch=math.ceil(len(log_df.inputFiles()) / batches)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        Folder(spark, self.inbox).create()
        rate_limit_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        reader = spark.readStream.schema(CHANGE_LOG_SCHEMA)
        return reader.options(maxFileAge=_MAX_FILE_AGE, **rate_limit_options).parquet(
            self.inbox
        )

    def start(
        self,
        stream_df: DataFrame,
        checkpoint_path: str,
        process_batch: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Run `process_batch` on each micro-batch, resuming from `checkpoint_path` if it exists."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(lambda batch_df, _batch_id: process_batch(batch_df))
            .start()
        )
