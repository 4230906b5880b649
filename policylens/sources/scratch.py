"""Materialize intermediate tables that a job reads more than once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from policylens.runtime import generate_run_name, new_scratch_path, get_shared_folder
from policylens.sources.files import Folder

MaterializeFn = Callable[[DataFrame], DataFrame]


def materialize_shared_table(df: DataFrame) -> DataFrame:
    """Materialize `df` in shared storage, retaining the files for lazily evaluated results."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "table"))


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    Unlike a checkpoint, a Parquet table has size statistics and supports column pruning, so Spark
    can choose to broadcast it before shuffling the other side of a join. The tables are written
    to a temporary directory that is deleted when the `with` block exits.
    """
    shared_folder = Folder(spark, get_shared_folder(spark))
    temp_dir = shared_folder.new_subfolder("intermediate")
    try:
        yield lambda df: _write_and_reload(
            df, f"{shared_folder.uri}/{temp_dir}/{generate_run_name('table')}"
        )
    finally:
        shared_folder.remove_own(temp_dir)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
