"""Read a directory of CSV files as numbered lines for the bulk loader."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
)

from policylens.functions.measures import zero_if_null
from policylens.operators.frames import union_with_table_name
from policylens.operators.ordered import add_running_totals, collect_ordered
from policylens.schema import LINE_SCHEMA, TABLES
from policylens.sources.scratch import MaterializeFn, intermediate_tables
from policylens.sources.store import Store

# Each record is assembled in a single task. Longer records are assumed to have an unmatched quote.
MOST_RECORD_LINES = 1_000_000


def find_csv_paths(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Return each table's CSV paths: `<table>.csv`, `<table>/`, or the paths listed by an export.

    Names are case-insensitive, and files may be compressed, e.g. `<table>.csv.gz`.
    """
    store = Store(spark, folder)
    dir_entries = store.folder.names()

    def find_table_paths(table: str) -> list[str]:
        matches_table = re.compile(
            rf"{table}(\.csv(\.(gz|bz2|zst))?)?", re.IGNORECASE
        ).fullmatch
        return [
            f"{store.folder.uri}/{entry}"
            for entry in filter(matches_table, dir_entries)
        ]

    paths = {
        n: store.entries[n].folders if n in store else find_table_paths(n)
        for n in TABLES
    }
    missing_tables = [name for name, table_paths in paths.items() if not table_paths]
    if missing_tables:
        raise FileNotFoundError(
            f"{folder} has no CSV files for {', '.join(missing_tables)}"
        )
    return paths


@contextmanager
def numbered_lines(
    spark: SparkSession, folder: str, quoted_line_breaks: bool = False
) -> Iterator[DataFrame]:
    """Yield the lines of all tables' CSV files with a per-file `line_no` and a global `line_id`.

    Each line is one record unless `quoted_line_breaks` is set. Enable it only for trusted files,
    since an unmatched quote can merge subsequent lines into one record. A table with no lines
    raises an error; a header-only file represents an empty table.
    """
    paths = find_csv_paths(spark, folder)
    with intermediate_tables(spark) as materialize:
        lines = _read_numbered_lines(spark, paths, materialize)
        yield (
            materialize(_join_quoted_lines(lines, materialize))
            if quoted_line_breaks
            else lines
        )


def _read_numbered_lines(
    spark: SparkSession, paths: dict[str, list[str]], keep: MaterializeFn
) -> DataFrame:
    """Number each line by its position in its file split plus the line count of preceding splits.

    This sorts only one row per split. The lines are materialized first because rereading the
    files could produce different splits.
    """
    split_keys = ["file_name", "split_start"]
    lines_by_table = {
        name: spark.read.text(
            table_paths, lineSep="\n", recursiveFileLookup=True
        ).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line"),
        )
        for name, table_paths in paths.items()
    }
    indexed_lines = keep(
        union_with_table_name(lines_by_table).withColumn(
            "place", monotonically_increasing_id()
        )
    )

    preceding_window = Window.orderBy(*split_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_offsets = keep(
        indexed_lines.groupBy("table_name", *split_keys)
        .agg(F.min("place").alias("first_place"), count("*").alias("lines"))
        .withColumns(
            {
                "lines_before": zero_if_null(F.sum("lines").over(preceding_window)),
                "before_in_file": zero_if_null(
                    F.sum("lines").over(preceding_window.partitionBy("file_name"))
                ),
            }
        )
    )
    loaded_tables = {
        row.table_name
        for row in split_offsets.select("table_name").distinct().collect()
    }
    if missing_tables := [name for name in paths if name not in loaded_tables]:
        raise FileNotFoundError(
            f"There is no readable line for {', '.join(missing_tables)}"
        )
    position_in_split = col("place") - col("first_place") + 1
    return (
        indexed_lines.join(split_offsets.drop("table_name"), split_keys)
        .withColumn("line_id", col("lines_before") + position_in_split)
        .withColumn("line_no", (col("before_in_file") + position_in_split).cast("int"))
        .select(LINE_SCHEMA.names)
    )


def _join_quoted_lines(lines: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Reassemble multiline records, which start and end on lines with an odd number of quotes."""
    has_odd_quotes = regexp_count("line", lit('"')) % 2 == 1
    boundary_lines = lines.filter(has_odd_quotes).select("file_name", "line_id")
    record_spans = keep(
        add_running_totals(boundary_lines, "file_name", ["line_id"], {"turn": lit(1)})
        .groupBy("file_name", ceil(col("turn") / 2).alias("pair"))
        .agg(F.min("line_id").alias("record"), F.max("line_id").alias("last_line"))
    )
    if oversized_record := record_spans.filter(
        col("last_line") - col("record") >= MOST_RECORD_LINES
    ).first():
        raise ValueError(f"A quoted text does not end in {oversized_record.file_name}")
    record_line_ids = record_spans.select(
        "record", explode(sequence("record", "last_line")).alias("line_id")
    )
    multiline_records = (
        lines.join(record_line_ids, "line_id")
        .groupBy("table_name", "file_name", col("record").alias("line_id"))
        .agg(
            F.min("line_no").alias("line_no"),
            concat_ws("\n", collect_ordered("line", ["line_no"])).alias("line"),
        )
    )
    return lines.join(record_line_ids, "line_id", "left_anti").unionByName(
        multiline_records
    )
