"""Bulk load all eight source tables from a CSV export and reconcile the row counts."""

from collections.abc import Iterator
from functools import partial, reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from policylens.loading.records import data_lines, parse_lines
from policylens.operators.frames import union_with_table_name
from policylens.runtime import run_in_parallel
from policylens.schema import LINE_SCHEMA, TABLES, Table
from policylens.sources.csv_files import numbered_lines
from policylens.sources.landed import LazyTables, Tables
from policylens.sources.scratch import intermediate_tables
from policylens.sources.store import Store, Stored

REJECTED_LINES = "rejected_lines"
LOAD_REPORT = "load_report"

MALFORMED, ORPHANED, DUPLICATE = REASONS = ("malformed", "orphaned", "duplicate")


class RowCountError(RuntimeError):
    """Raised when the row counts of written tables don't match their input."""


def require_equal_counts(report: DataFrame, expected: str, actual: str) -> None:
    """Raise `RowCountError` if two SQL expressions differ on any row of a per-table report."""
    mismatches = report.filter(~expr(expected).eqNullSafe(expr(actual))).collect()
    if mismatches:
        raise RowCountError(f"{expected} differs from {actual}: {mismatches}")


def load_csv_folder(
    spark: SparkSession, folder: str, target: str, quoted_line_breaks: bool = False
) -> DataFrame:
    """Load a folder of CSV files into the store at `target`; see `load_lines`."""
    with numbered_lines(spark, folder, quoted_line_breaks) as lines:
        return load_lines(lines, Store(spark, target))


def load_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Overwrite the store's eight tables, parents first, and count each table's lines by outcome.

    A line is rejected as malformed if it can't be parsed, as orphaned if it references a parent row
    that was not loaded, and as a duplicate if an earlier loaded line has the same primary key.
    Rejected lines go to `rejected_lines`. Nothing is committed until the row counts reconcile.
    """
    loaded: dict[str, Stored] = {}
    rejected: list[Stored] = []
    for names in _group_tables_by_dependency():
        parents = LazyTables(loaded, lambda name: store.read(loaded[name]))
        written = run_in_parallel(
            store.spark, names, partial(_write_table, lines, parents, store)
        )
        loaded |= {name: splits["loaded"] for name, splits in written.items()}
        rejected += [splits["rejected"] for splits in written.values()]

    staged = loaded | {REJECTED_LINES: reduce(Stored.plus, rejected)}
    tables = {name: store.read(stored) for name, stored in staged.items()}
    report = store.stage(LOAD_REPORT, _build_load_report(lines, tables))
    require_equal_counts(
        store.read(report), "data_lines", " + ".join([*REASONS, "loaded"])
    )
    store.commit(staged | {LOAD_REPORT: report})
    return store[LOAD_REPORT]


def _group_tables_by_dependency() -> Iterator[tuple[str, ...]]:
    """Yield groups of table names in topological order, with parents before their children."""
    sorter = TopologicalSorter(
        {
            name: [key.parent for key in table.foreign_keys]
            for name, table in TABLES.items()
        }
    )
    sorter.prepare()
    while names := sorter.get_ready():
        yield names
        sorter.done(*names)


def _write_table(
    lines: DataFrame, parents: Tables, store: Store, name: str
) -> dict[str, Stored]:
    """Stage a table's valid rows and its rejected lines, parsing each line only once."""
    table = TABLES[name]
    split_key = when(col("reason").isNotNull(), "rejected").otherwise("loaded")
    split_columns = {
        "loaded": table.columns,
        "rejected": [*LINE_SCHEMA.names, "reason"],
    }
    with intermediate_tables(store.spark) as materialize:
        validated_df = _validate_lines(
            materialize(parse_lines(lines, table)), table, parents
        )
        return store.stage_split(name, validated_df, split_key, split_columns)


def _validate_lines(parsed_df: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Return each line's parsed values, plus the raw line and `reason` if it is rejected."""
    reason = (
        when(col("malformed"), MALFORMED)
        .when(col("is_orphan"), ORPHANED)
        .when(col("is_orphan").isNull(), DUPLICATE)
    )
    is_rejected = col("reason").isNotNull()
    return (
        parsed_df.join(
            _find_loaded_and_orphan_lines(parsed_df, table, parents), "line_id", "left"
        )
        .withColumn("reason", reason)
        .select(
            *table.columns,
            *(
                when(is_rejected, col(column)).alias(column)
                for column in LINE_SCHEMA.names
            ),
            "reason",
        )
    )


def _find_loaded_and_orphan_lines(
    parsed_df: DataFrame, table: Table, parents: Tables
) -> DataFrame:
    """Return `line_id` and `is_orphan` for all orphans and the first non-orphan per primary key.

    Only key columns are joined, and partial aggregation deduplicates keys before the shuffle.
    """
    keys_df = parsed_df.select(
        "line_id", table.key, *(key.name for key in table.foreign_keys)
    )
    is_orphan = lit(False)
    for key in table.foreign_keys:
        found_col = f"{key.name}_found"
        parent_keys = parents[key.parent].select(key.name, lit(True).alias(found_col))
        keys_df = keys_df.join(parent_keys, key.name, "left")
        is_orphan |= col(key.name).isNotNull() & col(found_col).isNull()
    dedup_key = when(is_orphan, col("line_id")).otherwise(col(table.key))
    return (
        keys_df.groupBy(dedup_key, is_orphan.alias("is_orphan"))
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id", "is_orphan")
    )


def _build_load_report(lines: DataFrame, outputs: Tables) -> DataFrame:
    """Count each table's input data lines, and the loaded rows and rejected lines in its output."""
    input_lines = data_lines(lines).filter(col("table_name").isin(*TABLES))
    tagged_lines = input_lines.select(
        "table_name", lit("data_lines").alias("reason")
    ).unionByName(outputs[REJECTED_LINES].select("table_name", "reason"))
    count_columns = ["data_lines", *REASONS]
    line_counts = tagged_lines.groupBy("table_name").agg(
        *(count_if(col("reason") == name).alias(name) for name in count_columns)
    )
    row_counts = union_with_table_name(
        {
            name: outputs[name].agg(
                count("*").alias("loaded"), F.max(table.key).alias("max_id")
            )
            for name, table in TABLES.items()
        }
    )
    return line_counts.join(row_counts, "table_name", "right").fillna(0, count_columns)
