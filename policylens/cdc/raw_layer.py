"""The persisted raw layer of a warehouse, and the job that merges a change log into it."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by

from policylens.cdc.changes import DELETE, get_row_changes, get_table_changes
from policylens.cdc.merge import (
    FROM_LOG,
    SEQ,
    apply_updates,
    to_table_updates,
    build_current_rows_sql,
    standing_updates,
)
from policylens.functions.liveness import is_tombstone
from policylens.operators.frames import union_with_table_name
from policylens.operators.sieve import RowFilter, every_row
from policylens.runtime import run_in_parallel
from policylens.schema import CDC_TABLES, DELETED, TABLES, Table
from policylens.sources.files import Folder
from policylens.sources.landed import LazyTables, Tables, table_path
from policylens.sources.store import StagedTables, Store, Stored
from policylens.sources.upserts import PENDING_SUFFIX, UpsertTable

# Table replication states: awaiting the initial snapshot, applying the change log, or stopped.
COPYING = "copying"
REPLICATING = "replicating"
STOPPED = "stopped"


class RawLayer(Tables):
    """The raw tables under `<warehouse>/raw`, with their replication states and log positions."""

    def __init__(self, spark: SparkSession, warehouse: str, version: int | None = None):
        self.spark = spark
        self.warehouse = warehouse
        self.store = Store(spark, f"{warehouse}/raw", version)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self.states and name in self.store

    def __iter__(self) -> Iterator[str]:
        return (name for name in self.states if name in self.store)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    @property
    def states(self) -> dict[str, str]:
        return self.store.state.get("states", {})

    @property
    def log_positions(self) -> dict[str, int]:
        """The highest `seq` merged into each table. Lower values may still arrive out of order."""
        return self.store.state.get("log_positions", {})

    @property
    def snapshot_positions(self) -> dict[str, int | None]:
        """The log position covered by each table's latest snapshot, if known."""
        return self.store.state.get("snapshot_positions", {})

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories. The list changes whenever the table is modified."""
        entries = filter(
            None, map(self.store.entries.get, (name, name + PENDING_SUFFIX))
        )
        return [folder for entry in entries for folder in entry.folders]

    def read(
        self, name: str, staged: StagedTables | None = None, only: RowFilter = every_row
    ) -> DataFrame:
        """Read a table's current rows, or the rows it will have once `staged` is committed."""
        if name in CDC_TABLES:
            return (
                self._upserts(CDC_TABLES[name]).rows(staged, only).drop(SEQ, FROM_LOG)
            )
        return only(self.store[name])

    def before_last_commit(self) -> "RawLayer":
        """Return the previous version of the layer for time travel reads."""
        return RawLayer(self.spark, self.warehouse, self.store.version - 1)

    def last_changed(self, names: Iterable[str]) -> Tables | None:
        """Return the rows changed by the last commit per named table, omitting unchanged tables.

        Return None if any changed table was fully replaced or its previous files no longer exist.
        """
        previous = self.before_last_commit()
        changed = [
            name for name in names if self.folders(name) != previous.folders(name)
        ]
        for name in changed:
            retained = all(
                Folder(self.spark, folder).exists() for folder in previous.folders(name)
            )
            if name + PENDING_SUFFIX not in self.store or not retained:
                return None
        return {name: self._upserts(TABLES[name]).last_changed() for name in changed}

    def set_states(self, states: Mapping[str, str]) -> None:
        self.store.commit({}, states={**self.states, **states})

    def replace_tables(
        self, snapshots: Mapping[str, Stored], position: int | None = None
    ) -> None:
        """Replace tables with full snapshots and mark them as replicating.

        If the snapshots' log `position` is given, changes at or before it are ignored. Otherwise,
        any change takes precedence over a snapshot row.
        """
        self.store.commit(
            {**snapshots, **dict.fromkeys(name + PENDING_SUFFIX for name in snapshots)},
            states=self.states | dict.fromkeys(snapshots, REPLICATING),
            log_positions={
                n: seq for n, seq in self.log_positions.items() if n not in snapshots
            },
            snapshot_positions=self.snapshot_positions
            | dict.fromkeys(snapshots, position),
        )
        self._point_views_at_rows(snapshots)

    def publish(self, schema: str) -> None:
        """Register a catalog view for each table in `schema`, kept up to date by later commits."""
        if self.store.state.get("catalog_schema") != schema:
            self.store.commit({}, catalog_schema=schema)
        self._point_views_at_rows(self)

    def after_snapshots(self, log: DataFrame) -> DataFrame:
        """Filter out log entries already covered by the table snapshots."""
        for name, position in self.snapshot_positions.items():
            if position is not None:
                log = log.filter((col("table_name") != name) | (col("seq") > position))
        return log

    def adopt(self, data_dir: str, names: Iterable[str] = TABLES) -> "RawLayer":
        """Bootstrap tables missing from the layer using a data directory.

        Source files are read in place and never modified; merges write to the layer.
        """

        def build_entry(name: str) -> Stored:
            folder = Folder(self.spark, table_path(data_dir, name))
            return Stored(
                [folder.uri], TABLES[name].landed_schema.jsonValue(), folder.size()
            )

        if missing := [name for name in names if name not in self.states]:
            self.replace_tables({name: build_entry(name) for name in missing})
        return self

    def merge(self, log: DataFrame) -> None:
        """Merge changes into all affected replicating tables in a single commit.

        The merge is idempotent, so an interrupted job can safely be rerun.
        """
        if copying := [name for name in CDC_TABLES if self.states.get(name) == COPYING]:
            raise RuntimeError(
                f"Finish the snapshot of {', '.join(copying)} before merging."
            )
        log = self.after_snapshots(log)
        max_seqs = (
            get_row_changes(log).groupBy("table_name").agg(F.max("seq")).collect()
        )
        positions = {
            name: seq for name, seq in max_seqs if self.states.get(name) == REPLICATING
        }

        def get_latest_updates(name: str) -> DataFrame:
            return standing_updates(
                to_table_updates(log, TABLES[name]), TABLES[name].key
            )

        if positions:
            self.commit(
                self.stage_updates(LazyTables(positions, get_latest_updates)), positions
            )

    def stage_updates(self, updates: Tables) -> dict[str, Stored | None]:
        """Stage each table's updates. Expects at most one per key, in `to_table_updates` format."""

        def stage_table(name: str) -> StagedTables:
            target = self._upserts(TABLES[name])
            source = updates[name]
            return target.stage(
                apply_updates(target.rows_for(source), source, TABLES[name].key)
            )

        staged = run_in_parallel(self.spark, updates, stage_table)
        return {
            name: entry
            for entries in staged.values()
            for name, entry in entries.items()
        }

    def commit(
        self, staged: StagedTables, positions: Mapping[str, int], **state: object
    ) -> None:
        """Commit staged updates with their log positions and any job-specific `state`."""
        current = self.log_positions
        updated = {
            name: max(seq, current.get(name, seq)) for name, seq in positions.items()
        }
        self.store.commit(staged, log_positions=current | updated, **state)
        self._point_views_at_rows(positions)

    def _point_views_at_rows(self, names: Iterable[str]) -> None:
        schema = self.store.state.get("catalog_schema")
        entries = self.store.entries

        def refresh_view(name: str) -> None:
            pending = entries.get(name + PENDING_SUFFIX)
            query = build_current_rows_sql(
                TABLES[name], entries[name].sql, pending and pending.sql
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}")

        if schema:
            self.store.create_schema(schema)
            run_in_parallel(
                self.spark, (name for name in names if name in TABLES), refresh_view
            )

    def _upserts(self, table: Table) -> UpsertTable:
        deduplicate = partial(standing_updates, key=table.key)
        return UpsertTable(self.store, table.name, [table.key], deduplicate)


def merge_and_report(raw: RawLayer, log: DataFrame) -> DataFrame:
    """Merge a change log and return per-table counts of affected and resulting rows."""
    tables_before = {
        name: raw[name] for name in CDC_TABLES if raw.states.get(name) == REPLICATING
    }
    raw.merge(log)
    log = raw.after_snapshots(log)

    def compute_metrics(name: str) -> DataFrame:
        key = TABLES[name].key
        changed_keys = (
            get_table_changes(log, TABLES[name])
            .groupBy(key)
            .agg(max_by(col("op") != DELETE, "seq").alias("ends_live"))
        )
        before = (
            tables_before[name]
            .join(changed_keys, key, "left")
            .select(DELETED, "ends_live")
        )
        after = raw[name].select(DELETED, lit(True).alias("is_after"))
        is_after = col("is_after").isNotNull()
        return before.unionByName(after, allowMissingColumns=True).agg(
            count_if(~is_after).alias("rows_before"),
            (count_if(is_after) - count_if(~is_after)).alias("rows_added"),
            count("ends_live").alias("rows_changed"),
            count_if(is_tombstone() & col("ends_live")).alias("rows_restored"),
            count_if(is_tombstone() & is_after).alias("tombstones_after"),
            count_if(is_after).alias("rows_after"),
            lit(raw.log_positions.get(name)).cast("long").alias("last_seq"),
        )

    return union_with_table_name(
        {name: compute_metrics(name) for name in tables_before}
    )
