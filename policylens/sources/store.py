"""A directory of versioned tables with atomic multi-table commits.

Spark writes each new table version to its own folder, and a small JSON manifest then records the
current folders along with the job's progress. If a job stops before writing its manifest, readers
see no changes. A job can also read the version it is replacing.

Nothing is overwritten. A long-running job deletes superseded versions that it wrote itself once
the retention period has passed; `superseded_folders` lists the rest for a retention policy.
"""

import json
import threading
import time
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from policylens.runtime import run_in_parallel, get_numeric_setting
from policylens.sources.files import Folder
from policylens.sources.landed import Tables

# How long a superseded version is retained so that in-flight reads can finish.
RETENTION_SETTING = "spark.policylens.retentionHours"
DEFAULT_RETENTION_HOURS = 12.0

_MANIFESTS = "_manifests"
_SUPERSEDED = "_superseded"


@dataclass(frozen=True)
class Stored:
    """The location, schema and read options of one table version."""

    folders: list[str]
    schema: dict
    size: int
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def empty(schema: StructType) -> "Stored":
        return Stored([], schema.jsonValue(), 0)

    @property
    def sql(self) -> str:
        """A SQL query over the Parquet files, suitable for defining a catalog view."""
        return " UNION ALL ".join(
            f"SELECT * FROM parquet.`{folder}`" for folder in self.folders
        )

    def plus(self, other: "Stored") -> "Stored":
        """Combine the folders of two entries, which must have the same schema."""
        return replace(
            self, folders=self.folders + other.folders, size=self.size + other.size
        )


# Entries to commit, keyed by table name; None removes a table from the manifest.
StagedTables = Mapping[str, Stored | None]


class Store(Tables):
    """The tables in the latest manifest when the store is opened. Supports a single writer.

    An earlier `version` can be opened for reading as long as its folders are retained.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.version = 0
        self.state: dict = {}
        self.entries: dict[str, Stored] = {}
        self._lock = threading.Lock()
        self._replaced_at: dict[str, float] = {}
        manifests = [
            name for name in self.folder.names(_MANIFESTS) if name.endswith(".json")
        ]
        if version is not None:
            manifests = [name for name in manifests if name == f"{version:012d}.json"]
        if manifests:
            manifest = json.loads(
                self.folder.read_text(f"{_MANIFESTS}/{manifests[-1]}")
            )
            self.version = manifest["version"]
            self.state = manifest["state"]
            self.entries = {
                name: Stored(**entry) for name, entry in manifest["tables"].items()
            }

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(self.entries[name])

    def __contains__(self, name: object) -> bool:
        return name in self.entries

    def __iter__(self) -> Iterator[str]:
        return iter(self.entries)

    def __len__(self) -> int:
        return len(self.entries)

    def read(self, entry: Stored) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        if not entry.folders:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        return self.spark.read.load(
            entry.folders, entry.format, schema, **entry.options
        )

    def stage(
        self, name: str, rows: DataFrame, format: str = "parquet", **options: str
    ) -> Stored:
        """Write a new version of a table. Readers don't see it until it is committed."""
        version = self.folder.new_subfolder(f"{name}/version")
        path = f"{self.folder.uri}/{version}"
        defaults = {"compression": "zstd"} if format == "parquet" else {}
        rows.write.save(path, format=format, **defaults | options)
        return Stored(
            [path], rows.schema.jsonValue(), self.folder.size(version), format, options
        )

    def stage_all(self, tables: Tables) -> dict[str, Stored]:
        """Stage new versions of several tables in parallel."""
        return run_in_parallel(
            self.spark, tables, lambda name: self.stage(name, tables[name])
        )

    def stage_append(self, name: str, rows: DataFrame) -> Stored:
        """Stage an append to a table without rewriting its existing files."""
        new_entry = self.stage(name, rows)
        return self.entries[name].plus(new_entry) if name in self.entries else new_entry

    def stage_split(
        self,
        name: str,
        rows: DataFrame,
        partition_col: Column,
        columns: Mapping[str, list[str]],
    ) -> dict[str, Stored]:
        """Stage several tables in one write. `partition_col` gives each row's key in `columns`."""
        version = self.folder.new_subfolder(f"{name}/version")
        writer = rows.withColumn("part", partition_col).write.partitionBy("part")
        writer.parquet(f"{self.folder.uri}/{version}")

        def build_entry(key: str) -> Stored:
            path = f"{version}/part={key}"
            schema = StructType([rows.schema[column] for column in columns[key]])
            if not self.folder.exists(path):
                return Stored.empty(schema)
            return Stored(
                [f"{self.folder.uri}/{path}"],
                schema.jsonValue(),
                self.folder.size(path),
            )

        return {key: build_entry(key) for key in columns}

    def entries_after(self, staged: StagedTables) -> dict[str, Stored]:
        """Return the entries that the store would have if `staged` were committed."""
        return {
            name: entry for name, entry in {**self.entries, **staged}.items() if entry
        }

    def commit(self, staged: StagedTables, **state: object) -> None:
        """Atomically publish the staged tables and update `state`."""
        with self._lock:
            entries = self.entries_after(staged)
            previous_versions = self._current_versions()
            manifest = {
                "version": self.version + 1,
                "state": self.state | state,
                "tables": {name: asdict(entry) for name, entry in entries.items()},
            }
            self.folder.write_new_text(
                f"{_MANIFESTS}/{manifest['version']:012d}.json", json.dumps(manifest)
            )
            self.version, self.state, self.entries = (
                manifest["version"],
                manifest["state"],
                entries,
            )
            self._expire(previous_versions - self._current_versions())

    def replace(self, tables: Tables, **state: object) -> None:
        """Stage tables and commit them atomically."""
        self.commit(self.stage_all(tables), **state)

    def create_schema(self, schema: str) -> None:
        """Create a catalog schema for views of these tables if it doesn't exist."""
        location = f"{self.folder.uri}/_schemas/{schema}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {{at}}", at=location
        )

    def shelve_superseded(self) -> None:
        """Archive superseded versions so readers that bypass the manifest see only current data.

        They are moved intact to `_superseded`, and `superseded_folders` still lists them.
        """
        for path in self.superseded_folders():
            table, version = path.split("/")[-2:]
            if table in self:
                self.folder.move(
                    f"{table}/{version}", f"{_SUPERSEDED}/{version}_{table}"
                )

    def superseded_folders(self) -> list[str]:
        """List version folders not in the manifest: replaced, orphaned or still being written."""
        versions = {
            f"{table}/{version}"
            for table in self.folder.names()
            if table != _MANIFESTS
            for version in self.folder.names(table)
            if version.startswith("version_")
        }
        return [
            f"{self.folder.uri}/{path}"
            for path in sorted(versions - self._current_versions())
        ]

    def _current_versions(self) -> set[str]:
        return {
            path.removeprefix(f"{self.folder.uri}/").partition("/part=")[0]
            for entry in self.entries.values()
            for path in entry.folders
        }

    def _expire(self, newly_superseded: set[str]) -> None:
        now = time.monotonic()
        self._replaced_at |= dict.fromkeys(
            newly_superseded & self.folder.own_subfolders, now
        )
        hours = get_numeric_setting(
            self.spark, RETENTION_SETTING, DEFAULT_RETENTION_HOURS
        )
        for version, replaced_at in list(self._replaced_at.items()):
            if now - replaced_at >= hours * 3600:
                self.folder.remove_own(version)
                del self._replaced_at[version]
