"""Merge-on-read tables that support frequent upserts without a full rewrite each time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from policylens.operators.frames import get_latest_per_key
from policylens.operators.sieve import (
    KeySieve,
    RowFilter,
    every_row,
    should_use_key_filter,
)
from policylens.runtime import get_numeric_setting
from policylens.sources.store import StagedTables, Store

# Pending rows are compacted into the base table once they reach this fraction of its size.
COMPACTION_RATIO_SETTING = "spark.policylens.foldAtShare"
DEFAULT_COMPACTION_RATIO = 0.2

# Maximum number of pending folders before they are compacted into one to keep planning fast.
_PENDING_FOLDERS = 64

PENDING_SUFFIX = "__pending"


@dataclass(frozen=True)
class UpsertTable:
    """A base table plus pending rows, which override base rows with the same key.

    Each batch of updates is resolved into full rows once and appended to the pending table. The
    base is only semi- or anti-joined against keys, so predicates are pushed down to its files. For
    large inputs, a key filter runs before the join so that only candidate matches are shuffled.

    `reduce` deduplicates pending rows across batches, keeping the latest row per key.
    """

    store: Store
    name: str
    keys: list[str]
    reduce: Callable[[DataFrame], DataFrame]

    @property
    def _pending(self) -> str:
        return self.name + PENDING_SUFFIX

    def rows(
        self, staged: StagedTables | None = None, only: RowFilter = every_row
    ) -> DataFrame:
        """Return the current rows, or the rows as they will be once `staged` is committed.

        `only` is a filter that must evaluate each row independently. It is applied before the join.
        """
        entries = self.store.entries_after(staged or {})
        base_df = only(self.store.read(entries[self.name]))
        pending = entries.get(self._pending)
        if pending is None:
            return base_df
        pending_df = self.store.read(pending)
        keys = pending_df.select(self.keys)
        if should_use_key_filter(self.store.spark, pending.size):
            key_filter = KeySieve.of(keys)
            false_positives_df = key_filter.caught(base_df).join(
                keys, self.keys, "left_anti"
            )
            unchanged_df = false_positives_df.unionByName(key_filter.missed(base_df))
        else:
            unchanged_df = base_df.join(keys, self.keys, "left_anti")
        latest_df = self.reduce(pending_df) if len(pending.folders) > 1 else pending_df
        return unchanged_df.unionByName(only(latest_df), allowMissingColumns=True)

    def rows_for(self, updates: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in `updates`."""
        keys = updates.select(self.keys)
        is_large = should_use_key_filter(
            self.store.spark, self.store.entries[self.name].size
        )
        candidates = self.rows(only=KeySieve.of(keys).caught if is_large else every_row)
        return candidates.join(keys, self.keys, "left_semi")

    def last_changed(self) -> DataFrame:
        """Return a row for each key changed by the last batch. Requires pending rows.

        These are the rows that the batch wrote. A key duplicated in the base is reported again by
        the second batch, with null values, because only then are its pending rows deduplicated.
        """
        pending = self.store.entries[self._pending]
        *prior_folders, last_folder = pending.folders
        changed_df = self.store.read(replace(pending, folders=[last_folder]))
        if len(prior_folders) != 1:
            return changed_df
        counts = (
            self.store.read(replace(pending, folders=prior_folders))
            .groupBy(self.keys)
            .count()
        )
        duplicate_keys = counts.filter("count > 1").select(self.keys)
        return changed_df.unionByName(duplicate_keys, allowMissingColumns=True)

    def stage(self, rows: DataFrame) -> StagedTables:
        """Stage new or changed rows, at most one per key, and return the entries to commit."""
        store = self.store
        pending = self.store.entries.get(self._pending)
        ratio = get_numeric_setting(
            store.spark, COMPACTION_RATIO_SETTING, DEFAULT_COMPACTION_RATIO
        )
        new_entry = store.stage(self._pending, rows.sortWithinPartitions(self.keys))
        if pending is None:
            return {self._pending: new_entry}
        if pending.size >= store.entries[self.name].size * ratio:
            compacted = store.stage(
                self.name, self.rows().sortWithinPartitions(self.keys)
            )
            return {self.name: compacted, self._pending: new_entry}
        if len(pending.folders) >= _PENDING_FOLDERS:
            pending = store.stage(self._pending, self.reduce(store[self._pending]))
        return {self._pending: pending.plus(new_entry)}

    def upsert(self, rows: DataFrame) -> None:
        self.store.commit(self.stage(rows))


def open_versioned_table(
    store: Store, name: str, keys: Sequence[str], version: str
) -> UpsertTable:
    """Open an upsert table whose rows are replaced by ones with a higher `version`."""
    return UpsertTable(
        store, name, [*keys], lambda rows: get_latest_per_key(rows, keys, version)
    )
