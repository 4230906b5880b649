"""Incrementally refresh a materialized view by recomputing only the keys affected by a commit."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from policylens.cdc.raw_layer import RawLayer
from policylens.operators.frames import union_all
from policylens.operators.sieve import KeySieve
from policylens.plans.datasets import Dataset
from policylens.schema import CDC_TABLES, TABLES
from policylens.sources.landed import LazyTables, Tables
from policylens.sources.scratch import MaterializeFn


def refresh_incrementally(
    existing_df: DataFrame,
    dataset: Dataset,
    key: str,
    raw: RawLayer,
    changes: Tables,
    materialize: MaterializeFn,
) -> DataFrame:
    """Compute `dataset(raw)` from the last commit's `changes` and the pre-commit `existing_df`.

    The output rows for a given `key` value must depend only on the input rows with that value,
    and on the rows of other tables that the dataset's first input references by foreign key.
    """
    affected_keys = KeySieve.of(
        union_all(_find_affected_keys(dataset, key, raw, changes))
    ).kept(materialize)

    def read_required_rows(name: str) -> DataFrame:
        if key in TABLES[name].columns:
            return raw.read(name, only=affected_keys.caught)
        if name not in CDC_TABLES:
            return raw[name]
        referenced_keys = KeySieve.of(inputs[dataset.reads[0]].select(TABLES[name].key))
        return raw.read(name, only=referenced_keys.kept(materialize).caught)

    inputs = LazyTables(dataset.reads, read_required_rows)
    return affected_keys.missed(existing_df).unionByName(dataset(inputs))


def _find_affected_keys(
    dataset: Dataset, key: str, raw: RawLayer, changes: Tables
) -> Iterator[DataFrame]:
    previous_snapshot = raw.before_last_commit()
    for name, changed_df in changes.items():
        table = TABLES[name]
        changed_ids = KeySieve.of(changed_df.select(table.key))
        if key not in table.columns:
            yield raw.read(dataset.reads[0], only=changed_ids.caught).select(key)
            continue
        yield changed_df.select(key)
        if key != table.key:
            # When a row's foreign key changes, its previous parent must be recomputed too.
            yield previous_snapshot.read(name, only=changed_ids.caught).select(key)
