"""Datasets with declared dependencies, so that a refresh can detect which are stale.

A fingerprint is a short string that changes whenever a table's data may have changed. A dataset's
fingerprint is derived from those of its inputs. If unknown (None), the dataset is always stale.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame

from policylens.sources.landed import LazyTables, Tables

Fingerprints = Mapping[str, str | None]


@dataclass(frozen=True)
class Dataset:
    reads: tuple[str, ...]
    define: Callable[[Tables], DataFrame]

    def __call__(self, tables: Tables) -> DataFrame:
        """Build the DataFrame, exposing only the declared inputs to prevent hidden dependencies."""
        return self.define(LazyTables(self.reads, tables.__getitem__))


def from_tables(transform: Callable[[Tables], DataFrame], *input_names: str) -> Dataset:
    """Create a dataset whose transform takes a mapping of input names to DataFrames."""
    return Dataset(input_names, transform)


def from_frames(transform: Callable[..., DataFrame], *input_names: str) -> Dataset:
    """Create a dataset whose transform takes its input DataFrames as positional arguments."""
    return Dataset(input_names, lambda tables: transform(*tables.values()))


def compute_fingerprint(parts: Iterable[str | None]) -> str | None:
    parts = list(parts)
    return None if None in parts else sha256("\n".join(parts).encode()).hexdigest()[:32]


def compute_expected_fingerprints(
    datasets: Mapping[str, Dataset], inputs: Fingerprints
) -> dict[str, str | None]:
    """Return the fingerprint each dataset would have if built now.

    Datasets must be in dependency order: each may read the inputs and any earlier dataset.
    """
    fingerprints = dict(inputs)
    for name, dataset in datasets.items():
        fingerprints[name] = compute_fingerprint(map(fingerprints.get, dataset.reads))
    return {name: fingerprints[name] for name in datasets}


def find_stale_datasets(expected: Fingerprints, published: Fingerprints) -> list[str]:
    return [
        name
        for name, fingerprint in expected.items()
        if fingerprint is None or fingerprint != published.get(name)
    ]
