"""Publish the curated and analytics views, so that users and dashboards can query them by name."""

import logging
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from policylens.cdc.raw_layer import RawLayer
from policylens.operators.frames import union_all
from policylens.operators.sieve import should_use_key_filter
from policylens.plans import analytics, curated
from policylens.plans.datasets import (
    Dataset,
    Fingerprints,
    compute_expected_fingerprints,
    from_frames,
    from_tables,
    find_stale_datasets,
    compute_fingerprint,
)
from policylens.plans.patching import refresh_incrementally
from policylens.plans.view_sql import RAW_SCHEMA, VIEW_SQL
from policylens.runtime import cached, run_in_parallel
from policylens.sources.landed import LazyTables, Tables
from policylens.sources.scratch import intermediate_tables
from policylens.sources.store import Store, Stored

log = logging.getLogger(__name__)

Mode = Literal["table", "view"]


@dataclass(frozen=True)
class View:
    """A dataset in a layer and the catalog schema it is published in.

    A view over raw tables can set `key` to enable incremental refresh; see `refresh_incrementally`.
    """

    schema: str
    dataset: Dataset
    key: str | None = None


@dataclass(frozen=True)
class BuildResult:
    """The result of building a single view."""

    view_name: str
    schema_name: str
    succeeded: bool
    error: str | None = None


class LayerExistsError(RuntimeError):
    """The layer is already published and the build was not forced."""


class LayerBuildError(RuntimeError):
    """One or more views failed to build and were left unchanged."""

    def __init__(self, outcomes: Sequence[BuildResult]):
        super().__init__(
            "; ".join(f"{outcome.view_name}: {outcome.error}" for outcome in outcomes)
        )
        self.outcomes = list(outcomes)


class Layer(Tables):
    """A set of views over the `raw` tables, each published as `<prefix><schema>.<name>`.

    In table mode, views are materialized under `folder` and reflect the last build or refresh.
    In view mode, the catalog stores only their definitions, over the catalog views of a `RawLayer`,
    so every session sharing the catalog sees each merge immediately. `layer[name]` works in both.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        views: Mapping[str, View],
        raw: Tables,
        as_of: date | None,
        prefix: str,
    ):
        self.spark = spark
        self.store = Store(spark, folder)
        self.views = views
        self.raw = self.inputs = raw
        self.as_of = as_of
        self.prefix = prefix

    def __getitem__(self, name: str) -> DataFrame:
        if failed := [
            outcome for outcome in self.failures if outcome.view_name == name
        ]:
            raise LayerBuildError(failed)
        return (
            self.store[name]
            if name in self.store
            else self.views[name].dataset(self.inputs)
        )

    def __contains__(self, name: object) -> bool:
        return name in self.views

    def __iter__(self) -> Iterator[str]:
        return iter(self.views)

    def __len__(self) -> int:
        return len(self.views)

    @property
    def mode(self) -> Mode | None:
        """The mode the layer was last published in, or None if it is unpublished or dropped."""
        return self.store.state.get("mode")

    @property
    def outcomes(self) -> list[BuildResult]:
        """The saved result of each view's most recent build."""
        return [
            BuildResult(**record) for record in self.store.state.get("outcomes", [])
        ]

    @property
    def failures(self) -> list[BuildResult]:
        return [outcome for outcome in self.outcomes if not outcome.succeeded]

    @property
    def stamps(self) -> Fingerprints:
        """Fingerprints of the data currently served by this layer and its upstream layers."""
        current = (
            self.store.state.get("stamps", {})
            if self.mode == "table"
            else self._due_stamps()
        )
        return {**self._input_stamps(), **current}

    def exists(self) -> bool:
        return self.mode is not None or any(
            self.spark.catalog.tableExists(self.sql_name(name)) for name in self.views
        )

    def sql_name(self, name: str) -> str:
        """Return the schema-qualified name of a published view."""
        return f"{self.prefix}{self.views[name].schema}.{name}"

    def build(self, mode: Mode = "table", force: bool = False) -> list[BuildResult]:
        """Create or replace all views. A failed view is left unchanged and doesn't block others."""
        if not force and self.exists():
            raise LayerExistsError(
                f"{self.store.folder.uri} is published; replace it by force"
            )
        return self._publish(list(self.views), mode)

    def refresh(self, initial_mode: Mode = "table") -> list[BuildResult]:
        """Rebuild the views whose inputs have changed, using the layer's current mode.

        Large views that are one merge behind are recomputed only for the affected keys.
        """
        if self.mode is None:
            return self.build(initial_mode)
        stale = find_stale_datasets(self._due_stamps(), self.stamps)
        return self._publish(stale, self.mode, list(filter(self._is_patchable, stale)))

    def require_built(self) -> None:
        if self.failures:
            raise LayerBuildError(self.failures)

    def register(self) -> None:
        """Register published views in the session catalog, pointing them at their latest data."""

        def register_view(name: str) -> None:
            if self.mode == "view":
                as_of = f"DATE '{self.as_of}'" if self.as_of else "current_date()"
                query = VIEW_SQL[name].format(prefix=self.prefix, as_of=as_of)
            else:
                query = self.store.entries[name].sql
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")

        if self.mode == "view":
            self.raw.publish(self.prefix + RAW_SCHEMA)
        names = list(self.views if self.mode == "view" else self.store)
        for schema in {self.views[name].schema for name in names}:
            self.store.create_schema(self.prefix + schema)
        run_in_parallel(self.spark, names, register_view)

    def drop(self) -> None:
        """Drop all views. Schemas are kept because they may contain other users' objects."""
        for name in self.views:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.sql_name(name)}")
        self.store.commit(dict.fromkeys(self.views), mode=None, outcomes=[], stamps={})

    def row_counts(self) -> DataFrame:
        """Return the row count of each view, queried through the catalog."""
        self.require_built()
        return union_all(
            self.spark.table(self.sql_name(name)).select(
                lit(name).alias("view_name"),
                lit(view.schema).alias("schema_name"),
                count("*").alias("row_count"),
            )
            for name, view in self.views.items()
        )

    def _input_stamps(self) -> Fingerprints:
        return self._raw_stamps(self.raw) if isinstance(self.raw, RawLayer) else {}

    def _raw_stamps(self, raw: RawLayer) -> Fingerprints:
        as_of = str(self.as_of or date.today())
        return {name: compute_fingerprint([as_of, *raw.folders(name)]) for name in raw}

    def _is_patchable(self, name: str) -> bool:
        """Return whether a view is large and reflects the raw layer before its last commit."""
        view = self.views[name]
        stored = self.store.entries.get(name)
        if not (view.key and stored and isinstance(self.raw, RawLayer)):
            return False
        if not should_use_key_filter(self.spark, stored.size):
            return False
        previous = compute_expected_fingerprints(
            {name: view.dataset}, self._raw_stamps(self.raw.before_last_commit())
        )
        return not find_stale_datasets(previous, self.stamps)

    def _due_stamps(self) -> Fingerprints:
        datasets = {name: view.dataset for name, view in self.views.items()}
        return compute_expected_fingerprints(datasets, self._input_stamps())

    def _publish(
        self, names: Sequence[str], mode: Mode, incremental_views: Sequence[str] = ()
    ) -> list[BuildResult]:
        if mode == "view" and not isinstance(self.raw, RawLayer):
            raise ValueError(
                "Views that store no rows need a written raw layer below them."
            )
        expected_fingerprints = self._due_stamps()
        with self._inputs_for_build(mode) as inputs:
            attempts = run_in_parallel(
                self.spark,
                names,
                partial(self._attempt, inputs, mode, incremental_views),
            )
        staged = {
            name: stored
            for name, (outcome, stored) in attempts.items()
            if outcome.succeeded
        }
        outcomes = {outcome.view_name: outcome for outcome in self.outcomes}
        outcomes |= {name: outcome for name, (outcome, _) in attempts.items()}
        self.store.commit(
            staged,
            mode=mode,
            outcomes=list(map(asdict, outcomes.values())),
            stamps=self.store.state.get("stamps", {})
            | {
                name: expected_fingerprints[name] if name in staged else None
                for name in names
            },
        )
        self.register()
        return self.outcomes

    @contextmanager
    def _inputs_for_build(self, mode: Mode) -> Iterator[Tables]:
        """Yield the input tables, each opened once and shared across views."""
        yield LazyTables(self.inputs, self.inputs.__getitem__)

    def _stage(self, inputs: Tables, name: str, incremental: bool) -> Stored:
        view = self.views[name]
        changes = self.raw.last_changed(view.dataset.reads) if incremental else None
        if not changes:
            return self.store.stage(name, view.dataset(inputs))
        with intermediate_tables(self.spark) as materialize:
            df = refresh_incrementally(
                self.store[name], view.dataset, view.key, self.raw, changes, materialize
            )
            return self.store.stage(name, df)

    def _attempt(
        self, inputs: Tables, mode: Mode, incremental_views: Sequence[str], name: str
    ) -> tuple[BuildResult, Stored | None]:
        view = self.views[name]
        try:
            stored = (
                self._stage(inputs, name, name in incremental_views)
                if mode == "table"
                else None
            )
        except Exception as error:
            log.exception("Could not build %s.%s", view.schema, name)
            return (
                BuildResult(
                    name, view.schema, False, f"{type(error).__name__}: {error}"
                ),
                None,
            )
        log.info("Built %s.%s", view.schema, name)
        return BuildResult(name, view.schema, True), stored


class _AnalyticsLayer(Layer):
    """A layer that caches the two large curated joins during a build if they aren't materialized."""

    def __init__(self, folder: str, views: Mapping[str, View], upstream: Layer):
        super().__init__(
            upstream.spark, folder, views, upstream.raw, upstream.as_of, upstream.prefix
        )
        self.below = upstream
        self.inputs = ChainMap(upstream, upstream.inputs)

    def register(self) -> None:
        upstream_names = map(self.below.sql_name, self.below)
        if self.mode == "view" and not all(
            map(self.spark.catalog.tableExists, upstream_names)
        ):
            self.below.register()
        super().register()

    def _input_stamps(self) -> Fingerprints:
        return self.below.stamps

    @contextmanager
    def _inputs_for_build(self, mode: Mode) -> Iterator[Tables]:
        with super()._inputs_for_build(mode) as inputs, ExitStack() as stack:
            cached_inputs = {
                name: stack.enter_context(cached(inputs[name].select(*columns)))
                for name, columns in analytics.CURATED_COLUMNS.items()
                if mode == "table" and self.below.mode != "table"
            }
            yield ChainMap(cached_inputs, inputs)


def curated_layer(
    spark: SparkSession,
    warehouse: str,
    raw: Tables,
    as_of: date | None = None,
    prefix: str = "",
) -> Layer:
    """Define the five curated views. Ages and tenures are computed at `as_of` (default: today)."""

    def make_view(
        schema: str, transform: Callable[[Tables], DataFrame], inputs: str, key: str
    ) -> View:
        return View(schema, from_tables(transform, *inputs.split()), key)

    def bind_as_of(
        transform: Callable[[Tables, date], DataFrame],
    ) -> Callable[[Tables], DataFrame]:
        return lambda tables: transform(tables, as_of or date.today())

    views = {
        "underwriting_detail": make_view(
            "underwriting",
            bind_as_of(curated.underwriting_detail),
            "policies customers underwriting_decisions underwriters",
            "policy_id",
        ),
        "risk_factor_summary": make_view(
            "underwriting", curated.risk_factor_summary, "risk_factors", "policy_id"
        ),
        "claims_detail": make_view(
            "claims",
            curated.claims_detail,
            "claims policies customers claim_payments adjusters",
            "claim_id",
        ),
        "claim_payments_summary": make_view(
            "claims",
            curated.claim_payments_summary,
            "claims claim_payments",
            "claim_id",
        ),
        "customer_360": make_view(
            "common",
            bind_as_of(curated.customer_360),
            "customers policies claims",
            "customer_id",
        ),
    }
    return Layer(spark, f"{warehouse}/curated", views, raw, as_of, prefix)


def analytics_layer(warehouse: str, upstream: Layer) -> Layer:
    """Define the seven KPI views over the `upstream` curated layer and its raw tables."""
    underwriting = "underwriting_detail"
    claims = "claims_detail"
    datasets = {
        "kpi_underwriting": from_frames(analytics.kpi_underwriting, underwriting),
        "kpi_claims": from_frames(analytics.kpi_claims, claims),
        "loss_ratio": from_tables(analytics.loss_ratio, "claims", "policies"),
        "fraud_summary": from_frames(analytics.fraud_summary, claims),
        "geographic_summary": from_frames(
            analytics.geographic_summary, underwriting, claims
        ),
        "underwriter_performance": from_frames(
            analytics.underwriter_performance, underwriting
        ),
        "adjuster_performance": from_frames(analytics.adjuster_performance, claims),
    }
    views = {name: View("dashboards", dataset) for name, dataset in datasets.items()}
    return _AnalyticsLayer(f"{warehouse}/analytics", views, upstream)


def build_layers(
    spark: SparkSession,
    warehouse: str,
    raw: Tables,
    as_of: date | None = None,
    mode: Mode = "table",
    force: bool = False,
    prefix: str = "",
) -> Layer:
    """Publish the curated and analytics layers in order, and return the analytics layer.

    Raises `LayerBuildError` if a KPI view fails. A failed curated view that no KPI view depends on
    is only logged and recorded in its layer's `failures`.
    """
    curated_views = curated_layer(spark, warehouse, raw, as_of, prefix)
    curated_views.build(mode, force)
    analytics_views = analytics_layer(warehouse, curated_views)
    analytics_views.build(mode, force)
    analytics_views.require_built()
    return analytics_views
