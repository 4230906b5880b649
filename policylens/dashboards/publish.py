"""Publish the datasets for all dashboard pages using their default filters."""

from collections import ChainMap
from collections.abc import Mapping
from functools import partial

from policylens.dashboards import claims, executive, risk, underwriting
from policylens.dashboards.slicers import slicer_values
from policylens.dashboards.widgets import ALL_CLAIMS, ALL_DECISIONS
from policylens.plans.datasets import (
    Dataset,
    compute_expected_fingerprints,
    from_frames,
    from_tables,
    find_stale_datasets,
)
from policylens.plans.layers import Layer
from policylens.sources.landed import LazyTables, Tables
from policylens.sources.store import Store, Stored

# Datasets that read the raw tables or the published views.
BASE_DATASETS: Mapping[str, Dataset] = {
    "portfolio_kpis": from_tables(executive.portfolio_kpis, "policies", "claims"),
    "product_mix": from_tables(executive.product_mix, "policies"),
    "monthly_premium_vs_losses": from_tables(
        executive.monthly_premium_vs_losses, "policies", "claims"
    ),
    "loss_ratio_trend": from_frames(executive.loss_ratio_trend, "loss_ratio"),
    "product_loss_ratio": from_frames(executive.product_loss_ratio, "loss_ratio"),
    "geographic_loss_ratio": from_frames(
        executive.geographic_loss_ratio, "geographic_summary"
    ),
    "top_states_loss_ratio": from_frames(
        executive.top_states_loss_ratio, "geographic_summary"
    ),
    "kpi_underwriting_trend": from_frames(underwriting.trend, "kpi_underwriting"),
    "underwriting_page_kpis": from_frames(
        partial(underwriting.page_kpis, selections={"all": ALL_DECISIONS}),
        "kpi_underwriting",
    ),
    "decision_funnel": from_frames(underwriting.decision_funnel, "kpi_underwriting"),
    "monthly_approval_rate": from_frames(
        underwriting.monthly_approval_rate, "kpi_underwriting"
    ),
    "decision_risk_distribution": from_frames(
        underwriting.decision_risk_distribution, "underwriting_detail"
    ),
    "underwriter_leaderboard": from_frames(
        underwriting.leaderboard, "underwriter_performance"
    ),
    "kpi_claims_trend": from_frames(claims.trend, "kpi_claims"),
    "claims_page_kpis": from_frames(
        partial(claims.page_kpis, selections={"all": ALL_CLAIMS}), "kpi_claims"
    ),
    "claims_by_status": from_frames(claims.by_status, "kpi_claims"),
    "claims_by_type_product": from_frames(claims.by_type_and_product, "kpi_claims"),
    "claims_monthly_volume": from_frames(claims.monthly_volume, "kpi_claims"),
    "fraud_trend": from_frames(claims.fraud_trend, "fraud_summary"),
    "fraud_heatmap": from_frames(claims.fraud_heatmap, "fraud_summary"),
    "adjuster_leaderboard": from_frames(claims.leaderboard, "adjuster_performance"),
    "risk_factor_stats": from_tables(risk.factor_stats, "risk_factors", "policies"),
    "customer_risk": from_frames(risk.customer_risk, "customer_360"),
    "high_risk_policies": from_tables(
        risk.high_risk_policies, "policies", "customers", "underwriting_decisions"
    ),
}

# Datasets that read the materialized base datasets.
DERIVED_DATASETS: Mapping[str, Dataset] = {
    "home_page_kpis": from_frames(executive.home_page_kpis, "portfolio_kpis"),
    "premium_losses_long": from_frames(
        executive.premium_losses_long, "monthly_premium_vs_losses"
    ),
    "risk_factor_heatmap": from_frames(risk.factor_heatmap, "risk_factor_stats"),
    "top_risk_factors": from_frames(risk.top_factors, "risk_factor_stats"),
    "risk_page_kpis": from_frames(risk.page_kpis, "customer_risk"),
    "credit_band_loss_ratio": from_frames(risk.credit_band_loss_ratio, "customer_risk"),
    "age_band_risk": from_frames(risk.age_band_risk, "customer_risk"),
    "slicer_values": from_frames(
        slicer_values, "kpi_underwriting", "kpi_claims", "risk_factor_stats"
    ),
}


def publish_dashboards(analytics: Layer, store: Store) -> None:
    """Rebuild the datasets whose inputs have changed, from the analytics and upstream layers.

    The datasets are committed atomically, so no page mixes metrics from different refreshes.
    """
    expected_fingerprints = compute_expected_fingerprints(
        {**BASE_DATASETS, **DERIVED_DATASETS}, analytics.stamps
    )
    stale_names = find_stale_datasets(
        expected_fingerprints, store.state.get("stamps", {})
    )

    def stage_stale(
        datasets: Mapping[str, Dataset], inputs: Tables
    ) -> dict[str, Stored]:
        names = (name for name in stale_names if name in datasets)
        return store.stage_all(LazyTables(names, lambda name: datasets[name](inputs)))

    layers = ChainMap(analytics, analytics.inputs)
    upstream_tables = LazyTables(layers, layers.__getitem__)
    staged_base = stage_stale(BASE_DATASETS, upstream_tables)
    base_tables = LazyTables(
        BASE_DATASETS, lambda name: store.read(store.entries_after(staged_base)[name])
    )
    store.commit(
        staged_base
        | stage_stale(DERIVED_DATASETS, ChainMap(base_tables, upstream_tables)),
        stamps=expected_fingerprints,
    )
