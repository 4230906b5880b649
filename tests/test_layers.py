from datetime import date
from pathlib import Path

import pytest

from policylens.cdc.raw_layer import RawLayer
from policylens.plans.layers import (
    LayerBuildError,
    LayerExistsError,
    analytics_layer,
    build_layers,
    curated_layer,
)
from policylens.sources.landed import change_log, read_landed_tables
from tests.compare import assert_matches_definition, assert_same_rows
from tests.faults import failing_writes

AS_OF = date(2026, 3, 27)


@pytest.fixture
def open_layer(spark, small_dir, tmp_path, prefix):
    def open_curated_layer(data_dir=small_dir):
        raw = RawLayer(spark, str(tmp_path / Path(data_dir).name)).adopt(data_dir)
        return curated_layer(spark, str(tmp_path), raw, AS_OF, prefix)

    return open_curated_layer


@pytest.mark.parametrize("mode", ["table", "view"])
def test_all_views_are_queryable_via_sql(
    spark, hostile_dir, tmp_path, prefix, open_layer, mode
):
    raw = open_layer(hostile_dir).raw
    analytics = build_layers(spark, str(tmp_path), raw, AS_OF, mode, prefix=prefix)
    for layer in (open_layer(hostile_dir), analytics):
        assert [outcome.succeeded for outcome in layer.outcomes] == [True] * len(layer)
        for name in layer:
            assert_matches_definition(
                spark.table(layer.sql_name(name)), name, hostile_dir
            )


def test_analytics_views_read_published_curated_tables(tmp_path, open_layer):
    curated = open_layer()
    curated.build()
    files = analytics_layer(str(tmp_path), curated)["kpi_claims"].inputFiles()
    assert files and all("/curated/claims_detail/" in path for path in files)


def test_overwriting_existing_layer_requires_force(
    spark, hostile_dir, open_layer, prefix
):
    open_layer().build()
    with pytest.raises(LayerExistsError):
        open_layer(hostile_dir).build()
    open_layer(hostile_dir).build(force=True)
    customers_df = spark.table(f"{prefix}common.customer_360")
    assert_matches_definition(customers_df, "customer_360", hostile_dir)


def test_catalog_name_conflict_across_warehouses_raises(
    spark, tmp_path, open_layer, prefix
):
    layer = open_layer()
    layer.build()
    with pytest.raises(LayerExistsError):
        curated_layer(
            spark, str(tmp_path / "other"), layer.inputs, AS_OF, prefix
        ).build()


def test_failed_view_is_reported_and_keeps_previous_data(
    spark, small_dir, hostile_dir, open_layer
):
    open_layer().build()
    with failing_writes("claims_detail"):
        open_layer(hostile_dir).build(force=True)

    layer = open_layer()
    assert [failure.view_name for failure in layer.failures] == ["claims_detail"]
    with pytest.raises(LayerBuildError, match="claims_detail"):
        layer.row_counts()
    for name, data_dir in {
        "claims_detail": small_dir,
        "customer_360": hostile_dir,
    }.items():
        assert_matches_definition(spark.table(layer.sql_name(name)), name, data_dir)


def test_failed_view_blocks_only_downstream_views(spark, small_dir, tmp_path, prefix):
    def build():
        raw = read_landed_tables(spark, small_dir)
        return build_layers(spark, str(tmp_path), raw, AS_OF, force=True, prefix=prefix)

    with failing_writes("risk_factor_summary"):
        analytics = build()
    assert [failure.view_name for failure in analytics.below.failures] == [
        "risk_factor_summary"
    ]
    assert_matches_definition(analytics["kpi_claims"], "kpi_claims", small_dir)

    with failing_writes("underwriting_detail"), pytest.raises(
        LayerBuildError
    ) as exc_info:
        build()
    blocked_views = {outcome.view_name for outcome in exc_info.value.outcomes}
    assert blocked_views == {
        "kpi_underwriting",
        "geographic_summary",
        "underwriter_performance",
    }


def test_unmaterialized_views_reflect_merge_from_other_session(
    spark, small_dir, tmp_path, prefix
):
    warehouse = str(tmp_path)
    build_session = spark.newSession()
    merge_session = spark.newSession()
    raw = RawLayer(build_session, warehouse).adopt(small_dir)
    build_layers(build_session, warehouse, raw, AS_OF, "view", prefix=prefix)
    RawLayer(merge_session, warehouse).merge(change_log(merge_session, small_dir))

    curated = curated_layer(spark, warehouse, RawLayer(spark, warehouse), AS_OF, prefix)
    for layer in (curated, analytics_layer(warehouse, curated)):
        assert not layer.store and layer.store.version == 1
        for name in layer:
            assert_same_rows(spark.table(layer.sql_name(name)), layer[name])


@pytest.mark.parametrize("mode", ["table", "view"])
def test_dropped_layer_is_unregistered_and_can_be_rebuilt(spark, open_layer, mode):
    layer = open_layer()
    layer.build(mode)
    names = [layer.sql_name(name) for name in layer]
    open_layer().drop()
    assert not any(map(spark.catalog.tableExists, names))
    open_layer().build(mode)
    assert all(map(spark.catalog.tableExists, names))


def test_published_layer_can_be_registered_in_new_catalog(
    spark, small_dir, tmp_path, open_layer
):
    layer = open_layer()
    layer.build()
    new_layer = curated_layer(
        spark, str(tmp_path), layer.inputs, AS_OF, f"{layer.prefix}new_"
    )
    new_layer.register()
    assert_matches_definition(new_layer.row_counts(), "build_curated_layer", small_dir)
