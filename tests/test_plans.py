"""Test the physical plan properties that queries need in order to scale to large tables."""

import re

import pytest

from policylens.catalog import discover_queries
from policylens.cdc.raw_layer import RawLayer
from policylens.runtime import session_settings
from policylens.sources.landed import change_log

QUERIES = discover_queries()

# Packages whose queries return a lazy plan over the inputs, not a table materialized by a job.
PLANNED_PACKAGES = ("plans", "dashboards", "quality", "actuarial")
JOBS = ("build_curated_layer", "build_analytics_layer", "lasting_views")
PLANNED_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in PLANNED_PACKAGES and name not in JOBS
]


@pytest.fixture
def plan_of(spark, small_dir):
    """Return a function that gets a query's physical plan with automatic broadcasts disabled."""

    def get_plan(name: str) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
        with session_settings(spark, settings):
            return (
                QUERIES[name](spark, small_dir)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    return get_plan


def get_scanned_columns(plan: str) -> dict[str, set[str]]:
    scans = re.findall(r"/(\w+)\.parquet\].*ReadSchema: struct<(.*)>", plan)
    return {table: set(re.findall(r"(\w+):", columns)) for table, columns in scans}


@pytest.mark.parametrize("name", PLANNED_QUERY_NAMES)
def test_plan_has_no_cartesian_joins_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    assert "BroadcastExchange" not in plan or name.startswith("high_risk")


def test_dashboard_prunes_columns_and_pushes_down_filters_through_nested_views(plan_of):
    plan = plan_of("fraud_heatmap")
    assert "EqualTo(fraud_flag,1)" in plan
    assert get_scanned_columns(plan) == {
        "claims": {
            "policy_id",
            "customer_id",
            "reported_date",
            "claim_type",
            "fraud_flag",
        }
        | {"_cdc_deleted"},
        "policies": {"policy_id", "product_type", "_cdc_deleted"},
        "customers": {"customer_id", "_cdc_deleted"},
    }


@pytest.mark.parametrize(
    ("name", "joins"), [("kpi_underwriting", 2), ("underwriter_table", 3)]
)
def test_underwriting_queries_skip_joins_for_policies_without_decisions(
    plan_of, name, joins
):
    assert plan_of(name).count("SortMergeJoin") == joins


def test_customer_360_shuffles_each_input_once(plan_of):
    plan = plan_of("customer_360")
    assert (
        plan.count("Exchange hashpartitioning(customer_id")
        == plan.count("Exchange")
        == 3
    )


def test_merged_table_read_pushes_down_filters_without_shuffle(
    spark, small_dir, tmp_path
):
    raw = RawLayer(spark, str(tmp_path)).adopt(small_dir, ["claims"])
    raw.merge(change_log(spark, small_dir))
    plan = (
        raw["claims"]
        .filter("claim_id = 5")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange hashpartitioning" not in plan and "LeftAnti" in plan
    assert plan.count("EqualTo(claim_id,5)") == plan.count("FileScan")


def test_orphan_check_merges_each_table_once(plan_of):
    plan = plan_of("orphans_after_changes")
    assert plan.count("FullOuter") == plan.count("/change_log.parquet") == 3


def test_geographic_summary_scans_decisions_once(plan_of):
    assert plan_of("geographic_summary").count("/underwriting_decisions.parquet") == 1
