"""Tests for non-default dashboard filters and metrics that are easy to get subtly wrong."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from policylens.dashboards import queries
from policylens.dashboards.widgets import (
    ClaimSelection,
    DecisionSelection,
    format_ranking,
)
from policylens.plans import queries as views
from policylens.schema import DELETED
from tests.books import write_dataset
from tests.compare import to_dicts, index_by_key


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_policy(policy_id, product, premium, deleted):
        attributes = {
            "product_type": product,
            "premium_amount": premium,
            "status": "ACTIVE",
        }
        return {"policy_id": policy_id, "customer_id": 1, DELETED: deleted} | attributes

    def make_claim(claim_id, policy_id, claim_type, status, amount):
        ids = {
            "claim_id": claim_id,
            "policy_id": policy_id,
            "customer_id": 1,
            "adjuster_id": 1,
        }
        attributes = {
            "claim_type": claim_type,
            "status": status,
            "approved_amount": amount,
        }
        return (
            ids
            | attributes
            | {"reported_date": date(2024, 5, claim_id), DELETED: False}
        )

    def make_decision(decision_id, policy_id, month, outcome):
        decision_date = datetime(2024, month, 1, tzinfo=UTC)
        ids = {"decision_id": decision_id, "policy_id": policy_id}
        return ids | {"decision": outcome, "decision_date": decision_date}

    return write_dataset(
        tmp_path_factory.mktemp("pages"),
        customers=[{"customer_id": 1, "date_of_birth": date(1990, 12, 31)}],
        adjusters=[
            {"adjuster_id": 1, "first_name": "Kim", "last_name": "Lee", DELETED: True}
        ],
        policies=[
            make_policy(1, "AUTO", 100, False),
            make_policy(2, "HOME", 300, None),
            make_policy(3, "LIFE", 7, True),
        ],
        claims=[
            make_claim(1, 1, "THEFT", "SETTLED", 100),
            make_claim(2, 1, "THEFT", "CLOSED", 0),
            make_claim(3, 2, "FIRE", "OPEN", None),
        ],
        claim_payments=[{"payment_id": 1, "claim_id": 1, "amount": 50}],
        underwriting_decisions=[
            make_decision(0, 1, 1, "APPROVED"),
            *(make_decision(i, 1, 1, "DECLINED") for i in range(1, 16)),
            make_decision(16, 2, 3, "REFERRED"),
        ],
        risk_factors=[
            {
                "factor_id": i,
                "policy_id": 1,
                "factor_type": "AGE",
                "factor_value": value,
            }
            | {"impact_score": score, DELETED: False}
            for i, (value, score) in enumerate(
                [("young", 10), ("young", 20), ("old", 3)]
            )
        ],
    )


def test_customer_age_is_calendar_year_difference(spark, data_dir):
    (customer,) = to_dicts(views.customer_360(spark, data_dir, as_of=date(1991, 1, 1)))
    assert customer["customer_age"] == 1


def test_loss_ratio_counts_premium_once_per_claim(spark, data_dir):
    auto = index_by_key(views.loss_ratio(spark, data_dir), "product_type")["AUTO"]
    assert (auto["earned_premium"], auto["loss_ratio_pct"]) == (200, 50)


def test_payout_and_settlement_rates_differ_between_adjuster_and_claims_kpis(
    spark, data_dir
):
    (adjuster,) = to_dicts(views.adjuster_performance(spark, data_dir))
    theft = index_by_key(views.kpi_claims(spark, data_dir), "claim_type")["THEFT"]
    kpis = index_by_key(queries.claims_page_kpis(spark, data_dir), "selection")["all"]
    assert (adjuster["avg_payout_pct"], theft["avg_payout_pct"]) == (
        Decimal("16.67"),
        50,
    )
    assert (adjuster["settlement_rate"], kpis["settlement_rate"]) == (
        Decimal("66.67"),
        100 / 3,
    )


def test_policies_and_claims_do_not_join_on_null_state(spark, data_dir):
    rows = to_dicts(views.geographic_summary(spark, data_dir))
    assert sorted((row["total_policies"], row["total_claims"]) for row in rows) == [
        (0, 3),
        (17, 0),
    ]


def test_claim_selection_filters_every_claims_page_dataset(spark, data_dir):
    fires = ClaimSelection(claim_types=["FIRE"])
    selections = {"fires": fires, "none": ClaimSelection([], [])}
    kpis_df = queries.claims_page_kpis(spark, data_dir, selections)
    assert {row.selection: row[1:] for row in kpis_df.collect()} == {
        "fires": (1, 0, 0, 0, 0),
        "none": (0, 0, 0, 0, 0),
    }
    statuses_df = queries.claims_by_status(spark, data_dir, fires).orderBy("position")
    assert [row.claim_count for row in statuses_df.collect()] == [1, 0, 0, 0, 0, 0]
    assert queries.claims_by_type_product(spark, data_dir, fires).collect() == [
        ("FIRE", "HOME", 1)
    ]
    monthly_df = queries.claims_monthly_volume(spark, data_dir, fires)
    assert monthly_df.collect() == [(date(2024, 5, 1), 1)]
    assert queries.kpi_claims_trend(spark, data_dir, fires).count() == 1


def test_month_filter_compares_first_day_of_month(spark, data_dir):
    selection = DecisionSelection(
        first_month=date(2024, 1, 2), last_month=date(2024, 3, 1)
    )
    funnel_df = queries.decision_funnel(spark, data_dir, selection).orderBy("position")
    assert [row.decision_count for row in funnel_df.collect()] == [0, 0, 1, 0]
    assert queries.kpi_underwriting_trend(spark, data_dir, selection).count() == 1
    (kpis,) = queries.underwriting_page_kpis(
        spark, data_dir, {"later": selection}
    ).collect()
    assert kpis == ("later", 1, 0, None, 0)


def test_monthly_approval_rate_rounds_half_to_even(spark, data_dir):
    (row,) = to_dicts(
        queries.monthly_approval_rate(spark, data_dir, DecisionSelection(["AUTO"]))
    )
    assert (row["approved"], row["total_decisions"]) == (1, 16)
    assert row["approval_rate"] == Decimal("6.2")


def test_factor_values_are_weighted_equally_within_selected_product(spark, data_dir):
    assert queries.risk_factor_heatmap(spark, data_dir, "AUTO").collect() == [
        ("AUTO", "AGE", 3, 9)
    ]
    assert queries.risk_factor_heatmap(spark, data_dir, "HOME").isEmpty()
    top_factors_df = queries.top_risk_factors(spark, data_dir, ["AUTO"])
    assert top_factors_df.collect() == [("AUTO", 1, "AGE", 3, 9)]


def test_high_risk_ranking_is_stable_across_limits(spark, hostile_dir):
    top_100_df, top_4_df = (
        queries.high_risk_policies(spark, hostile_dir, n) for n in (100, 4)
    )
    assert (
        to_dicts(top_4_df.orderBy("position"))
        == to_dicts(top_100_df.orderBy("position"))[:4]
    )


@pytest.mark.parametrize(
    ("name", "column", "highest_first"),
    [
        ("kpi_underwriting_trend", "month", False),
        ("kpi_claims_trend", "month", False),
        ("fraud_trend", "month", False),
        ("underwriter_table", "Decisions", True),
        ("adjuster_table", "Claims", True),
        ("high_risk_table", "Risk Score", True),
    ],
)
def test_rows_are_returned_in_display_order(
    spark, medium_dir, name, column, highest_first
):
    actual = [
        row[column] for row in getattr(queries, name)(spark, medium_dir).collect()
    ]
    expected = sorted(
        (value for value in actual if value is not None), reverse=highest_first
    )
    assert len(set(expected)) > 5 and actual[: len(expected)] == expected


def test_format_ranking_sorts_by_position(spark):
    df = spark.createDataFrame(
        [(2, "b"), (3, "c"), (1, "a")], "position int, name string"
    )
    assert [row.Name for row in format_ranking(df, {"name": "Name"}).collect()] == list(
        "abc"
    )
