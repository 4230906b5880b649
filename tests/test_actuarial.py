import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from policylens.actuarial import queries
from policylens.actuarial.estimates import QUANTILES
from policylens.actuarial.rating import (
    DIMENSIONS,
    ConvergenceError,
    compute_relativities,
)
from policylens.sources.landed import read_landed_tables
from tests.compare import to_dicts, run_sql

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["small_dir", "large_dir", "hostile_dir", "empty_dir"], indirect=True
)

RATED_POLICIES_SQL = """
    select
        product_type, state,
        ['LOW', 'MEDIUM', 'HIGH', 'VERY_HIGH']
            [least(greatest(floor(risk_score / 25), 0), 3)::int + 1]
            as risk_band,
        (select count(*) from claims where policy_id = p.policy_id and _cdc_deleted is not true)
            as claims
    from policies p join customers c using (customer_id)
    where p._cdc_deleted is not true and c._cdc_deleted is not true
        and product_type is not null and state is not null and risk_score is not null
"""


def assert_balanced(factors_df, data_dir: str) -> None:
    by_level = {(row["dimension"], row["level"]): row for row in to_dicts(factors_df)}
    policies = to_dicts(run_sql(data_dir, RATED_POLICIES_SQL))
    frequency = sum(policy["claims"] for policy in policies) / max(len(policies), 1)
    policy_counts = Counter()
    observed = Counter()
    expected = Counter()
    for policy in policies:
        levels = [(dimension, policy[dimension]) for dimension in DIMENSIONS]
        for level in levels:
            policy_counts[level] += 1
            observed[level] += policy["claims"]
            factor = math.prod(by_level[key]["relativity"] for key in levels)
            expected[level] += frequency * factor
    assert by_level.keys() == policy_counts.keys()
    for level, row in by_level.items():
        assert (row["policy_count"], row["claim_count"]) == (
            policy_counts[level],
            observed[level],
        )
        assert expected[level] == pytest.approx(observed[level], rel=0.001)
        assert math.isfinite(row["relativity"]) and (row["relativity"] > 0) == (
            observed[level] > 0
        )


@parametrize_datasets
def test_rating_factors_balance_on_every_level(spark, data_dir):
    assert_balanced(queries.rating_relativities(spark, data_dir), data_dir)


def make_rating_dataset(book, cells: list[tuple[str, str, int, int]]) -> str:
    """Write a dataset with one policy per (product, state, risk score, claim count) tuple."""
    claim_policy_ids = [
        i for i, (*_, claim_count) in enumerate(cells) for _ in range(claim_count)
    ]
    return book(
        customers=[
            {"customer_id": i, "state": cell[1]} for i, cell in enumerate(cells)
        ],
        policies=[
            {
                "policy_id": i,
                "customer_id": i,
                "product_type": product,
                "risk_score": score,
            }
            for i, (product, _, score, _) in enumerate(cells)
        ],
        claims=[
            {"claim_id": i, "policy_id": policy_id}
            for i, policy_id in enumerate(claim_policy_ids)
        ],
    )


def test_rating_factors_balance_when_exact_solution_is_unbounded(spark, book):
    data_dir = make_rating_dataset(
        book, [("AUTO", "NY", 10, 3), ("HOME", "NY", 10, 0), ("HOME", "TX", 10, 2)]
    )
    assert_balanced(queries.rating_relativities(spark, data_dir), data_dir)


def test_unbalanced_factors_raise_convergence_error(spark, book):
    cells = [
        (
            product,
            state,
            score,
            0 if product == "LIFE" else 1 + (len(state) + score // 60) % 3,
        )
        for product in ("AUTO", "HOME", "LIFE")
        for state in ("NY", "")
        for score in (10, 60)
    ]
    data_dir = make_rating_dataset(book, [*cells, ("AUTO", "NY", 10, 4)])
    raw = read_landed_tables(spark, data_dir)
    assert_balanced(compute_relativities(raw), data_dir)
    with pytest.raises(ConvergenceError):
        compute_relativities(raw, max_passes=1)


def test_recent_quarters_are_projected_from_historical_development(spark, book):
    months = [(2025, 4), (2025, 7), (2025, 10), (2025, 1), (2026, 2), (2026, 4)]
    incidents = {i: date(*month, 1) for i, month in enumerate(months, start=1)}
    payments = [
        (1, 2025, 5, 100),
        (1, 2025, 8, 50),
        (1, 2025, 11, 15),
        (2, 2025, 7, 100),
    ]
    payments += [
        (3, 2025, 12, 80),
        (3, 2026, 1, 12),
        (5, 2026, 3, 7),
        (5, 2026, 4, 999),
    ]
    base_claim = {"policy_id": 1, "estimated_amount": 200}
    data_dir = book(
        policies=[{"policy_id": 1, "product_type": "AUTO"}],
        claims=[
            {"claim_id": k, "incident_date": v} | base_claim
            for k, v in incidents.items()
        ],
        claim_payments=[
            {
                "payment_id": i,
                "claim_id": claim_id,
                "payment_date": date(y, m, 1),
                "amount": amount,
            }
            for i, (claim_id, y, m, amount) in enumerate(payments)
        ],
    )
    reserves_df = queries.chain_ladder_reserves(spark, data_dir).orderBy(
        "incident_quarter"
    )
    expected_loss = (165 + 110 + 110) / 3
    assert [(row.method, row.reserve) for row in reserves_df.collect()] == [
        ("expected_losses", pytest.approx(expected_loss)),
        ("chain_ladder", 0),
        ("chain_ladder", pytest.approx(10)),
        ("chain_ladder", pytest.approx(80 * 0.375 - 12)),
        ("expected_losses", pytest.approx(expected_loss - 7)),
    ]
    assert reserves_df.first().valuation_date == date(2026, 3, 27)


@parametrize_datasets
def test_approx_distinct_customers_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        select date_trunc('month', effective_date)::date as month, product_type,
            count(*) as policies, count(distinct customer_id) as customers
        from policies
        where not _cdc_deleted and customer_id is not null and product_type is not null
            and effective_date is not null
        group by cube (month, product_type)
        having count(*) > 0
        """,
    )
    actual = to_dicts(queries.approx_distinct_customers(spark, data_dir))
    by_group = {(row["month"], row["product_type"]): row for row in actual}
    assert len(actual) == len(exact)
    for group in to_dicts(exact):
        row = by_group[group["month"], group["product_type"]]
        group_keys = {"month": group["month"], "product": group["product_type"]}
        level = (
            "_".join(name for name, value in group_keys.items() if value is not None)
            or "total"
        )
        assert (row["level"], row["policy_count"]) == (level, group["policies"])
        assert row["approx_customers"] == pytest.approx(
            group["customers"], rel=0.05, abs=2
        )


@parametrize_datasets
def test_approx_claim_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        select product_type, claim_type, list(estimated_amount order by estimated_amount) as sizes
        from claims c join policies p using (policy_id)
        where c._cdc_deleted is not true and p._cdc_deleted is not true
            and estimated_amount is not null
        group by all
        """,
    )
    actual = to_dicts(queries.approx_claim_quantiles(spark, data_dir))
    by_group = {(row["product_type"], row["claim_type"]): row for row in actual}
    assert len(actual) == len(exact)
    for group in to_dicts(exact):
        row, amounts = (
            by_group[group["product_type"], group["claim_type"]],
            group["sizes"],
        )
        assert row["claim_count"] == len(amounts)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, q in QUANTILES.items():
            ranks = range(
                bisect_left(amounts, row[name]) + 1,
                bisect_right(amounts, row[name]) + 1,
            )
            assert (
                min(abs(rank - q * len(amounts)) for rank in ranks)
                <= 0.002 * len(amounts) + 1
            )
