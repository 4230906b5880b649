"""Test data quality audits and replica reconciliation against hand-computed results."""

from datetime import UTC, date, datetime

from policylens.quality import queries
from policylens.quality.replica import FINDINGS, compare_with_source
from policylens.schema import CLAIMS, DELETED
from policylens.sources.landed import read_landed_tables
from policylens.sources.store import Store

AS_OF = date(2026, 3, 27)
EARLIER = date(2026, 3, 26)
LATER = date(2026, 3, 28)


def test_each_policy_rule_flags_only_its_own_violation(spark, book):
    valid = {
        "premium_amount": 1,
        "deductible": 5,
        "coverage_amount": 5,
        "status": "ACTIVE",
    }
    valid |= {"effective_date": date(2025, 1, 1), "expiration_date": AS_OF}
    cases = {
        "no_premium": {"premium_amount": 0},
        "deductible_above_coverage": {"deductible": "5.01"},
        "ends_before_start": {"effective_date": AS_OF},
        "active_after_expiry": {"expiration_date": EARLIER},
        "expired_early": {"status": "EXPIRED", "expiration_date": LATER},
        "active_though_declined": {"underwriting_status": "DECLINED"},
        "status_differs_from_decision": {"underwriting_status": "PENDING"},
    }
    variants = [*cases.values(), {}, {"premium_amount": 0, DELETED: True}]
    decisions = [(5, "DECLINED", 2025), (5, "APPROVED", 2024), (6, "APPROVED", 2025)]
    decisions += [(7, "COUNTER_OFFER", 2025), (7, "DECLINED", 2024)]
    data_dir = book(
        policies=[
            {"policy_id": i} | valid | overrides for i, overrides in enumerate(variants)
        ],
        underwriting_decisions=[
            {"decision_id": i, "policy_id": policy_id, "decision": decision}
            | {"decision_date": datetime(year, 1, 1, tzinfo=UTC)}
            for i, (policy_id, decision, year) in enumerate(decisions)
        ],
    )
    result_df = queries.policy_rule_audit(spark, data_dir).select("policy_id", "rule")
    assert sorted(result_df.collect()) == list(enumerate(cases))


def test_payment_audit_allows_refund_on_open_claim(spark, book):
    payments = [
        (1, AS_OF, 10),
        (2, AS_OF, 10),
        (2, AS_OF, -10),
        (1, EARLIER, 10),
        (9, EARLIER, 10),
    ]
    data_dir = book(
        claims=[
            {"claim_id": claim_id, "status": status, "reported_date": AS_OF}
            for claim_id, status in {1: "APPROVED", 2: "OPEN"}.items()
        ],
        claim_payments=[
            {
                "payment_id": i,
                "claim_id": claim_id,
                "payment_date": payment_date,
                "amount": amount,
            }
            for i, (claim_id, payment_date, amount) in enumerate(payments)
        ],
    )
    result_df = queries.payment_rule_audit(spark, data_dir).select("payment_id", "rule")
    assert sorted(result_df.collect()) == [
        (1, "claim_not_approved"),
        (3, "paid_before_report"),
    ]


def test_duplicate_payments_match_exactly_and_exclude_deletes_and_refunds(spark, book):
    base = {"claim_id": 1, "payment_date": AS_OF, "amount": 40, "payee_name": "Garage"}
    diffs = [
        {"claim_id": 2},
        {"payment_date": LATER},
        {"amount": 41},
        {"payee_name": "garage"},
    ]
    variants = [{}, {}, {}, {DELETED: True}, *diffs, {"amount": -5}, {"amount": -5}]
    payments = [
        {"payment_id": i} | base | overrides for i, overrides in enumerate(variants)
    ]
    duplicates = queries.duplicate_payments(
        spark, book(claim_payments=payments)
    ).collect()
    assert duplicates == [(1, AS_OF, 40, "Garage", 3, 0, 2, 80)]


def test_reconciles_replica_against_source_with_uppercase_names(spark, book, tmp_path):
    def make_tables(rows: dict[int, dict]):
        return read_landed_tables(
            spark, book(claims=[{"claim_id": k} | v for k, v in rows.items()])
        )

    source_df = make_tables(
        {1: {}, 2: {"status": "OPEN", "description": ""}, 3: {}, 4: {}}
    )["claims"]
    replica = make_tables(
        {1: {}, 2: {"status": "open"}, 3: {DELETED: True}, 5: {}, 6: {DELETED: True}}
    )
    uppercase_df = source_df.select(CLAIMS.columns).toDF(
        *map(str.upper, CLAIMS.columns)
    )
    store = Store(spark, str(tmp_path))

    report_df = compare_with_source({"CLAIMS": uppercase_df}, replica, store)

    assert report_df.collect() == [("claims", 4, 3, 2, 1, 1)]
    assert sorted(store[FINDINGS].drop("table_name").collect()) == [
        (2, "different", "description,status"),
        (3, "missing", None),
        (4, "missing", None),
        (5, "surplus", None),
    ]
