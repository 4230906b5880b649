from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from policylens.cdc.raw_layer import RawLayer
from policylens.functions.liveness import live
from policylens.schema import DELETED, TABLES
from policylens.sources.landed import batch_statements
from policylens.sources.store import Store
from policylens.statements import queries
from policylens.statements.batch import (
    HIGHEST_IDS,
    REFUSED_STATEMENTS,
    RenumberedBatchError,
    run_batch,
    save_highest_ids,
)
from policylens.statements.deletes import PURGED_TABLES
from tests.books import read_rows, make_statement, write_adversarial_dataset
from tests.compare import assert_same_rows, to_dicts, index_by_key
from tests.faults import stop_while_writing
from tests.one_by_one import ReferenceDatabase


def assert_matches_sequential_execution(
    spark, data_dir: str, warehouse: str
) -> ReferenceDatabase:
    expected = ReferenceDatabase(data_dir)
    assert_same_rows(
        queries.incremental_batch_apply(spark, data_dir, warehouse), expected.report()
    )
    raw = RawLayer(spark, warehouse)
    assert_same_rows(raw.store[REFUSED_STATEMENTS], expected.refused)
    for name, table in TABLES.items():
        assert_same_rows(
            live(raw[name]).select(table.columns), expected.rows[name].values()
        )
        already_deleted = (row for row in read_rows(data_dir, name) if row[DELETED])
        tombstones = [
            {column: row[column] for column in table.columns} for row in already_deleted
        ]
        tombstones += expected.deleted[name].values()
        assert_same_rows(raw[name].filter(DELETED).select(table.columns), tombstones)
    return expected


@pytest.mark.parametrize(
    "data_dir", ["medium_dir", "hostile_dir", "empty_dir"], indirect=True
)
def test_batch_matches_sequential_execution(spark, data_dir, tmp_path):
    assert_matches_sequential_execution(spark, data_dir, str(tmp_path))


@pytest.mark.parametrize("seed", [2, 3])
def test_splitting_hot_keys_preserves_batch_results(spark, tiny_blocks, tmp_path, seed):
    data_dir = write_adversarial_dataset(tmp_path, seed)
    assert_matches_sequential_execution(spark, data_dir, str(tmp_path / "warehouse"))


def test_purge_succeeds_only_between_cancellation_and_first_claim(
    spark, book, tmp_path
):
    def cancel(seq, policy_id):
        return make_statement(
            seq, "policy_status", "policies", policy_id=policy_id, status="CANCELLED"
        )

    def purge(seq, policy_id):
        return make_statement(seq, "purge_policy", "policies", policy_id=policy_id)

    def insert(seq, table_name, policy_id):
        return make_statement(seq, "insert", table_name, policy_id=policy_id)

    purge_before_cancel = [purge(10, 1), cancel(11, 1)]
    purge_after_cancel = [purge(20, 2), cancel(21, 2), purge(22, 2)]
    purge_after_cancel += [insert(23, "claims", 2), purge(24, 2)]
    purge_after_claim = [cancel(30, 3), insert(31, "claims", 3), purge(32, 3)]
    cancel_before_insert = [cancel(40, 9), insert(41, "policies", 9), purge(42, 9)]
    purge_between_inserts = [
        purge(51, 8),
        *(insert(seq, "risk_factors", 8) for seq in (50, 52)),
    ]
    purge_after_null_key_claim = [
        cancel(60, 4),
        insert(61, "claims", None),
        purge(62, 4),
    ]
    data_dir = book(
        policies=[
            {"policy_id": policy_id, "status": "ACTIVE"} for policy_id in (1, 2, 3, 4)
        ],
        batch_statements=[
            *purge_before_cancel,
            *purge_after_cancel,
            *purge_after_claim,
            *cancel_before_insert,
            *purge_between_inserts,
            *purge_after_null_key_claim,
        ],
    )
    result = assert_matches_sequential_execution(spark, data_dir, str(tmp_path))
    assert sorted(result.rows["policies"]) == [1, 3, 4, 9]
    assert list(result.rows["risk_factors"]) == [2]


def test_override_after_purge_is_noop(spark, book, tmp_path):
    def override(seq, decision_id):
        values = {"decision_id": decision_id, "decision": f"BY {seq}"}
        return make_statement(seq, "override", "underwriting_decisions", **values)

    data_dir = book(
        underwriting_decisions=[
            {"decision_id": 1, "policy_id": 7, "decision": "DECLINED"}
        ],
        batch_statements=[
            *(
                make_statement(seq, "purge_policy", "policies", policy_id=7)
                for seq in (1, 5, 7)
            ),
            make_statement(
                3, "insert", "underwriting_decisions", decision_id=2, policy_id=7
            ),
            *(override(2, 1), override(4, 2), override(6, 2)),
        ],
    )
    deleted_rows = assert_matches_sequential_execution(
        spark, data_dir, str(tmp_path)
    ).deleted
    last_decisions = [
        row["decision"] for row in deleted_rows["underwriting_decisions"].values()
    ]
    assert last_decisions == ["DECLINED", "BY 4"]


def test_rejects_approval_on_decimal_overflow(spark, book, tmp_path):
    def approve(seq, claim_id, factor):
        values = {
            "claim_id": claim_id,
            "guard_status": "OPEN",
            "approval_factor": factor,
        }
        return make_statement(
            seq, "claim_status", "claims", status="APPROVED", **values
        )

    data_dir = book(
        claims=[
            {"claim_id": i, "status": "OPEN", "estimated_amount": 9e9} for i in (1, 2)
        ],
        batch_statements=[
            approve(1, 1, "1.20"),
            *(approve(2, 2, "1.20"), approve(3, 2, "1.00"), approve(4, 2, "1.20")),
        ],
    )
    result = assert_matches_sequential_execution(spark, data_dir, str(tmp_path))
    assert [statement["stmt_no"] for statement in result.refused] == [1, 2]
    assert [row["status"] for row in result.rows["claims"].values()] == [
        "OPEN",
        "APPROVED",
    ]
    unchanged_claim = index_by_key(
        RawLayer(spark, str(tmp_path))["claims"], "claim_id"
    )[1]
    assert unchanged_claim == read_rows(data_dir, "claims")[0]


def test_raises_when_new_batch_reuses_statement_numbers(spark, book, tmp_path):
    def apply_insert(factor_id):
        statements = [make_statement(1, "insert", "risk_factors", factor_id=factor_id)]
        queries.incremental_batch_apply(
            spark, book(batch_statements=statements), str(tmp_path)
        )

    apply_insert(5)
    with pytest.raises(RenumberedBatchError, match="Statement 1 "):
        apply_insert(6)


def test_restart_applies_each_statement_exactly_once(spark, small_dir, tmp_path):
    warehouse = str(tmp_path)
    with stop_while_writing("claims"):
        queries.incremental_batch_apply(spark, small_dir, warehouse)
    assert_same_rows(
        RawLayer(spark, warehouse)["policies"], read_rows(small_dir, "policies")
    )

    assert_matches_sequential_execution(spark, small_dir, warehouse)
    version = RawLayer(spark, warehouse).store.version
    assert_matches_sequential_execution(spark, small_dir, warehouse)
    assert RawLayer(spark, warehouse).store.version == version


def test_deleted_id_is_not_reused_in_later_batches(spark, book, tmp_path):
    data_dir = book(
        risk_factors=[{"factor_id": 5}],
        batch_statements=[
            make_statement(1, "delete_factor", "risk_factors", factor_id=5),
            make_statement(2, "insert", "risk_factors", factor_id=5),
            make_statement(3, "insert", "risk_factors"),
        ],
    )
    raw = RawLayer(spark, str(tmp_path)).adopt(data_dir)
    statements_df = batch_statements(spark, data_dir)
    run_batch(raw, statements_df.filter(col("stmt_no") == 1))
    report = index_by_key(run_batch(raw, statements_df), "table_name")["risk_factors"]

    assert (report["rows_before"], report["refused"], report["deleted"]) == (0, 1, 0)
    factors = index_by_key(raw["risk_factors"], "factor_id")
    assert {factor_id: row[DELETED] for factor_id, row in factors.items()} == {
        5: True,
        6: False,
    }


def test_save_highest_ids_leaves_raw_tables_unchanged(spark, small_dir, tmp_path):
    raw = RawLayer(spark, str(tmp_path)).adopt(small_dir)
    entries_before = dict(raw.store.entries)
    save_highest_ids(raw)

    reopened = RawLayer(spark, str(tmp_path)).store
    expected = [
        {
            "table_name": name,
            "max_id": max(row[table.key] for row in read_rows(small_dir, name)),
        }
        for name, table in TABLES.items()
    ]
    assert_same_rows(reopened[HIGHEST_IDS], expected)
    assert {name: reopened.entries[name] for name in TABLES} == entries_before


def test_status_guard_reflects_earlier_statements(spark, book):
    def transition(seq, old, new, factor=None):
        values = {
            "claim_id": 1,
            "guard_status": old,
            "status": new,
            "approval_factor": factor,
        }
        return make_statement(seq, "claim_status", "claims", **values)

    data_dir = book(
        claims=[{"claim_id": 1, "status": "OPEN", "estimated_amount": "100.01"}],
        batch_statements=[
            transition(1, "UNDER_REVIEW", "APPROVED", "0.90"),
            transition(2, "OPEN", "UNDER_REVIEW"),
            transition(3, "UNDER_REVIEW", "APPROVED", "0.50"),
            transition(4, "OPEN", "DENIED"),
            transition(5, "APPROVED", "SETTLED"),
        ],
    )
    (claim,) = to_dicts(queries.claim_status_transitions(spark, data_dir))
    assert (claim["status"], claim["approved_amount"]) == ("SETTLED", Decimal("50.01"))
    assert (claim["applied"], claim["skipped"]) == (3, 2)


def test_cascade_delete_writes_tables_without_deleted_rows(spark, medium_dir, tmp_path):
    deleted_rows = to_dicts(
        queries.policy_cascade_delete(spark, medium_dir, str(tmp_path))
    )
    deleted_keys = {(row["table_name"], row["row_key"]) for row in deleted_rows}
    assert {name for name, _ in deleted_keys} == set(PURGED_TABLES)
    for name in PURGED_TABLES:
        table = TABLES[name]
        expected = [
            {column: row[column] for column in table.columns}
            for row in read_rows(medium_dir, name)
            if not row[DELETED] and (name, row[table.key]) not in deleted_keys
        ]
        assert_same_rows(Store(spark, str(tmp_path))[name], expected)
