from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from policylens.cdc import queries
from policylens.cdc.raw_layer import RawLayer
from policylens.definitions import build_sql_definition
from policylens.runtime import session_settings
from policylens.schema import CDC_TABLES, DELETED, INSERTED_AT, UPDATED_AT
from policylens.sources.landed import change_log
from policylens.sources.store import Store
from policylens.sources.upserts import COMPACTION_RATIO_SETTING, PENDING_SUFFIX
from tests.books import START, make_change, read_rows
from tests.compare import (
    assert_all_tables_merged,
    assert_same_rows,
    to_dicts,
    index_by_key,
    run_sql,
)
from tests.faults import stop_while_writing

ALWAYS_REWRITE = {COMPACTION_RATIO_SETTING: 0}
NEVER_REWRITE = {COMPACTION_RATIO_SETTING: 1000}
SOMETIMES_REWRITE = {COMPACTION_RATIO_SETTING: "1.2"}


@pytest.mark.parametrize("settings", [ALWAYS_REWRITE, NEVER_REWRITE, SOMETIMES_REWRITE])
def test_merges_overlapping_out_of_order_batches(
    spark, hostile_dir, tmp_path, prefix, settings
):
    raw = RawLayer(spark, str(tmp_path)).adopt(hostile_dir)
    log_df = change_log(spark, hostile_dir)
    raw.publish(f"{prefix}raw")
    with session_settings(spark, settings):
        for remainders in ([3, 4], [0, 3], [1, 2, 4]):
            raw.merge(log_df.filter((col("seq") % 5).isin(remainders)))
    assert_all_tables_merged(RawLayer(spark, str(tmp_path)), hostile_dir)
    assert_all_tables_merged(
        {n: spark.table(f"{prefix}raw.{n}") for n in raw}, hostile_dir
    )


def test_merging_one_batch_does_not_rewrite_base_table(spark, small_dir, tmp_path):
    raw = RawLayer(spark, str(tmp_path)).adopt(small_dir)
    original_entry = raw.store.entries["claims"]
    raw.merge(change_log(spark, small_dir))
    assert raw.store.entries["claims"] == original_entry
    assert "claims" + PENDING_SUFFIX in raw.store


def test_late_insert_sets_inserted_at_without_restoring_deleted_row(
    spark, book, tmp_path
):
    changes = [
        make_change(1, "claims", "I", claim_id=7, status="OPEN"),
        make_change(2, "claims", "D", claim_id=7, status="DENIED"),
    ]
    data_dir = book(change_log=changes)
    raw = RawLayer(spark, str(tmp_path)).adopt(data_dir)
    for seq in (2, 1):
        raw.merge(change_log(spark, data_dir).filter(col("seq") == seq))

    (claim,) = to_dicts(raw["claims"])
    assert (claim["status"], claim[DELETED]) == ("DENIED", True)
    assert claim[INSERTED_AT] == START + timedelta(minutes=1)
    assert claim[UPDATED_AT] == START + timedelta(minutes=2)
    assert raw.log_positions == {"claims": 2}


def test_merge_is_atomic_and_idempotent(spark, small_dir, tmp_path):
    warehouse = str(tmp_path)
    with stop_while_writing("claims"):
        queries.cdc_merge_raw(spark, small_dir, warehouse)
    raw_after_failure = RawLayer(spark, warehouse)
    assert raw_after_failure.log_positions == {}
    for name in CDC_TABLES:
        assert_same_rows(raw_after_failure[name], read_rows(small_dir, name))

    first_report = index_by_key(
        queries.cdc_merge_raw(spark, small_dir, warehouse), "table_name"
    )
    second_report = index_by_key(
        queries.cdc_merge_raw(spark, small_dir, warehouse), "table_name"
    )
    raw = RawLayer(spark, warehouse)
    assert_all_tables_merged(raw, small_dir)
    assert raw.log_positions == {
        name: row["last_seq"] for name, row in first_report.items()
    }
    assert all(
        row["rows_added"] == row["rows_restored"] == 0 for row in second_report.values()
    )


def test_compacted_log_retains_latest_changes_with_all_columns(
    spark, hostile_dir, tmp_path
):
    queries.cdc_latest_changes(spark, hostile_dir, str(tmp_path))
    columns = change_log(spark, hostile_dir).columns
    expected = run_sql(hostile_dir, build_sql_definition("standing_changes")).select(
        columns
    )
    assert_same_rows(
        Store(spark, str(tmp_path))["change_log"].select(columns), expected
    )
