"""Test that large-table merges and refreshes shuffle only affected rows, with identical results."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, pmod, xxhash64

from policylens.cdc.raw_layer import RawLayer
from policylens.operators.sieve import (
    KEY_FILTER_MIN_BYTES_SETTING,
    KEY_FILTER_WORDS_SETTING,
    KeySieve,
)
from policylens.plans import curated
from policylens.plans.layers import curated_layer
from policylens.runtime import session_settings
from policylens.sources.landed import DEFAULT_AS_OF_DATE, change_log
from policylens.sources.store import RETENTION_SETTING, Store
from policylens.sources.upserts import COMPACTION_RATIO_SETTING, open_versioned_table
from tests.books import make_change
from tests.compare import assert_all_tables_merged, assert_same_rows, index_by_key


@pytest.fixture(autouse=True)
def every_table_counts_as_large(spark):
    with session_settings(spark, {KEY_FILTER_MIN_BYTES_SETTING: 0}):
        yield


def count_shuffled_rows(df) -> int:
    """Return the number of rows a query shuffles with automatic broadcast joins disabled."""

    def sum_shuffle_records(plan) -> int:
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(df.sparkSession, settings):
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def build_layer(view_name, raw, prefix, as_of=DEFAULT_AS_OF_DATE):
    layer = curated_layer(raw.spark, raw.warehouse, raw, as_of, prefix)
    layer.views = {view_name: layer.views[view_name]}
    return layer


def assert_matches_full_refresh(layer) -> None:
    layer.require_built()
    for name, view in layer.views.items():
        expected_df = view.dataset(layer.raw)
        assert layer[name].dtypes == expected_df.dtypes
        assert_same_rows(layer[name], expected_df)


@pytest.mark.parametrize(("words", "catches_others"), [(1, True), (4096, False)])
def test_key_filter_splits_all_rows_without_false_negatives(
    spark, words, catches_others
):
    df = spark.range(100).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(20).selectExpr("int(nullif(id, 0)) AS key")
    with session_settings(spark, {KEY_FILTER_WORDS_SETTING: words}):
        key_filter = KeySieve.of(keys_df)
    matched, unmatched = (
        index_by_key(fn(df), "key").keys()
        for fn in (key_filter.caught, key_filter.missed)
    )
    assert matched >= {None, *range(1, 20)} and matched ^ unmatched == {
        None,
        *range(1, 100),
    }
    assert (len(matched) > 20) == catches_others


def test_unaffected_rows_are_not_shuffled_on_merge_or_read(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace({"rows": spark.range(5000).selectExpr("id AS key", "1 AS version")})
    table = open_versioned_table(store, "rows", ["key"], "version")
    updates_df = spark.range(10).selectExpr("id * 7 AS key", "2 AS version")
    assert 0 < count_shuffled_rows(table.rows_for(updates_df)) <= 50
    table.upsert(updates_df)
    assert 0 < count_shuffled_rows(table.rows()) <= 50
    assert dict(table.rows().groupBy("version").count().collect()) == {1: 4990, 2: 10}


@pytest.mark.parametrize(("fold_share", "reduced"), [(0, set()), (1000, {2})])
def test_refresh_recomputes_only_affected_keys(
    spark, book, tmp_path, prefix, fold_share, reduced
):
    """Factor 1 has two landed rows. Without compaction, the second batch deduplicates it."""
    data_dir = book(
        risk_factors=[{"factor_id": n, "policy_id": n} for n in [*range(50), 1]],
        change_log=[
            make_change(1, "risk_factors", "U", factor_id=1, policy_id=2),
            make_change(2, "risk_factors", "U", factor_id=7, policy_id=None),
            make_change(3, "risk_factors", "D", factor_id=9, policy_id=9),
        ],
    )
    raw = RawLayer(spark, str(tmp_path))
    summary_fn = curated.risk_factor_summary
    ids_per_call = []

    def summary_spy(tables):
        ids_per_call.append(
            {row["policy_id"] for row in tables["risk_factors"].collect()}
        )
        return summary_fn(tables)

    with patch.object(curated, "risk_factor_summary", summary_spy):
        layer = build_layer("risk_factor_summary", raw.adopt(data_dir), prefix)
    layer.build()
    for seq, expected_policy_ids in {1: {2}, 2: {None, *reduced}, 3: {9}}.items():
        with session_settings(spark, {COMPACTION_RATIO_SETTING: fold_share}):
            raw.merge(change_log(spark, data_dir).filter(col("seq") == seq))
        layer.refresh()
        assert ids_per_call[-1] == expected_policy_ids
        assert_matches_full_refresh(layer)


def test_all_views_match_full_refresh_after_each_batch(
    spark, hostile_dir, tmp_path, prefix
):
    raw = RawLayer(spark, str(tmp_path)).adopt(hostile_dir)
    log_df = change_log(spark, hostile_dir)
    layer = curated_layer(spark, str(tmp_path), raw, DEFAULT_AS_OF_DATE, prefix)
    bucket = pmod(xxhash64("seq"), 12)
    with session_settings(spark, {KEY_FILTER_WORDS_SETTING: 16}):
        raw.merge(log_df.filter(bucket > 1))
        layer.build()
        for batch_id in (0, 1):
            raw.merge(log_df.filter(bucket == batch_id))
            layer.refresh()
            assert_matches_full_refresh(layer)
        assert_all_tables_merged(raw, hostile_dir)


@pytest.mark.parametrize("reason", ["two merges", "new day", "new copy", "expired"])
def test_incremental_refresh_falls_back_to_full_refresh(
    spark, book, tmp_path, prefix, reason
):
    data_dir = book(
        customers=[
            {"customer_id": n, "date_of_birth": date(1980, 1, 1)} for n in range(8)
        ],
        policies=[{"policy_id": n, "customer_id": n} for n in range(8)],
        change_log=[
            make_change(n, "policies", "U", policy_id=n, customer_id=n + 3)
            for n in (1, 2, 3)
        ],
    )
    raw = RawLayer(spark, str(tmp_path)).adopt(data_dir)
    initial_entry = raw.store.entries["policies"]

    def merge_change(seq: int) -> None:
        with session_settings(
            spark, {RETENTION_SETTING: 0, COMPACTION_RATIO_SETTING: ratio}
        ):
            raw.merge(change_log(spark, data_dir).filter(col("seq") == seq))

    ratio = 0 if reason == "expired" else 1000
    merge_change(1)
    build_layer("customer_360", raw, prefix).build()
    if reason == "new copy":
        raw.replace_tables({"policies": initial_entry})
    else:
        merge_change(2)
    if reason == "two merges":
        merge_change(3)
    as_of = date(2030, 1, 1) if reason == "new day" else DEFAULT_AS_OF_DATE
    layer = build_layer("customer_360", raw, prefix, as_of)
    layer.refresh()
    assert_matches_full_refresh(layer)
