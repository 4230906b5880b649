from types import SimpleNamespace

import pytest

from policylens.runtime import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    session_settings,
    get_shared_folder,
)
from policylens.sources import upserts
from policylens.sources.files import Folder
from policylens.sources.scratch import intermediate_tables
from policylens.sources.store import RETENTION_SETTING, Store
from policylens.sources.upserts import COMPACTION_RATIO_SETTING, open_versioned_table


def test_staged_rows_are_invisible_and_replaced_rows_stay_readable(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace({"ids": spark.range(3)}, step="first")
    snapshot_df = store["ids"]

    staged = store.stage("ids", snapshot_df.filter("id > 0"))
    assert Store(spark, str(tmp_path))["ids"].count() == 3
    store.commit({"ids": staged}, step="second")

    reopened = Store(spark, str(tmp_path))
    assert (reopened["ids"].count(), reopened.state) == (2, {"step": "second"})
    assert snapshot_df.count() == 3
    (superseded_folder,) = reopened.superseded_folders()
    assert spark.read.parquet(superseded_folder).count() == 3


def test_job_cleans_up_only_its_own_versions(spark, tmp_path):
    Store(spark, str(tmp_path)).replace({"ids": spark.range(1)})
    store = Store(spark, str(tmp_path))
    previous_run_folders = store.entries["ids"].folders
    with session_settings(spark, {RETENTION_SETTING: 0}):
        for row_count in (2, 3, 4):
            store.replace({"ids": spark.range(row_count)})
        store.commit({"ids": store.stage_append("ids", spark.range(1))})
    assert store.superseded_folders() == previous_run_folders
    assert store["ids"].count() == 5


def test_intermediate_tables_are_deleted_on_exit(spark):
    with intermediate_tables(spark) as materialize:
        materialized_df = materialize(spark.range(3))
        data_file = Folder(spark, materialized_df.inputFiles()[0])
        assert materialized_df.count() == 3 and data_file.exists()
    assert not data_file.exists()


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit({}, writer="first")
    with pytest.raises(FileExistsError):
        second_writer.commit({}, writer="second")
    assert Store(spark, str(tmp_path)).state == {"writer": "first"}


def test_small_upserts_keep_pending_folder_count_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "_PENDING_FOLDERS", 2)
    store = Store(spark, str(tmp_path))
    store.replace(
        {"rows": spark.createDataFrame([(1, 0), (9, 0)], "key long, version long")}
    )
    table = open_versioned_table(store, "rows", ["key"], "version")
    with session_settings(spark, {COMPACTION_RATIO_SETTING: 1000}):
        for update in [(1, 3), (2, 1), (1, 2), (2, 4), (3, 1)]:
            table.upsert(spark.createDataFrame([update], "key long, version long"))
    assert len(store.entries["rows" + upserts.PENDING_SUFFIX].folders) <= 2
    assert sorted(table.rows().collect()) == [(1, 3), (2, 4), (3, 1), (9, 0)]


def test_scratch_path_uses_configured_shared_folder(spark):
    assert new_scratch_path(spark, "job").startswith(get_shared_folder(spark) + "/job_")
    cluster_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs://shared/scratch/"}
    )
    assert get_shared_folder(cluster_session) == "hdfs://shared/scratch"


def test_cluster_session_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
