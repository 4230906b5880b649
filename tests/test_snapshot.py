import pytest

from policylens.cdc.raw_layer import COPYING, REPLICATING, STOPPED, RawLayer
from policylens.functions.liveness import live
from policylens.loading.snapshot import take_snapshot
from policylens.runtime import generate_run_name
from policylens.schema import DELETED, INSERTED_AT, TABLES, UPDATED_AT
from policylens.sources.database import jdbc_database
from policylens.sources.landed import change_log, read_landed_tables
from tests.books import START, make_change
from tests.compare import assert_same_rows, to_dicts, index_by_key
from tests.faults import stop_while_writing

CDC_METADATA = {INSERTED_AT: START, UPDATED_AT: START, DELETED: False}


@pytest.fixture(scope="module")
def source(spark, small_dir):
    raw = read_landed_tables(spark, small_dir)
    return {
        name: live(raw[name]).select(table.columns) for name, table in TABLES.items()
    }


def test_jdbc_snapshot_preserves_rows_and_lowercases_names(spark, source, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{generate_run_name('insurer')};create=true"
    for name, df in source.items():
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, name.upper())

    database = jdbc_database(spark, url, "APP", connections=3)
    raw = RawLayer(spark, str(tmp_path))
    report = index_by_key(take_snapshot(database, raw, START), "table_name")

    assert database["POLICIES"].rdd.getNumPartitions() == 3
    assert raw.states == dict.fromkeys(TABLES, REPLICATING)
    for name, df in source.items():
        expected = [row | CDC_METADATA for row in to_dicts(df)]
        assert_same_rows(raw[name], expected)
        assert (
            report[name]["source_rows"] == report[name]["landed_rows"] == len(expected)
        )
        assert report[name]["max_id"] == max(row[TABLES[name].key] for row in expected)


def test_resumed_snapshot_copies_only_incomplete_tables(
    spark, source, small_dir, tmp_path
):
    with stop_while_writing("claims"):
        take_snapshot(source, RawLayer(spark, str(tmp_path)), START)
    raw = RawLayer(spark, str(tmp_path))
    assert raw.states["claims"] == COPYING and "claims" not in raw
    with pytest.raises(RuntimeError, match="Finish the snapshot of claims"):
        raw.merge(change_log(spark, small_dir))
    committed_entries = dict(raw.store.entries)

    report = to_dicts(take_snapshot(source, raw, START))

    assert all(row["source_rows"] == row["landed_rows"] > 0 for row in report)
    assert {
        name: raw.store.entries[name] for name in committed_entries
    } == committed_entries


def test_deselected_table_stops_replicating(spark, source, small_dir, tmp_path):
    raw = RawLayer(spark, str(tmp_path))
    take_snapshot(source, raw, START, pattern="claims|policies")
    report_df = take_snapshot(source, raw, START, pattern="POL.*")
    raw.merge(change_log(spark, small_dir))

    assert list(index_by_key(report_df, "table_name")) == ["policies"]
    assert raw.states == {"policies": REPLICATING, "claims": STOPPED}
    assert list(raw.log_positions) == ["policies"]
    assert_same_rows(
        raw["claims"], [row | CDC_METADATA for row in to_dicts(source["claims"])]
    )


def test_raises_when_pattern_matches_no_tables(spark, source, tmp_path):
    with pytest.raises(ValueError, match="No source table matches"):
        take_snapshot(source, RawLayer(spark, str(tmp_path)), START, pattern="claim")


def test_merge_skips_changes_at_or_before_snapshot_position(spark, book, tmp_path):
    def snapshot_claims(status: str, position: int) -> None:
        claims = [{"claim_id": i, "status": status} for i in (1, 2, 3)]
        df = read_landed_tables(spark, book(claims=claims))["claims"].select(
            TABLES["claims"].columns
        )
        take_snapshot(
            {"claims": df}, RawLayer(spark, str(tmp_path)), START, position=position
        )

    snapshot_claims("OPEN", 5)
    with stop_while_writing("claims"):
        snapshot_claims("SETTLED", 20)
    raw = RawLayer(spark, str(tmp_path))
    assert (raw["claims"].first().status, raw.snapshot_positions) == (
        "OPEN",
        {"claims": 5},
    )

    snapshot_claims("SETTLED", 20)
    changes = [
        make_change(10 * i, "claims", "U", claim_id=i, status="DENIED")
        for i in (1, 2, 3)
    ]
    raw = RawLayer(spark, str(tmp_path))
    raw.merge(change_log(spark, book(change_log=changes)))
    statuses = dict(raw["claims"].select("claim_id", "status").collect())
    assert statuses == {1: "SETTLED", 2: "SETTLED", 3: "DENIED"}
