from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from policylens.definitions import build_sql_definition
from policylens.loading import bulk_load, queries
from policylens.loading.bulk_load import (
    LOAD_REPORT,
    REASONS,
    REJECTED_LINES,
    RowCountError,
    load_csv_folder,
    require_equal_counts,
)
from policylens.runtime import session_settings
from policylens.schema import CLAIMS, DELETED, TABLES
from policylens.sources import csv_files
from policylens.sources.csv_files import numbered_lines
from policylens.sources.store import Store
from tests import one_by_one
from tests.books import read_rows
from tests.compare import assert_same_rows, to_dicts, index_by_key
from tests.faults import stop_while_writing

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium_dir", "hostile_dir", "empty_dir"], indirect=True
)


def write_files(folder: Path, lines: list[dict]) -> str:
    for line in sorted(lines, key=lambda line: line["line_id"]):
        path = folder / line["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("ab") as file:
            file.write(line["line"].encode() + b"\n")
    return str(folder)


@parametrize_datasets
def test_claim_lines_are_parsed_or_flagged_as_malformed(spark, data_dir):
    expected = []
    for line in read_rows(data_dir, "load_lines"):
        if line["table_name"] == "claims" and line["line_no"] != 1:
            row = one_by_one.parse_line(line["line"], CLAIMS)
            metadata = {"line_id": line["line_id"], "malformed": row is None}
            expected.append(metadata | (row or dict.fromkeys(CLAIMS.columns)))
    assert_same_rows(queries.csv_parse_claims(spark, data_dir), expected)


def test_long_quoted_field_is_not_truncated(spark, book):
    text = 'a "b", ' * 100_000
    quoted = '"' + text.replace('"', '""') + '"'
    line = ",".join(["7", *["\\N"] * 6, quoted, *["\\N"] * 8])
    lines = [
        {
            "line_id": i,
            "table_name": "claims",
            "file_name": "a.csv",
            "line_no": i,
            "line": raw_line,
        }
        for i, raw_line in enumerate(
            ["header", line, line.replace(quoted, quoted[:-1])], start=1
        )
    ]
    parsed = index_by_key(
        queries.csv_parse_claims(spark, book(load_lines=lines)), "line_id"
    )
    assert parsed[2]["description"] == text
    assert parsed[3]["malformed"]


@parametrize_datasets
def test_every_line_is_loaded_or_rejected(spark, data_dir, tmp_path):
    tables, rejected = one_by_one.load(read_rows(data_dir, "load_lines"))
    report_df = queries.csv_bulk_load(spark, data_dir, str(tmp_path))

    expected = []
    for name, rows in tables.items():
        reason_counts = Counter(
            line["reason"] for line in rejected if line["table_name"] == name
        )
        expected.append(
            {"table_name": name, "data_lines": len(rows) + reason_counts.total()}
            | {reason: reason_counts[reason] for reason in REASONS}
            | {"loaded": len(rows), "max_id": max(rows, default=None)}
        )
    assert_same_rows(report_df, expected)
    store = Store(spark, str(tmp_path))
    assert_same_rows(store[REJECTED_LINES], rejected)
    for name, rows in tables.items():
        assert_same_rows(store[name], rows.values())


def test_rejected_lines_are_listed(spark, small_dir):
    _, rejected = one_by_one.load(read_rows(small_dir, "load_lines"))
    assert_same_rows(queries.csv_rejected_lines(spark, small_dir), rejected)


def test_load_overwrites_tables_atomically(spark, small_dir, hostile_dir, tmp_path):
    target = str(tmp_path)
    queries.csv_bulk_load(spark, hostile_dir, target)
    original_rows = to_dicts(Store(spark, target)["policies"])
    with stop_while_writing(LOAD_REPORT):
        queries.csv_bulk_load(spark, small_dir, target)
    assert_same_rows(Store(spark, target)["policies"], original_rows)

    queries.csv_bulk_load(spark, small_dir, target)
    tables, _ = one_by_one.load(read_rows(small_dir, "load_lines"))
    assert_same_rows(Store(spark, target)["policies"], tables["policies"].values())


def test_line_numbers_are_preserved_across_input_splits(spark, hostile_dir, tmp_path):
    lines = [
        line
        for line in read_rows(hostile_dir, "load_lines")
        if line["table_name"] in TABLES
    ]
    folder = write_files(tmp_path, lines)
    small_splits = session_settings(spark, {"spark.sql.files.maxPartitionBytes": 5000})
    with small_splits, numbered_lines(spark, folder) as numbered_df:
        actual = to_dicts(numbered_df)
    sorted_lines = sorted(lines, key=lambda line: (line["file_name"], line["line_no"]))
    expected = [
        line | {"line_id": line_id, "file_name": f"file:{folder}/{line['file_name']}"}
        for line_id, line in enumerate(sorted_lines, start=1)
    ]
    assert_same_rows(actual, expected)


def test_csv_folder_load_matches_line_table_load(spark, small_dir, tmp_path):
    folder = write_files(tmp_path / "csv", read_rows(small_dir, "load_lines"))
    report_df = load_csv_folder(spark, folder, str(tmp_path / "source"))
    assert_same_rows(report_df, queries.csv_bulk_load(spark, small_dir))


def test_missing_file_raises_instead_of_truncating_table(spark, tmp_path):
    (tmp_path / "claims.csv").write_text("claim_id\n")
    with pytest.raises(FileNotFoundError, match="customers, policies"):
        load_csv_folder(spark, str(tmp_path), str(tmp_path / "source"))


def test_load_accepts_any_file_name_and_fails_on_empty_table_folder(spark, tmp_path):
    def write_csv(name: str, *claim_ids: int):
        lines = [
            "header",
            *(f"{i}" + ",\\N" * (len(CLAIMS.columns) - 1) for i in claim_ids),
        ]
        (tmp_path / "csv" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "csv" / name).write_text("\n".join(lines))

    def run_load():
        return load_csv_folder(spark, str(tmp_path / "csv"), str(tmp_path / "source"))

    for name in TABLES.keys() - {"claims"}:
        write_csv(f"{name.upper()}.CSV")
    (tmp_path / "csv" / "claims").mkdir()
    with pytest.raises(FileNotFoundError, match="no readable line for claims"):
        run_load()
    assert not Store(spark, str(tmp_path / "source"))

    write_csv("claims/BRANCH_00.CSV", 1, 2)
    write_csv("claims/late/extract", 3)
    assert index_by_key(run_load(), "table_name")["claims"]["loaded"] == 3


def test_load_fails_when_quoted_field_exceeds_line_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MOST_RECORD_LINES", 3)
    for name in TABLES:
        (tmp_path / f"{name}.csv").write_text('header\n1,"\n2,\n3,\n4,"\n')
    with pytest.raises(ValueError, match="quoted text does not end"):
        load_csv_folder(
            spark, str(tmp_path), str(tmp_path / "source"), quoted_line_breaks=True
        )


def test_each_line_is_parsed_once(spark, small_dir, monkeypatch):
    parsed_count = spark.sparkContext.accumulator(0)
    original_parse = bulk_load.parse_lines

    def count_rows(batches):
        for batch in batches:
            parsed_count.add(len(batch))
            yield batch

    def parse_and_count(lines, table):
        parsed_df = original_parse(lines, table)
        return parsed_df.mapInArrow(count_rows, parsed_df.schema)

    monkeypatch.setattr(bulk_load, "parse_lines", parse_and_count)
    report = to_dicts(queries.csv_bulk_load(spark, small_dir))
    assert parsed_count.value == sum(row["data_lines"] for row in report)


def test_row_count_mismatch_raises(spark):
    df = spark.createDataFrame(
        [("claims", 3, 2)], "table_name string, read long, written long"
    )
    with pytest.raises(RowCountError, match="claims"):
        require_equal_counts(df, "read", "written")


def test_load_to_dashboard_returns_one_kpi_row_for_empty_input(spark, empty_dir):
    counts = {"active_policies": 0, "open_claims": 0, "total_customers": 0}
    expected = counts | {"total_premium": None, "loss_ratio": None}
    assert to_dicts(queries.load_to_dashboard(spark, empty_dir)) == [expected]
