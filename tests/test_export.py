from datetime import datetime
from itertools import product

from policylens.loading.bulk_load import load_csv_folder
from policylens.loading.export import CSV_OPTIONS
from policylens.loading.queries import csv_export_roundtrip
from policylens.schema import DELETED, TABLES
from policylens.sources.store import Store
from tests.books import EDGE_CASE_TEXTS, read_rows
from tests.compare import assert_same_rows, index_by_key

# Synthetic strings: every sequence of one to three CSV special characters.
SPECIAL_CHAR_COMBINATIONS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product('",\\N\r\n \0', repeat=length)
]


def to_exported_value(value):
    if isinstance(value, datetime):
        return value.replace(microsecond=0)
    return None if value == "\\N" else value


def test_export_overwrites_and_round_trips_all_tables(
    spark, small_dir, hostile_dir, tmp_path
):
    csv_export_roundtrip(spark, small_dir, str(tmp_path))
    csv_export_roundtrip(spark, hostile_dir, str(tmp_path))
    export_store = Store(spark, str(tmp_path))
    for name, table in TABLES.items():
        expected = [
            {column: to_exported_value(row[column]) for column in table.columns}
            for row in read_rows(hostile_dir, name)
            if not row[DELETED]
        ]
        assert_same_rows(export_store[name], expected)
        reader = spark.read.options(recursiveFileLookup=True, **CSV_OPTIONS)
        assert_same_rows(
            reader.csv(str(tmp_path / name), table.source_schema), expected
        )
    assert len(export_store.superseded_folders()) == len(TABLES)


def test_edge_case_strings_round_trip_through_export_and_bulk_load(
    spark, book, tmp_path
):
    texts = dict(
        enumerate(
            [
                None,
                *EDGE_CASE_TEXTS,
                *SPECIAL_CHAR_COMBINATIONS,
                'long, "text"\n' * 20_000,
            ]
        )
    )
    decisions = [
        {"decision_id": i, "conditions": text, "notes": text}
        for i, text in texts.items()
    ]
    export_dir = str(tmp_path / "export")
    target_dir = str(tmp_path / "source")

    roundtrip_df = csv_export_roundtrip(
        spark, book(underwriting_decisions=decisions), export_dir
    )
    load_csv_folder(spark, export_dir, target_dir, quoted_line_breaks=True)

    expected = {
        i: (to_exported_value(text), to_exported_value(text))
        for i, text in texts.items()
    }
    for df in (roundtrip_df, Store(spark, target_dir)["underwriting_decisions"]):
        by_id = index_by_key(df, "decision_id")
        actual = {i: (row["conditions"], row["notes"]) for i, row in by_id.items()}
        assert actual == expected
