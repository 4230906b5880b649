"""Export the tables as CSV files in the bulk loader's input format."""

from policylens.functions.liveness import live
from policylens.loading.bulk_load import require_equal_counts
from policylens.loading.records import NULL
from policylens.operators.frames import row_counts
from policylens.runtime import run_in_parallel
from policylens.schema import TABLES
from policylens.sources.landed import Tables
from policylens.sources.store import Store

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then strip from string values.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": NULL,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An explicit separator stops the reader from normalizing carriage returns inside values.
    "lineSep": "\n",
    # Multiline CSV files are not splittable (one task reads each), so keep them small.
    "multiLine": "true",
    "maxRecordsPerFile": "1000000",
}


def export_csv(raw: Tables, store: Store) -> None:
    r"""Write each table's live rows to a folder of CSV files, readable through `store[name]`.

    The export replaces the previous one only after all tables have been read back and their row
    counts verified. `<table>/` then contains only the new files, and the old ones are archived
    in `_superseded`. Values round-trip unchanged, except that the literal string `\N` is read back
    as null and fractional seconds are truncated.
    """
    tables = {
        name: live(raw[name]).select(table.columns) for name, table in TABLES.items()
    }
    staged = run_in_parallel(
        store.spark,
        tables,
        lambda name: store.stage(name, tables[name], "csv", **CSV_OPTIONS),
    )
    exported = {name: store.read(stored) for name, stored in staged.items()}
    counts = row_counts(tables, "table_rows").join(
        row_counts(exported, "file_rows"), "table_name"
    )
    require_equal_counts(counts, "table_rows", "file_rows")
    store.commit(staged)
    store.shelve_superseded()
