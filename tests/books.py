"""Builders for small test datasets. All data, including the malformed text, is synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from policylens import schema
from policylens.schema import CDC_TABLES, TABLES

SCHEMAS = {
    **{name: table.landed_schema for name, table in TABLES.items()},
    "change_log": schema.CHANGE_LOG_SCHEMA,
    "batch_statements": schema.STATEMENT_SCHEMA,
    "load_lines": schema.LINE_SCHEMA,
    "documents": StructType()
    .add("doc_id", "long")
    .add("source", "string")
    .add("text", "string"),
}

START = datetime(2026, 3, 27, tzinfo=UTC)

EDGE_CASE_TEXTS = (
    "",
    " padded ",
    "a,b",
    '"',
    '""',
    'say "water", twice: WATER',
    "back\\slash\\",
    '\\"',
    "\\N",
    "#hash",
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends\r",
    "waterproof leak_damage 2leak \U0001d400water leaK",
    "Straße İ 確認 \U0001f44d",
    "￿",
    "leak " * 70,
)


def write_dataset(folder: Path, **rows: list[dict]) -> str:
    """Write each table's rows to Parquet. Omitted tables are empty and omitted columns are null."""
    for name, table_schema in SCHEMAS.items():
        decimal_columns = {
            field.name
            for field in table_schema
            if isinstance(field.dataType, DecimalType)
        }
        typed_rows = [
            {
                k: Decimal(str(v)) if k in decimal_columns and v is not None else v
                for k, v in row.items()
            }
            for row in rows.pop(name, [])
        ]
        assert all(row.keys() <= set(table_schema.names) for row in typed_rows)
        table = pa.Table.from_pylist(typed_rows, to_arrow_schema(table_schema))
        pq.write_table(table, folder / f"{name}.parquet")
    assert not rows
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_change(seq: int, table_name: str, op: str, **row_image) -> dict:
    timestamp = START + timedelta(minutes=seq)
    timestamp_fields = {"committed_at": timestamp, "received_at": timestamp}
    return (
        {"seq": seq, "table_name": table_name, "op": op} | timestamp_fields | row_image
    )


def make_statement(stmt_no: int, kind: str, table_name: str, **values) -> dict:
    issued_at = START + timedelta(minutes=stmt_no)
    header = {
        "stmt_no": stmt_no,
        "kind": kind,
        "table_name": table_name,
        "issued_at": issued_at,
    }
    return header | values


def write_adversarial_dataset(folder: Path, seed: int) -> str:
    """Write a random dataset with frequent nulls, duplicates, ties and skewed keys."""
    generator = _AdversarialRowGenerator(seed)
    return write_dataset(
        folder,
        **{name: generator.landed(table) for name, table in TABLES.items()},
        change_log=generator.changes(),
        batch_statements=generator.statements(),
        load_lines=generator.lines(),
    )


class _AdversarialRowGenerator:
    """Samples values from small pools so that keys collide and statements target the same rows."""

    SIZES = {
        "underwriter_id": 6,
        "adjuster_id": 6,
        "customer_id": 40,
        "policy_id": 90,
        "decision_id": 150,
        "claim_id": 120,
        "payment_id": 200,
        "factor_id": 200,
    }
    AMOUNTS = ("0", "0.01", "-100", "100", "160", "300", "800", "1234.56", "99999.99")
    SCORES = (
        "-9",
        "0",
        "0.5",
        "9",
        "24.99",
        "25",
        "50",
        "70",
        "75",
        "80",
        "80.01",
        "99",
        "120",
    )
    DAYS = (
        "1900-01-01",
        "1961-12-31",
        "2000-02-29",
        "2008-01-01",
        "2024-01-31",
        "2024-02-01",
    )
    RECENT = (
        "2025-03-31",
        "2025-06-30",
        "2025-07-01",
        "2026-03-26",
        "2026-03-27",
        "2027-01-05",
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.has_stray_claims = seed % 2 == 0

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def row_id(self, column: str) -> int:
        """Return a random ID, skewed toward 1 and sometimes outside the landed table's ID range."""
        return (
            1
            if self.chance(0.3)
            else self.random.randint(1, int(self.SIZES[column] * 1.3))
        )

    def value(self, field: schema.Field):
        if field.type == schema.ID:
            return self.row_id(field.name)
        if field.codes:
            code = self.pick(field.codes)
            return (
                self.pick([code.lower(), code + " ", ""]) if self.chance(0.1) else code
            )
        if field.unique:
            return self.pick(
                ["CLM-DESK-00001", "clm-desk-00001", "CLM-9", "CLM--9", "", "é", "É"]
            )
        if field.type == schema.TEXT:
            return (
                self.pick(EDGE_CASE_TEXTS)
                if self.chance(0.5)
                else self.pick(["Ann", "NY"])
            )
        if field.type == schema.DATE:
            is_old = field.name == "date_of_birth" or self.chance(0.02)
            return date.fromisoformat(self.pick(self.DAYS if is_old else self.RECENT))
        if field.type == schema.TIMESTAMP:
            days = self.pick([0, 26, 269, 270, 800])
            seconds = self.pick([0, 0.25, 299.5, 300, 7000])
            return START - timedelta(days=days, seconds=seconds)
        if field.type == schema.INTEGER:
            credit_scores = [299, 300, 500, 501, 850, 851, 852]
            flags = [0, 0, 1, 1, 2]
            return self.pick(credit_scores if field.bounds else flags)
        return Decimal(
            self.pick(self.SCORES if field.type == schema.SCORE else self.AMOUNTS)
        )

    def row(self, table: schema.Table) -> dict:
        row = {
            field.name: None if self.chance(0.1) else self.value(field)
            for field in table.fields
        }
        if table.name == "claims" and not self.has_stray_claims:
            row["policy_id"] = self.row_id("policy_id")
        return row

    def landed(self, table: schema.Table) -> list[dict]:
        timestamp_field = schema.Field("stamp", schema.TIMESTAMP)
        return [
            self.row(table)
            | {
                table.key: row_id,
                schema.INSERTED_AT: self.pick(
                    [self.value(timestamp_field), START + timedelta(days=9), None]
                ),
                schema.UPDATED_AT: self.pick([self.value(timestamp_field), None]),
                schema.DELETED: row_id != 1
                and self.pick([True, None, False, False, False, False]),
            }
            for row_id in range(1, self.SIZES[table.key] + 1)
        ]

    def changes(self) -> list[dict]:
        change_log = []
        for seq in self.random.sample(range(2**40), 900):
            table = self.pick(list(CDC_TABLES.values()))
            committed_at = START + timedelta(
                minutes=self.random.randrange(-90, 400, 10)
            )
            lag = timedelta(seconds=self.pick([-1.5, 0, 60, 60.000001, 4000, 90000]))
            change = self.row(table) | {
                "seq": seq,
                "table_name": (
                    self.pick(["heartbeat", "adjusters"])
                    if self.chance(0.05)
                    else table.name
                ),
                "op": self.pick("IUUUUUDDu"),
                "committed_at": committed_at,
                "received_at": committed_at + lag,
            }
            if table.name == "claims" and self.chance(0.7):
                change["status"] = self.pick(["OPEN", "OPEN", "OPEN", None])
            change_log += [change] * self.pick([1, 1, 1, 2, 3])
        self.random.shuffle(change_log)
        return change_log

    def statements(self) -> list[dict]:
        kinds = [("insert", name) for name in CDC_TABLES] + [
            *[("claim_status", "claims")] * 4,
            *[("policy_status", "policies")] * 2,
            ("address", "customers"),
            ("override", "underwriting_decisions"),
            ("delete_factor", "risk_factors"),
            ("purge_policy", "policies"),
        ]
        batch = []
        for stmt_no in self.random.sample(range(10_000), 1200):
            kind, name = self.pick(kinds)
            row = self.row(TABLES[name])
            values = {
                k: v for k, v in row.items() if k not in schema.AUDIT_TIMESTAMP_COLUMNS
            }
            if kind == "claim_status":
                statuses = ["OPEN", "APPROVED", "DENIED", "SETTLED"] * 4 + [
                    "open",
                    None,
                ]
                values["guard_status"], values["status"] = self.pick(
                    statuses
                ), self.pick(statuses)
                values["approval_factor"] = self.pick(
                    ["0.5", "0.33", "1.25", "-0.5", None]
                )
            if kind == "policy_status":
                values["status"] = self.pick(
                    ["ACTIVE", "CANCELLED", "CANCELLED", "", None]
                )
            table_name = "underwriters" if self.chance(0.02) else name
            batch.append(make_statement(stmt_no, kind, table_name, **values))
        return batch

    def record(self, table: schema.Table) -> str:
        fields = []
        for value in self.row(table).values():
            text = (
                f"{value:%Y-%m-%d %H:%M:%S}"
                if isinstance(value, datetime)
                else str(value)
            )
            text = "\\N" if value is None else text.replace("\n", " ")
            if "," in text or '"' in text or self.chance(0.1):
                text = '"' + text.replace('"', '""') + '"'
            fields.append(text)
        if self.chance(0.3):
            fields[self.random.randrange(len(fields))] = self.pick(
                ["", '""', '"open', 'mid"dle', '"a"b', "1,2"]
                + ["+1", " 1", "1.", ".5", "1.234", "1e3"]
                + ["007", "-0", "3000000000", "9" * 19, "١", "2023-02-29", "2023-2-1"]
                + ["0000-01-01", "2023-01-01 24:00:00", "2023-01-01 00:00:60"]
                + ["2023-01-01T00:00:00"]
            )
        return ",".join(fields[:-1] if self.chance(0.02) else fields)

    def lines(self) -> list[dict]:
        lines = []
        for name, table in [*TABLES.items(), ("unknown", schema.CLAIMS)]:
            for part, line_ending in enumerate(["", "\r"]):
                records = [
                    self.record(table) for _ in range(self.SIZES[table.key] + 40)
                ]
                csv_lines = [",".join(table.columns), *records, "", records[3]]
                lines += [
                    {"table_name": name, "file_name": f"{name}/{part}.csv"}
                    | {"line_no": line_no, "line": text + line_ending}
                    for line_no, text in enumerate(csv_lines, start=1)
                ]
        return [
            line | {"line_id": line_id} for line_id, line in enumerate(lines, start=1)
        ]
