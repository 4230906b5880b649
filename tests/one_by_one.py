"""Reference implementations of the load jobs that process one line or statement at a time."""

import re
from collections import Counter
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from policylens import schema
from policylens.schema import CDC_TABLES, TABLES
from tests.books import read_rows


def split_record(record: str) -> list[str]:
    """Split a CSV record into fields, raising ValueError on malformed quoting."""
    fields, text, state = [], "", "start"
    for character in record + ",":
        if state == "quoted":
            state, text = (
                ("closed", text) if character == '"' else (state, text + character)
            )
        elif character == ",":
            fields.append(text)
            state, text = "start", ""
        elif character == '"' and state != "plain":
            state, text = "quoted", text + ('"' if state == "closed" else "")
        elif character == '"' or state == "closed":
            raise ValueError(record)
        else:
            state, text = "plain", text + character
    if state == "quoted":
        raise ValueError(record)
    return fields


def parse_value(text: str, field: schema.Field):
    """Parse text as the field's type, raising ValueError if it is invalid for that type."""
    if text == "\\N" or field.type == schema.TEXT:
        return None if text == "\\N" else text
    if field.type in (schema.DATE, schema.TIMESTAMP):
        is_date = field.type == schema.DATE
        value = date.fromisoformat(text) if is_date else datetime.fromisoformat(text)
        if str(value) != text:
            raise ValueError(text)
        return value if is_date else value.replace(tzinfo=UTC)
    bits = {schema.ID: 63, schema.INTEGER: 31}.get(field.type)
    if bits and re.fullmatch("-?[0-9]+", text) and -(2**bits) <= int(text) < 2**bits:
        return int(text)
    if not bits and re.fullmatch(r"-?[0-9]+(\.[0-9][0-9]?)?", text):
        if abs(Decimal(text)) < 10 ** (field.type.precision - 2):
            return Decimal(text)
    raise ValueError(text)


def parse_line(line: str, table: schema.Table) -> dict | None:
    try:
        fields = zip(split_record(line.removesuffix("\r")), table.fields, strict=True)
        row = {field.name: parse_value(text, field) for text, field in fields}
    except ValueError:
        return None
    return None if row[table.key] is None else row


def load(lines: list[dict]) -> tuple[dict[str, dict[int, dict]], list[dict]]:
    """Return each table's loaded rows by primary key, and the rejected lines with their reasons."""
    tables = {name: {} for name in TABLES}
    rejected = []
    for name, table in TABLES.items():
        table_lines = (
            line
            for line in lines
            if line["table_name"] == name and line["line_no"] != 1
        )
        for line in sorted(table_lines, key=lambda line: line["line_id"]):
            row = parse_line(line["line"], table)
            if row is None:
                rejected.append(line | {"reason": "malformed"})
            elif any(
                row[key.name] is not None and row[key.name] not in tables[key.parent]
                for key in table.foreign_keys
            ):
                rejected.append(line | {"reason": "orphaned"})
            elif row[table.key] in tables[name]:
                rejected.append(line | {"reason": "duplicate"})
            else:
                tables[name][row[table.key]] = row
    return tables, rejected


class ReferenceDatabase:
    """In-memory database that applies a data directory's statements in order to its non-deleted rows."""

    def __init__(self, data_dir: str):
        self.rows = {}
        self.taken = {}
        self.counts = {name: Counter() for name in TABLES}
        for name, table in TABLES.items():
            source_rows = read_rows(data_dir, name)
            self.taken[name] = {row[table.key] for row in source_rows}
            self.rows[name] = {
                row[table.key]: {column: row[column] for column in table.columns}
                for row in source_rows
                if not row[schema.DELETED]
            }
            self.counts[name]["rows_before"] = len(self.rows[name])

        batch = sorted(
            read_rows(data_dir, "batch_statements"), key=lambda stmt: stmt["stmt_no"]
        )
        self.last_id = {}
        for name, table in CDC_TABLES.items():
            inserts = (
                stmt
                for stmt in batch
                if (stmt["kind"], stmt["table_name"]) == ("insert", name)
            )
            explicit_ids = {stmt[table.key] for stmt in inserts} - {None}
            self.last_id[name] = max(self.taken[name] | explicit_ids, default=0)
        self.refused = []
        self.deleted = {name: {} for name in TABLES}
        for stmt in batch:
            getattr(self, stmt["kind"])(stmt)

    def report(self) -> list[dict]:
        return [
            {"table_name": name, "rows_after": len(self.rows[name])}
            | {
                metric: counts[metric]
                for metric in ("rows_before", "inserted", "refused", "deleted")
            }
            for name, counts in self.counts.items()
        ]

    def insert(self, stmt: dict) -> None:
        name = stmt["table_name"]
        if name not in CDC_TABLES:
            return
        table = TABLES[name]
        row_id = stmt[table.key]
        if row_id in self.taken[name]:
            self.counts[name]["refused"] += 1
            self.refused.append(
                {"stmt_no": stmt["stmt_no"], "table_name": name, "row_key": row_id}
            )
            return
        if row_id is None:
            row_id = self.last_id[name] = self.last_id[name] + 1
        row = {
            field.name: stmt.get(field.name, stmt["issued_at"])
            for field in table.fields
        }
        row |= {
            field.name: field.default
            for field in table.fields
            if row[field.name] is None
        }
        if (
            name == "policies"
            and row["policy_number"] is None
            and row["effective_date"]
        ):
            row["policy_number"] = f"POL-{row['effective_date'].year}-{row_id:05}"
        if name == "claims" and row["claim_number"] is None and row["reported_date"]:
            row["claim_number"] = f"CLM-{row['reported_date'].year}-{row_id:05}"
        self.rows[name][row_id] = row | {table.key: row_id}
        self.taken[name].add(row_id)
        self.counts[name]["inserted"] += 1

    def claim_status(self, stmt: dict) -> None:
        claim = self.rows["claims"].get(stmt["claim_id"])
        status = stmt["status"]
        expected_status = stmt["guard_status"]
        if (
            not claim
            or None in (status, expected_status)
            or claim["status"] != expected_status
        ):
            return
        estimate = claim["estimated_amount"]
        approval_factor = stmt["approval_factor"]
        amount = 0 if status == "DENIED" else claim["approved_amount"]
        if status == "APPROVED" and None in (estimate, approval_factor):
            amount = None
        elif status == "APPROVED":
            amount = (estimate * approval_factor).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        if abs(amount or 0) >= 10**10:
            self.refused.append(
                {
                    "stmt_no": stmt["stmt_no"],
                    "table_name": "claims",
                    "row_key": stmt["claim_id"],
                }
            )
        else:
            claim.update(
                status=status, updated_at=stmt["issued_at"], approved_amount=amount
            )

    def policy_status(self, stmt: dict) -> None:
        policy = self.rows["policies"].get(stmt["policy_id"])
        if policy and policy["status"] == "ACTIVE" and stmt["status"] is not None:
            policy.update(status=stmt["status"], updated_at=stmt["issued_at"])

    def address(self, stmt: dict) -> None:
        updates = {
            column: stmt[column]
            for column in ("address_line1", "city", "state", "zip_code")
        }
        customer = self.rows["customers"].get(stmt["customer_id"], {})
        customer.update(updates, updated_at=stmt["issued_at"])

    def override(self, stmt: dict) -> None:
        updates = {
            column: stmt[column]
            for column in ("decision", "premium_adjustment_pct", "notes")
        }
        self.rows["underwriting_decisions"].get(stmt["decision_id"], {}).update(updates)

    def delete_factor(self, stmt: dict) -> None:
        self._delete("risk_factors", stmt["factor_id"])

    def purge_policy(self, stmt: dict) -> None:
        policy_id = stmt["policy_id"]
        if policy_id is None:
            return
        for name in ("risk_factors", "underwriting_decisions"):
            for row_id, row in list(self.rows[name].items()):
                if row["policy_id"] == policy_id:
                    self._delete(name, row_id)
        policy_ids_with_claims = {
            claim["policy_id"] for claim in self.rows["claims"].values()
        }
        status = self.rows["policies"].get(policy_id, {}).get("status")
        if status == "CANCELLED" and not policy_ids_with_claims & {policy_id, None}:
            self._delete("policies", policy_id)

    def _delete(self, name: str, row_id: int | None) -> None:
        if row := self.rows[name].pop(row_id, None):
            self.deleted[name][row_id] = row
            self.counts[name]["deleted"] += 1
