r"""Strict parsing of CSV lines into typed rows.

Fields are comma-separated. A field either has no double quotes or is fully quoted, with embedded
quotes doubled, and `\N` is null. Spark's CSV reader is too lenient for a loader that must account
for every line: it repairs invalid quoting, rounds extra decimal places and reads empty strings as
null. The rules are therefore implemented as regular expressions, which run inside generated code.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    left,
    length,
    lit,
    regexp_extract_all,
    split,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    TimestampType,
)

from policylens.schema import TIMESTAMP, TEXT, Field, Table

NULL = r"\N"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_ANY_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_INTEGER = r"-?[0-9]++"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    LongType: _INTEGER,
    IntegerType: _INTEGER,
    DecimalType: _INTEGER + r"(?:\.[0-9]{1,2})?",
    DateType: _DATE,
    TimestampType: _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def data_lines(lines: DataFrame) -> DataFrame:
    """All lines but the headers, each with `record`: its text without a final carriage return."""
    line = col("line")
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return lines.filter(col("line_no") != 1).withColumn("record", record)


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse a table's data lines into typed columns, which are null where `malformed` is true."""
    record = col("record")
    fields = when(~record.contains('"'), split(record, ",")).otherwise(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_ANY_FIELD}),"), 1)
    )
    text_cols = {field: f"{field.name}_text" for field in table.fields}
    malformed_conditions = [f"{table.key} IS NULL"] + [
        f"{text_col} IS NOT NULL AND {field.name} IS NULL"
        for field, text_col in text_cols.items()
        if field.type != TEXT
    ]
    return (
        data_lines(lines.filter(col("table_name") == table.name))
        .withColumn("fields", when(record.rlike(_record_pattern(table)), fields))
        .selectExpr(
            "*",
            *(
                f"{_unquote_sql(f'fields[{i}]')} AS {c}"
                for i, c in enumerate(text_cols.values())
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{_cast_sql(c, field)} AS {field.name}"
                for field, c in text_cols.items()
            ),
        )
        .withColumn("malformed", expr(" OR ".join(malformed_conditions)))
        .selectExpr(
            *lines.columns,
            "malformed",
            *(f"if(malformed, NULL, {column}) AS {column}" for column in table.columns),
        )
    )


def _record_pattern(table: Table) -> str:
    """Build a regex that validates a record's quoting, field count and value formats."""

    def build_field_pattern(field: Field) -> str:
        if field.type == TEXT:
            return f"(?:{_ANY_FIELD})"
        value_pattern = rf"(?:{_TYPE_PATTERNS[type(field.type)]}|\\N)"
        return f'(?:{value_pattern}|"{value_pattern}")'

    return r"\A" + ",".join(map(build_field_pattern, table.fields)) + r"\z"


def _unquote_sql(field: str) -> str:
    """Build a SQL expression that unquotes a field and converts the null marker to NULL."""
    return f"""CASE
        WHEN {field} IN (r'{NULL}', r'"{NULL}"') THEN NULL
        WHEN startswith({field}, '"')
            THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END"""


def _cast_sql(text_col: str, field: Field) -> str:
    """Build a SQL cast that returns null for out-of-range values and invalid dates or times."""
    value_expr = f"concat({text_col}, 'Z')" if field.type == TIMESTAMP else text_col
    return f"try_cast({value_expr} AS {field.type.simpleString()})"
