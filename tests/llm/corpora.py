"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from policylens.definitions import build_sql_definition

Rows = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  It's  ΟΔΥΣΣΕΥΣ İstanbul e\u0301 \u0301a ǅ ﬁn 12³4\n\n日本語 😀😀 \xa0x\u2003y\x85z\x1cw\0",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w>",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "kept variant digest row place dropped leaking secrets score encoded token_ids n_words "
    "group start ends part draw votes count identity text_hash"
).split() + ["a.b"]


def generate_prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences and lines of synthetic words."""
    rng, parts = random.Random(seed), []
    for position in range(num_words):
        word_id = rng.randrange(vocab_size)
        word = (
            "".join("tanesirolu"[int(digit)] for digit in str(word_id))
            + "en"[: word_id % 3]
        )
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        parts.append(
            (word.title() if not position or "." in parts[-1] else word) + separator
        )
    return "".join(parts).strip()


def make_edge_case_rows() -> Rows:
    """Build rows with edge-case and very long texts, an exact duplicate, and duplicate, extreme and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 70_000), "x" * 20_000]))
    rows += [
        (20, generate_prose(2, 80)),
        (20, generate_prose(2, 80)),
        (21, generate_prose(3, 80)),
        (21, generate_prose(4, 90)),
    ]
    return rows + [
        (None, generate_prose(2, 80)),
        (None, None),
        (-(2**63), generate_prose(5, 60)),
        (2**63 - 1, "z"),
    ]


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema="doc_id long, text string"
):
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(
    data_dir: str, table_name: str = "documents", *columns: str
) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or ["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"create view documents as from '{data_dir}/documents.parquet'"
        )
        return connection.sql(build_sql_definition(query_name)).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
