"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns and return an empty DataFrame for empty input. Texts
are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from policylens.llm.bpe import encode_documents
from policylens.llm.corpus import read_table, materialize, working_tables
from policylens.llm.decontamination import drop_contaminated
from policylens.llm.near_duplicates import drop_near_duplicates
from policylens.llm.quality_rules import drop_low_quality
from policylens.llm.queries import WORD_TOKENIZER
from policylens.llm.secrets import redact_secrets
from policylens.llm.tokenizing import resolve_tokenizer_path
from policylens.runtime import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents, including those with null or empty text.

    Duplicate rows are kept or dropped together. Nulls in other columns do not affect the result.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster (80% similarity on five-word shingles).

    Rows sharing a doc_id are reduced to one. Rows with a null doc_id or no words are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows containing a benchmark item, duplicates included. Keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute `n_chars`, preserving all rows and null texts."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and `decoded` per row. Missing text has no tokens."""
    return encode_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), decode=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_redaction", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results to Parquet in shared storage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark) as write_intermediate:
        for _, stage in cleaning_stages:
            docs = write_intermediate(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
