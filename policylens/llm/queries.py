"""Reports that run the corpus operators on a data directory, with digests for large outputs.

The directory contains `documents`, plus `labels`, `benchmark` and `pages` where a report needs them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from policylens.llm.bpe import encode_documents
from policylens.llm.corpus import read_table
from policylens.llm.decontamination import build_contamination_report
from policylens.llm.html_text import extract_main_text
from policylens.llm.near_duplicates import find_near_duplicate_groups
from policylens.llm.quality_rules import evaluate_quality
from policylens.llm.secrets import PATTERN_KINDS, scan_secrets
from policylens.llm.substrings import remove_repeated_substrings
from policylens.llm.token_counts import count_by_section
from policylens.llm.token_shards import write_token_shards
from policylens.llm.tokenizing import resolve_tokenizer_path
from policylens.llm.weak_labels import train_quality_classifier
from policylens.runtime import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 13-word sequences found in an earlier document."""
    cleaned = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256("text", "kept_sha256")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of pattern hits."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        formatted = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        _sha256(format_spans(filter_by_kind(*PATTERN_KINDS)), "base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return encode_documents(docs, tokenizer_path, packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        _sha256("token_ids", "ids_sha256"),
        _sha256("decoded", "decoded_sha256"),
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per sentence, for fitting documents to a token budget at sentence boundaries."""
    docs = read_table(spark, data_dir, "documents")
    return count_by_section(docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on the corpus's own heuristic labels."""
    docs = read_table(spark, data_dir, "documents")
    return train_quality_classifier(docs).score(docs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and anomaly threshold."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, labels).select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly"
    )


def token_shard_round_trip(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, and read back each document's offset and checksum."""
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"),
        target or new_scratch_path(spark, "tokens"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return shards.documents(packed=True).select("doc_id", "start", "n_tokens", checksum)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, threshold=0.85)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def _sha256(value: Column | str, name: str) -> Column:
    return sha2(value, 256).alias(name)
