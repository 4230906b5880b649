"""Entry points for running investigation queries against a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from policylens.investigation import documents, linkage, search
from policylens.sources.landed import read_landed_tables, table_path


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's linked group, with the group's claim and fraud flag counts."""
    return linkage.find_linked_customer_groups(read_landed_tables(spark, data_dir))


def case_text_search(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("water", "damage", "leak"),
) -> DataFrame:
    """Return the claims, decisions and payments whose text matches any search term."""
    return search.search_case_texts(read_landed_tables(spark, data_dir), terms)


def document_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored document's kind, searchable text, numbers, dates and contact details."""
    return documents.parse_documents(_read_documents_table(spark, data_dir))


def document_search(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("heat", "rent", "resting"),
) -> DataFrame:
    """Return the stored documents that match any search term, with a relevance score."""
    return search.rank_documents(_read_documents_table(spark, data_dir), terms)


def _read_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(documents.DOCUMENT_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )
