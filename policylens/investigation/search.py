"""Full-text search over documents and the free-text columns of claims, decisions and payments."""

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    size,
    sort_array,
    transform,
    when,
)

from policylens.functions.liveness import live
from policylens.functions.text import ascii_lower, words
from policylens.operators.frames import union_with_table_name
from policylens.schema import TABLES
from policylens.sources.landed import Tables
from policylens.sources.scratch import materialize_shared_table

TEXT_COLUMNS = {
    "claims": "description",
    "underwriting_decisions": "notes",
    "claim_payments": "notes",
}

# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalization).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75


def search(df: DataFrame, column: str, terms: Iterable[str]) -> DataFrame:
    """Return rows whose text contains any term as a whole word, ignoring ASCII case.

    Adds `terms_matched`, the number of distinct terms found, and `hit_count`, the number of
    matching words. Only texts that contain a term as a substring are split into words.
    """
    terms_pattern = _build_terms_pattern(terms)
    hits = _filter_matching_words(words(column), terms_pattern)
    # The explode blocks pushdown of the last filter, which would split each text a second time.
    return (
        df.filter(col(column).rlike(terms_pattern))
        .withColumn("hits", explode(array(hits)))
        .filter(size("hits") > 0)
        .select(
            *df.columns,
            size(array_distinct(transform("hits", ascii_lower))).alias("terms_matched"),
            size("hits").alias("hit_count"),
        )
    )


def search_case_texts(raw: Tables, terms: Iterable[str]) -> DataFrame:
    """Run `search` over claim descriptions, underwriting notes and payment notes."""
    texts = union_with_table_name(
        {
            name: live(raw[name]).select(
                col(TABLES[name].key).alias("row_key"), col(column).alias("text")
            )
            for name, column in TEXT_COLUMNS.items()
        }
    )
    return search(texts, "text", terms).drop("text")


def rank_documents(
    documents: DataFrame, terms: Iterable[str], column: str = "text"
) -> DataFrame:
    """Return `doc_id`, `source`, the `search` counts and a BM25 `score` for each matching document.

    The text is scanned once. The corpus statistics (average length and document frequencies) are
    then computed from the materialized word counts and hits of all documents.
    """
    terms_pattern = _build_terms_pattern(terms)
    tokens = col("words")
    is_candidate = col(column).rlike(terms_pattern)
    hits = when(
        is_candidate,
        transform(_filter_matching_words(tokens, terms_pattern), ascii_lower),
    )
    doc_stats = materialize_shared_table(
        documents.withColumn("words", words(column)).select(
            "doc_id", "source", size(tokens).alias("length"), hits.alias("hits")
        )
    ).filter(col("length") > 0)
    num_docs, avg_length = doc_stats.agg(count("*"), avg("length")).first()
    docs_by_term = doc_stats.select(
        explode(array_distinct("hits")).alias("term")
    ).groupBy("term")
    idf_by_term = {
        term: math.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        for term, doc_freq in docs_by_term.count().collect()
    }
    idf = map_from_arrays(lit([*idf_by_term, ""]), lit([*idf_by_term.values(), 0.0]))
    relative_length = col("length") / (avg_length or 1)
    length_norm = _SATURATION * (1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_length)

    def add_term_score(score: Column, term: Column) -> Column:
        term_freq = size("hits") - size(array_remove("hits", term))
        return score + idf[term] * (_SATURATION + 1) * term_freq / (
            term_freq + length_norm
        )

    return doc_stats.filter(size("hits") > 0).select(
        "doc_id",
        "source",
        size(array_distinct("hits")).alias("terms_matched"),
        size("hits").alias("hit_count"),
        aggregate(sort_array(array_distinct("hits")), lit(0.0), add_term_score).alias(
            "score"
        ),
    )


def _build_terms_pattern(terms: Iterable[str]) -> str:
    return (
        "(?i:" + ("|".join(re.escape(term) for term in terms if term) or "(?!)") + ")"
    )


def _filter_matching_words(tokens: Column, terms_pattern: str) -> Column:
    return F.filter(tokens, lambda word: word.rlike(rf"\A{terms_pattern}\z"))
