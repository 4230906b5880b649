"""Bucket documents by their rarest shared shingles to separate those that only share a template.

Pages with the same boilerplate collide in many LSH bands without being similar. If all documents
sort their shingles rarest first, the first shingle a pair shares bounds their overlap, which can
include only that shingle and later ones. This is the positional prefix filter of Xiao, Wang, Lin
and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, floor, row_number

from policylens.llm.minhash import MinHasher
from policylens.llm.tasks import map_text_chunks
from policylens.operators.joins import join_summary
from policylens.sources.scratch import MaterializeFn


def bucket_by_rare_shingles(
    docs: DataFrame, hasher: MinHasher, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return `group` and `doc_id` rows such that every pair meeting the threshold shares a group.

    `docs` has one row per `doc_id`, with its `text` and `n_shingles`. A page is in the group of a
    boilerplate shingle only if the boilerplate alone could meet the similarity threshold.
    """
    prefixes = materialize_fn(
        _apply_prefix_filter(
            _find_shared_shingles(docs, hasher, materialize_fn), hasher
        )
    )
    group_bounds = prefixes.groupBy("group").agg(
        F.min("n_shingles").alias("smallest"), F.max("reach").alias("furthest")
    )
    has_candidate = (col("smallest") <= col("reach")) & (
        col("n_shingles") <= col("furthest")
    )
    return (
        join_summary(prefixes, group_bounds, "group")
        .filter(has_candidate)
        .select("group", "doc_id")
    )


def _find_shared_shingles(
    docs: DataFrame, hasher: MinHasher, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return each document's shared shingles as `group`, with document frequency as `holders`."""
    shingles = map_text_chunks(
        lambda chunk: [hasher.shingles(text).view(np.int64) for text in chunk],
        "array<long>",
        col("text"),
    )
    doc_shingles = materialize_fn(
        docs.select("doc_id", "n_shingles", explode(shingles).alias("group"))
    )
    doc_frequencies = doc_shingles.groupBy("group").agg(count("*").alias("holders"))
    return join_summary(
        doc_shingles, doc_frequencies.filter(col("holders") > 1), "group"
    )


def _apply_prefix_filter(shared_shingles: DataFrame, hasher: MinHasher) -> DataFrame:
    """Keep the shingles that could be the rarest one a document shares with a similar document.

    `reach` is the maximum shingle count of that other document: with threshold t, sets of sizes a
    and b need an overlap of t (a + b) / (1 + t), and b is at least t a.
    """
    numerator, denominator = hasher.threshold.as_integer_ratio()
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "group")
    max_overlap = row_number().over(frequency_window).cast("long")
    size = col("n_shingles")
    max_candidate_size = (
        floor(max_overlap * (denominator + numerator) / numerator) - size
    ).alias("reach")
    with_bounds = shared_shingles.select(
        "group", "doc_id", "n_shingles", max_candidate_size
    )
    return with_bounds.filter(col("reach") * denominator >= size * numerator)
