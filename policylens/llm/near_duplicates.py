"""Detect near-duplicate documents using MinHash LSH with sequential Bayesian verification.

1. Sketch every text once and deduplicate exact copies, keeping the first document.
2. Treat documents that share a band as candidates. Compare their signatures in batches, and prune
   a pair as soon as its posterior probability of reaching the threshold is negligible.
3. Group the remaining pairs into candidate clusters. Fetch only those texts, once each, and verify
   the pairs within each cluster on their full shingle sets.
4. Regroup large buckets or clusters of dissimilar documents, such as pages sharing a template, by
   rare shingles. This loses no similar pairs. Then prune and verify the new buckets too.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    unhex,
)

from policylens.llm.corpus import (
    doc_id,
    select_id_and_text,
    materialize,
    clean_text,
    working_tables,
)
from policylens.llm.group_links import ComponentResult, find_connected_components
from policylens.llm.minhash import ExactJaccardMatcher, MinHasher, SignatureMatcher
from policylens.llm.rare_shingles import bucket_by_rare_shingles
from policylens.llm.tasks import map_text_chunks
from policylens.operators.components import connected_components
from policylens.sources.scratch import MaterializeFn

BLOCK_BYTES = 2**22

# Per-document overhead in addition to its text. This also caps the number of documents per block.
_DOCUMENT_BYTES = 1024


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    hashes: int = 192,
    miss_probability: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    A text's shingle set holds its distinct n-grams of `shingle_words` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Two documents match if the Jaccard similarity of
    their sets is at least `threshold`. There are no false positives, and each match is missed with
    at most `miss_probability`. `component_id` is the smallest doc_id in the connected component,
    and `kept` is true only for that document.

    Null, empty or blank texts have no shingles and no matches. Rows that share a doc_id count as
    one document, using the text with the lowest digest. Rows with a null doc_id are excluded, and
    other columns are ignored.
    """
    hasher = MinHasher(shingle_words, threshold, hashes, miss_probability)
    texts_df = (
        select_id_and_text(docs_df)
        .filter(col("doc_id").isNotNull())
        .withColumn("digest", _text_digest())
    )
    with working_tables(docs_df.sparkSession) as materialize_fn:
        sketches_df = materialize_fn(
            _get_first_row_per_key(
                _compute_sketches(texts_df, hasher), "doc_id", "digest"
            )
        )
        unique_df = materialize_fn(
            _get_first_row_per_key(
                sketches_df.filter(col("n_shingles") > 0), "digest", "doc_id"
            )
        )
        components_df = _NearDuplicateLinker(
            unique_df, texts_df, hasher, block_bytes, materialize_fn
        ).components()
        roots_df = unique_df.join(
            components_df, col("doc_id") == col("node"), "left"
        ).select("digest", coalesce("root", "doc_id").alias("root"))
        groups_df = sketches_df.join(roots_df, "digest", "left").select(
            "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
        )
        return materialize(
            groups_df.withColumn("kept", col("doc_id") == col("component_id"))
        )


def drop_near_duplicates(docs_df: DataFrame, **options: float) -> DataFrame:
    """Keep the first document of each group from `find_near_duplicate_groups`, with all columns.

    Rows are also deduplicated by doc_id. Rows with a null doc_id and documents with no words are
    all retained.
    """
    duplicates_df = find_near_duplicate_groups(docs_df, **options).filter(~col("kept"))
    duplicates_df = duplicates_df.select(col("doc_id").alias("dropped"))
    keyed_df = docs_df.filter(col("doc_id").isNotNull()).select(
        doc_id(), _text_digest().alias("digest"), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest"))
    remaining_df = keyed_df.join(
        duplicates_df, col("doc_id") == col("dropped"), "left_anti"
    )
    deduplicated_df = remaining_df.withColumn("place", row_number).filter(
        col("place") == 1
    )
    return deduplicated_df.select("row.*").union(docs_df.filter(col("doc_id").isNull()))


def _text_digest() -> Column:
    return unhex(sha2(clean_text(), 256))


def _compute_sketches(texts_df: DataFrame, hasher: MinHasher) -> DataFrame:
    sketch = map_text_chunks(
        lambda chunk: list(map(hasher.sketch, chunk)),
        "n_shingles long, signature binary, bands array<long>",
        col("text"),
    )
    size_bytes = octet_length("text").cast("long").alias("size")
    sketches_df = texts_df.select(
        "doc_id", "digest", size_bytes, sketch.alias("sketch")
    )
    return sketches_df.select("doc_id", "digest", "size", "sketch.*")


def _get_first_row_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    first_row = min_by(struct(*df.drop(key).columns), order_col)
    return df.groupBy(key).agg(first_row.alias("row")).select(key, "row.*")


@dataclass(frozen=True)
class _NearDuplicateLinker:
    """Links near-duplicates among the distinct texts whose sketches are in `originals`."""

    originals: DataFrame
    texts: DataFrame
    hasher: MinHasher
    block_bytes: int
    keep: MaterializeFn

    def components(self) -> DataFrame:
        """Return each linked document as `node`, with its component's smallest doc_id as `root`."""
        bands_df = self.originals.select(explode("bands").alias("group"), "doc_id")
        components_df, crowded_df = self._verify(bands_df, finish_crowds=False)
        if crowded_df.isEmpty():
            return components_df
        crowded_texts_df = self._with_texts(
            self.keep(crowded_df.distinct()), "n_shingles"
        )
        buckets_df = self.keep(
            bucket_by_rare_shingles(crowded_texts_df, self.hasher, self.keep)
        )
        regrouped_components_df = self._verify(
            buckets_df, finish_crowds=True
        ).components
        return connected_components(components_df.unionByName(regrouped_components_df))

    def _verify(self, buckets_df: DataFrame, finish_crowds: bool) -> ComponentResult:
        """Prune pairs in each `group` by signature, then verify the rest by Jaccard similarity."""

        def find_components(
            members_df: DataFrame, details_df: DataFrame, matcher_cls: type
        ) -> ComponentResult:
            matcher_factory = partial(matcher_cls, self.hasher)
            return find_connected_components(
                members_df,
                details_df,
                matcher_factory,
                self.block_bytes,
                self.keep,
                finish_crowds,
            )

        candidates_df = buckets_df.withColumn("weight", lit(_DOCUMENT_BYTES))
        prefiltered = find_components(
            candidates_df,
            self.originals.select("doc_id", "signature"),
            SignatureMatcher,
        )
        endpoints = explode(array("node", "root")).alias("doc_id")
        clusters_df = prefiltered.components.select(
            col("root").alias("group"), endpoints
        ).distinct()

        weight = (col("size") + _DOCUMENT_BYTES).alias("weight")
        cluster_texts_df = self.keep(self._with_texts(clusters_df, "signature", weight))
        members_df = cluster_texts_df.select("group", "doc_id", "weight")
        verified = find_components(
            members_df,
            cluster_texts_df.select("doc_id", "signature", "text"),
            ExactJaccardMatcher,
        )
        return ComponentResult(
            verified.components, prefiltered.crowded.union(verified.crowded)
        )

    def _with_texts(self, docs_df: DataFrame, *sketch_cols: Column | str) -> DataFrame:
        sketches_df = docs_df.join(
            self.originals.select("doc_id", "digest", *sketch_cols), "doc_id"
        )
        return sketches_df.join(self.texts, ["doc_id", "digest"]).drop("digest")
