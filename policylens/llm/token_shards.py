"""Sharded storage for a tokenized corpus, searchable without decoding the token sequence.

`shards/` has one zstd-compressed Parquet file per shard. Its single row holds the ids and lengths
of the shard's documents and the bit planes of a wavelet matrix over their tokens, each plane with
its rank directory. `index/` is written last and has one row per write task with its starting token
offset. Spark writes both, so any file system works and task retries leave no partial output.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from policylens.llm.corpus import select_id_and_text
from policylens.llm.tasks import cache_per_worker, iter_text_chunks
from policylens.llm.tokenizing import (
    token_ids_type,
    serialize_token_ids,
    load_tokenizer,
    read_tokenizer_json,
    make_text_encoder,
)
from policylens.llm.wavelet import BitPlane, WaveletMatrix

SHARD_TOKENS = 2**21

_CONTENT_SCHEMA = "offset long, length long, doc_ids array<long>, ends array<long>, planes array<binary>"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "maxRecordsPerFile": "1",
}


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize every document, append `eos_id`, and write the token ids in ascending doc_id order.

    A shard is flushed once it reaches `shard_tokens`; documents are never split or truncated.
    `path` must not already contain shards.

    A null or empty text is encoded as just `eos_id`. Every row is written: rows that share a doc_id
    are ordered by text hash, and null doc_ids sort last. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    get_encoder = cache_per_worker(spark, lambda: _make_library_encoder(tokenizer_json))
    eos_token = np.array([eos_id], np.uint32)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        length = 0
        doc_ids = []
        ends = []
        tokens = []
        for chunk in iter_text_chunks(batches):
            encoded = get_encoder()(chunk["text"].to_pylist())
            for doc_id, token_ids in zip(chunk["doc_id"].to_pylist(), encoded):
                length += len(token_ids) + 1
                doc_ids.append(doc_id)
                ends.append(length)
                tokens += [token_ids, eos_token]
                if length >= shard_tokens:
                    yield _build_shard_row(offset, doc_ids, ends, tokens)
                    offset = offset + length
                    length = 0
                    doc_ids = []
                    ends = []
                    tokens = []
        if length:
            yield _build_shard_row(offset, doc_ids, ends, tokens)

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shard_rows = sorted_docs.mapInArrow(build_shards, _CONTENT_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    shard_rows.write.options(**_WRITE_OPTIONS).parquet(f"{path}/shards")

    shards = TokenShards(spark, path)
    partition_lengths = (
        shards.files().groupBy("part").agg(F.sum("length").alias("length"))
    )
    partition_start = F.sum("length").over(Window.orderBy("part")) - col("length")
    partition_lengths.select("part", partition_start.alias("part_start")).write.parquet(
        f"{path}/index"
    )
    return shards


@dataclass(frozen=True)
class TokenShards:
    """Reader for a sharded corpus. Positions are token offsets from the start of the corpus."""

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        """Read the shard files as stored, one row per shard."""
        return self.spark.read.schema(f"{_CONTENT_SCHEMA}, part int").parquet(
            f"{self.path}/shards"
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `token_ids`, including EOS.

        Token ids are an array or, if `packed`, a binary of little-endian unsigned 32-bit integers.
        """

        def unpack_documents(shard: _Shard) -> dict:
            ids_by_doc = np.split(shard.matrix.values(), shard.bounds[1:-1])
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "token_ids": [
                    serialize_token_ids(token_ids, packed) for token_ids in ids_by_doc
                ],
            }

        schema = f"doc_id long, start long, n_tokens long, token_ids {token_ids_type(packed)}"
        return _map_shards(self._placed(), unpack_documents, schema)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the `position` and `token_id` of each token in the range [`start`, `end`)."""

        def read_tokens(shard: _Shard) -> dict:
            offsets = np.arange(
                max(start - shard.start, 0), min(end - shard.start, shard.bounds[-1])
            )
            return {
                "position": shard.start + offsets,
                "token_id": shard.matrix.access(offsets),
            }

        overlaps_range = (col("start") < end) & (col("start") + col("length") > start)
        min_part, max_part = (
            self._placed()
            .filter(overlaps_range)
            .agg(F.min("part"), F.max("part"))
            .first()
        )
        # The `part` filter is pushed down to the scan, which then skips the other files' planes.
        matching_shards = self._placed().filter(
            overlaps_range & col("part").between(min_part, max_part)
        )
        return _map_shards(matching_shards, read_tokens, "position long, token_id long")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each given `token_id`. Returns no rows for an empty corpus."""
        distinct_ids = sorted(set(token_ids))

        def count_occurrences(shard: _Shard) -> dict:
            token_counts = np.fromiter(map(shard.matrix.count, distinct_ids), np.int64)
            return {
                "token_id": np.array(distinct_ids, np.int64),
                "occurrences": token_counts,
            }

        shard_counts = _map_shards(
            self._placed(), count_occurrences, "token_id long, occurrences long"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the `doc_id`, in-document `offset` and `position` of a token's occurrences."""

        def find_occurrences(shard: _Shard) -> dict:
            offsets = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.bounds, offsets, "right") - 1
            return {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets - shard.bounds[doc_indices],
                "position": shard.start + offsets,
            }

        return _map_shards(
            self._placed(), find_occurrences, "doc_id long, offset long, position long"
        )

    def _placed(self) -> DataFrame:
        indexed_shards = self.files().join(
            self.spark.read.parquet(f"{self.path}/index"), "part"
        )
        return indexed_shards.withColumn("start", col("part_start") + col("offset"))


@dataclass(frozen=True)
class _Shard:
    """An in-memory shard. `bounds` holds each document's start offset, then the shard's length."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


def _make_library_encoder(
    tokenizer_json: str,
) -> Callable[[list[str]], list[np.ndarray]]:
    tokenizer = load_tokenizer(tokenizer_json)
    tokenize = tokenizer.model.tokenize
    return make_text_encoder(
        tokenizer,
        lambda word: tokenizer.encode(word, add_special_tokens=False).ids,
        lambda pre_token: [token.id for token in tokenize(pre_token)],
    )


def _build_shard_row(
    offset: int, doc_ids: list, ends: list[int], tokens: list
) -> pa.RecordBatch:
    planes = WaveletMatrix.of(np.concatenate(tokens)).planes
    return pa.record_batch(
        {
            "offset": [offset],
            "length": [ends[-1]],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "ends": [ends],
            "planes": [[plane.to_bytes() for plane in planes]],
        }
    )


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                length, bounds = row["length"].as_py(), np.append(0, row["ends"].values)
                planes = [
                    BitPlane.from_bytes(length, plane)
                    for plane in row["planes"].as_py()
                ]
                start = row["start"].as_py()
                doc_ids = row["doc_ids"].values
                shard = _Shard(start, doc_ids, bounds, WaveletMatrix(planes))
                yield pa.record_batch(func(shard))

    return shards.mapInArrow(process_batches, schema)
