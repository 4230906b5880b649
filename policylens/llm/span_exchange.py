"""Shuffle word spans by key to find matches, then regroup the matches by document.

There is about one span for every word of a corpus, so spans are shuffled in compressed blocks,
one per input chunk and destination group, instead of one row each.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from policylens.llm.words import extend_hashes, is_run_start

# Words `start` to `end - 1` of a document. `variant` distinguishes texts that share a doc_id.
SPAN = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("end", "<i4")]
)

BLOCK_SCHEMA = "group int, spans binary, keys binary"
_DOCUMENT_SCHEMA = "doc_id long, variant int, starts array<int>, ends array<int>"


@dataclass(frozen=True)
class SpanExchange:
    """A span matching step, partitioned into `groups` groups of about `group_bytes` each.

    `settle(spans, keys)` returns two masks: spans that match regardless of the rest of the group,
    and spans that must be retained for further comparison. It can therefore run on any subset of a
    group, like a combiner, reducing hot keys before the shuffle and again as the group is read.
    """

    groups: int
    group_bytes: int
    settle: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    pack_keys: Callable[[np.ndarray], bytes]
    unpack_keys: Callable[[bytes], np.ndarray]

    def send(
        self, spans: np.ndarray, keys: np.ndarray, partition_hashes: np.ndarray
    ) -> pa.RecordBatch:
        """Partition spans into blocks by `partition_hashes`, which must be equal for equal keys."""
        return self._blocks(spans, partition_hashes, keys)

    def send_matches(self, spans: np.ndarray) -> pa.RecordBatch:
        """Merge confirmed matches and partition them into blocks by document."""
        spans = merge_spans(spans)
        partition_hashes = extend_hashes(
            spans["doc_id"].astype(np.uint64), spans["variant"].astype(np.uint64)
        )
        return self._blocks(spans, partition_hashes, None)

    def matches(self, blocks: DataFrame) -> DataFrame:
        """Return one row per matched document, with the `starts` and `ends` of its merged matches."""

        def match_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from map(self.send_matches, self._settled(batches))

        def merge_by_document(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            spans = np.empty(0, SPAN)
            for batch in batches:
                spans = merge_spans(
                    np.concatenate(
                        [spans, *(s for s, _ in _decompress_blocks([batch]))]
                    )
                )
            yield _spans_to_record_batch(spans)

        partitioned_blocks = blocks.repartitionById(self.groups, "group")
        match_blocks = partitioned_blocks.groupBy("group").applyInArrow(
            match_group, BLOCK_SCHEMA
        )
        return match_blocks.groupBy("group").applyInArrow(
            merge_by_document, _DOCUMENT_SCHEMA
        )

    def _blocks(
        self, spans: np.ndarray, partition_hashes: np.ndarray, keys: np.ndarray | None
    ):
        group_ids = (partition_hashes % np.uint64(self.groups)).astype(
            np.min_scalar_type(self.groups)
        )
        order = np.argsort(group_ids, kind="stable")
        group_starts = np.flatnonzero(is_run_start(group_ids[order]))
        group_indices = [
            order[start:end] for start, end in pairwise([*group_starts, len(order)])
        ]
        compress = zstandard.ZstdCompressor(level=1).compress
        packed_keys = [
            None if keys is None else compress(self.pack_keys(keys[indices]))
            for indices in group_indices
        ]
        return pa.record_batch(
            {
                "group": group_ids[order[group_starts]].astype(np.int32),
                "spans": pa.array(
                    [
                        compress(spans.take(indices).tobytes())
                        for indices in group_indices
                    ],
                    "binary",
                ),
                "keys": pa.array(packed_keys, "binary"),
            }
        )

    def _settled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield the matches of one group, reading it in chunks of about twice `group_bytes`."""
        pending = []
        for chunk in _batch_by_size(_decompress_blocks(batches), 2 * self.group_bytes):
            matches = [spans for spans, keys in chunk if not keys]
            pending += [
                (spans, self.unpack_keys(keys)) for spans, keys in chunk if keys
            ]
            chunk.clear()
            if pending:
                spans, keys = map(np.concatenate, zip(*pending))
                is_match, is_pending = self.settle(spans, keys)
                matches.append(spans[is_match])
                pending = [(spans[is_pending], keys[is_pending])]
            yield np.concatenate(matches)


def make_spans(doc_id, variant, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    spans = np.empty(len(start), SPAN)
    spans["doc_id"], spans["variant"], spans["start"], spans["end"] = (
        doc_id,
        variant,
        start,
        end,
    )
    return spans


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans by document and merge overlapping or adjacent ones."""
    if not len(spans):
        return spans
    spans = spans.take(np.lexsort((spans["start"], spans["variant"], spans["doc_id"])))
    doc_offsets = np.cumsum(is_run_start(spans["doc_id"], spans["variant"])) << 32
    max_ends = np.maximum.accumulate(doc_offsets + spans["end"])
    run_starts = np.flatnonzero(
        np.append(True, (doc_offsets + spans["start"])[1:] > max_ends[:-1])
    )
    merged = spans.take(run_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], run_starts)
    return merged


def _decompress_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, bytes]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for spans, keys in zip(batch["spans"].to_pylist(), batch["keys"].to_pylist()):
            yield np.frombuffer(decompress(spans), SPAN), (
                decompress(keys) if keys else b""
            )


def _batch_by_size(
    blocks: Iterator[tuple[np.ndarray, bytes]], target_bytes: int
) -> Iterator[list]:
    chunk, chunk_bytes = [], 0
    for spans, keys in blocks:
        chunk.append((spans, keys))
        chunk_bytes += spans.nbytes + len(keys)
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _spans_to_record_batch(spans: np.ndarray) -> pa.RecordBatch:
    doc_starts = np.flatnonzero(is_run_start(spans["doc_id"], spans["variant"]))
    offsets = pa.array(np.append(doc_starts, len(spans)), pa.int32())
    return pa.record_batch(
        {
            "doc_id": spans["doc_id"][doc_starts],
            "variant": spans["variant"][doc_starts],
            "starts": pa.ListArray.from_arrays(offsets, spans["start"].copy()),
            "ends": pa.ListArray.from_arrays(offsets, spans["end"].copy()),
        }
    )
