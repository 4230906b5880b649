"""Exact substring deduplication across documents, using prefix-partitioned suffix trees.

1. A prefilter skips windows that cannot be duplicates because they contain a shorter n-gram found
   in no other document. It has no false negatives and only selects candidates.
2. The remaining suffixes are counted by prefix. Each prefix is extended word by word until its
   subtree is small, and subtrees are assigned to groups that fit in a task's memory.
3. Each group's tree is built on the actual words, down to a depth of one window. Under a node at
   that depth, every leaf outside the earliest document marks the start of a repeat.
4. Repeats that start at adjacent words are merged into the maximal repeats of each document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, zip_with

from policylens.llm.corpus import select_id_and_text, materialize, working_tables
from policylens.llm.span_exchange import BLOCK_SCHEMA, SpanExchange, make_spans
from policylens.llm.suffix_tree import PrefixPlan, count_prefixes, find_deep_nodes
from policylens.llm.tasks import iter_text_chunks
from policylens.llm.words import enumerate_runs, hash_ngrams, is_run_start, hash_words

WINDOW_WORDS = 13
GROUP_BYTES = 2**24

# Maximum counters per prefix length. Bounds the size of the plan sent to every task.
_MAX_COUNTERS = 2**18
# Number of counters packed into each shuffled row.
_ROW_COUNTERS = 2**12

# Longer passages are split into overlapping rows to limit the number of suffixes per chunk.
_PASSAGE_WINDOWS = 2**16

_PASSAGE_SCHEMA = "doc_id long, variant int, first_word int, text string"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, starts array<int>, ends array<int>"


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller doc_id.

    Returns one row per input row: `doc_id`, `text` (remaining words joined by single spaces),
    `n_words`, `n_removed` and `repeats` (removed spans as word offsets, end exclusive). Windows are
    matched exactly against the original input. `group_bytes` is the size of one task's suffixes.

    Null and empty texts have no words, and nothing is removed from a text shorter than the window.
    Repeats within a document, or between rows that share a doc_id, are not removed. Rows with a
    null doc_id are returned but excluded from matching. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("The window must hold at least one word.")
    keyed_docs = select_id_and_text(docs).withColumn("variant", F.hash("text"))
    with working_tables(docs.sparkSession) as persist:
        passages = persist(
            _find_candidate_passages(
                keyed_docs.filter(col("doc_id").isNotNull()), window, group_bytes
            )
        )
        repeats = materialize(_find_maximal_repeats(passages, window, group_bytes))
    deduplicated = keyed_docs.join(repeats, ["doc_id", "variant"], "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )
    spans = zip_with(
        "starts",
        "ends",
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return deduplicated.withColumn("repeats", spans).drop("starts", "ends")


@dataclass(frozen=True)
class _Windows:
    """A chunk's sliding windows: each one's `row`, offset in it (`place`) and start in `words`."""

    words: np.ndarray
    row: np.ndarray
    place: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(texts: list[bytes], window: int) -> "_Windows":
        word_hashes = [hash_words(text) for text in texts]
        lengths = np.array([len(hashes) for hashes in word_hashes])
        row_indices, word_offsets = enumerate_runs(np.maximum(lengths - window + 1, 0))
        starts = (np.cumsum(lengths) - lengths)[row_indices] + word_offsets
        return _Windows(np.concatenate(word_hashes), row_indices, word_offsets, starts)


def _to_utf8_bytes(chunk: pa.RecordBatch) -> list[bytes]:
    return chunk["text"].cast(pa.large_binary()).to_pylist()


def _make_chunk_spans(
    chunk: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
):
    return make_spans(
        chunk["doc_id"].to_numpy()[row_indices],
        chunk["variant"].to_numpy()[row_indices],
        starts,
        ends,
    )


def _estimate_group_count(
    df: DataFrame, expansion_factor: int, group_bytes: int
) -> int:
    """Estimate the groups needed for the expanded text size, at least one per shuffle partition."""
    text_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, expansion_factor * text_bytes // group_bytes + 1)


def _find_candidate_passages(
    docs: DataFrame, window: int, group_bytes: int
) -> DataFrame:
    """Return passages covering every window shared between documents, with few false positives.

    A window's signature is the minimum hash of its shorter n-grams (a minimizer). Equal windows
    have equal signatures, as do most adjacent ones, so there are far fewer signatures than windows.
    """
    ngram_size = max(1, window * 2 // 3)
    exchange = SpanExchange(
        _estimate_group_count(docs, 2, group_bytes),
        group_bytes,
        _find_shared_signatures,
        np.ndarray.tobytes,
        lambda packed: np.frombuffer(packed, np.uint64),
    )

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            windows = _Windows.of(_to_utf8_bytes(chunk), window)
            if not len(windows.starts):
                continue
            hashes = hash_ngrams(windows.words, ngram_size)
            for _ in range(window - ngram_size):
                hashes = np.minimum(hashes[:-1], hashes[1:])
            signatures = hashes[windows.starts]
            run_first = np.flatnonzero(is_run_start(windows.row, signatures))
            run_last = np.append(run_first[1:], len(signatures)) - 1
            spans = _make_chunk_spans(
                chunk,
                windows.row[run_first],
                windows.place[run_first],
                windows.place[run_last] + window,
            )
            signatures = signatures[run_first]
            is_shared, needs_shuffle = _find_shared_signatures(spans, signatures)
            yield exchange.send_matches(spans[is_shared])
            yield exchange.send(
                spans[needs_shuffle],
                signatures[needs_shuffle],
                signatures[needs_shuffle],
            )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            row_indices, passage_starts, texts = [], [], []
            for row_index, (words, spans) in enumerate(_iter_words_and_spans(chunk)):
                for start, end in spans:
                    for passage_start in range(
                        start, end - window + 1, _PASSAGE_WINDOWS
                    ):
                        passage_end = min(
                            end, passage_start + _PASSAGE_WINDOWS + window - 1
                        )
                        row_indices.append(row_index)
                        passage_starts.append(passage_start)
                        texts.append(b" ".join(words[passage_start:passage_end]))
            passages = chunk.select(["doc_id", "variant"]).take(row_indices)
            passages = passages.append_column(
                "first_word", pa.array(passage_starts, pa.int32())
            )
            yield passages.append_column("text", pa.array(texts, pa.string()))

    candidate_spans = exchange.matches(docs.mapInArrow(emit_signatures, BLOCK_SCHEMA))
    return docs.join(candidate_spans, ["doc_id", "variant"]).mapInArrow(
        extract_passages, _PASSAGE_SCHEMA
    )


def _find_shared_signatures(
    spans: np.ndarray, signatures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of spans whose signature occurs in multiple documents, and of spans to retain.

    All unmatched spans are retained, along with one representative of each shared signature.
    """
    order = np.argsort(signatures)
    is_first = is_run_start(signatures[order])
    run_starts = np.flatnonzero(is_first)
    doc_ids = spans["doc_id"][order]
    in_multiple_docs = np.minimum.reduceat(doc_ids, run_starts) != np.maximum.reduceat(
        doc_ids, run_starts
    )
    is_shared = np.empty(len(spans), bool)
    is_shared[order] = in_multiple_docs[np.cumsum(is_first) - 1]
    is_retained = ~is_shared
    is_retained[order[run_starts]] = True
    return is_shared, is_retained


def _plan_prefixes(passages: DataFrame, window: int, n_groups: int) -> PrefixPlan:
    """Count suffixes by prefix and flag prefixes that exceed an eighth of a group as hot."""
    n_buckets = min(
        max(2 ** (32 * n_groups).bit_length(), _ROW_COUNTERS), _MAX_COUNTERS
    )
    schema = "row long, counts binary"

    def serialize_counts(row_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"row": row_ids, "counts": [row.tobytes() for row in counts]}
        )

    def deserialize_counts(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return np.stack(
            [np.frombuffer(row, np.int64) for row in rows["counts"].to_pylist()]
        )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((window, n_buckets), np.int64)
        for chunk in iter_text_chunks(batches):
            windows = _Windows.of(_to_utf8_bytes(chunk), window)
            counts += count_prefixes(windows.words, windows.starts, window, n_buckets)
        yield serialize_counts(
            np.arange(counts.size // _ROW_COUNTERS), counts.reshape(-1, _ROW_COUNTERS)
        )

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += deserialize_counts(batch).sum(axis=0, keepdims=True)
        yield serialize_counts(batch["row"][:1], total)

    partial_counts = passages.select("text").mapInArrow(compute_partial_counts, schema)
    totals = partial_counts.groupBy("row").applyInArrow(sum_counts, schema).toArrow()
    counts = deserialize_counts(totals.sort_by("row")).reshape(window, n_buckets)
    return PrefixPlan(counts > counts[0].sum() / (8 * n_groups))


def _find_maximal_repeats(
    passages: DataFrame, window: int, group_bytes: int
) -> DataFrame:
    exchange = SpanExchange(
        _estimate_group_count(passages, window, group_bytes),
        group_bytes,
        _flag_duplicate_suffixes,
        b"\n".join,
        lambda packed: np.array(packed.split(b"\n"), object),
    )
    plan = _plan_prefixes(passages, window, exchange.groups)

    def emit_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = _to_utf8_bytes(chunk)
            windows = _Windows.of(texts, window)
            starts = chunk["first_word"].to_numpy()[windows.row] + windows.place
            spans = _make_chunk_spans(chunk, windows.row, starts, starts + window)
            suffixes = _get_leading_words(b" ".join(texts), windows.starts, window)
            subtree_keys, hot_indices = plan.subtrees(windows.words, windows.starts)
            needs_shuffle = np.ones(len(spans), bool)
            if len(hot_indices):
                needs_shuffle[hot_indices] = _flag_duplicate_suffixes(
                    spans[hot_indices], suffixes[hot_indices]
                )[1]
                yield exchange.send_matches(spans[~needs_shuffle])
            yield exchange.send(
                spans[needs_shuffle],
                suffixes[needs_shuffle],
                subtree_keys[needs_shuffle],
            )

    return exchange.matches(passages.mapInArrow(emit_suffixes, BLOCK_SCHEMA))


def _get_leading_words(text: bytes, starts: np.ndarray, n_words: int) -> np.ndarray:
    """Return the `n_words` words beginning at each given word offset of a space-delimited text."""
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
    delimiters = np.concatenate([[-1], spaces, [len(text)]])
    bounds = zip(
        (delimiters[starts] + 1).tolist(), delimiters[starts + n_words].tolist()
    )
    return np.array([text[start:end] for start, end in bounds], object)


def _flag_duplicate_suffixes(
    spans: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the suffixes that also occur in an earlier document, and its complement."""
    words = pc.split_pattern(pa.array(suffixes, pa.large_binary()), b" ").flatten()
    word_ids = words.dictionary_encode().indices.to_numpy().reshape(len(suffixes), -1)
    leaves, node_starts = find_deep_nodes(word_ids)
    doc_ids = spans["doc_id"][leaves]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, node_starts),
        np.diff(node_starts, append=len(leaves)),
    )
    is_duplicate = np.zeros(len(spans), bool)
    is_duplicate[leaves] = doc_ids > min_doc_ids
    return is_duplicate, ~is_duplicate


def _iter_words_and_spans(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[list[bytes], list[tuple[int, int]]]]:
    starts = chunk["starts"].to_pylist()
    ends = chunk["ends"].to_pylist()
    for text, span_starts, span_ends in zip(_to_utf8_bytes(chunk), starts, ends):
        yield text.split(), list(zip(span_starts or (), span_ends or ()))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts, word_counts, retained_counts = [], [], []
        for words, spans in _iter_words_and_spans(chunk):
            bounds = [0, *(bound for span in spans for bound in span), len(words)]
            retained_runs = [
                words[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            ]
            texts.append(b" ".join(b" ".join(run) for run in retained_runs if run))
            word_counts.append(len(words))
            retained_counts.append(sum(map(len, retained_runs)))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(texts, pa.string()),
                "n_words": np.array(word_counts),
                "n_removed": np.subtract(word_counts, retained_counts),
                "starts": chunk["starts"].fill_null([]),
                "ends": chunk["ends"].fill_null([]),
            }
        )
