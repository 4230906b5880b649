"""Benchmark decontamination: exact and fuzzy matching of benchmark items in documents.

An item allowed k word edits is split into k + 1 pieces (non-overlapping n-grams). By the pigeonhole
principle, every match contains at least one piece unchanged. Only the words around these exact hits
are then verified, using the bit-parallel edit distance algorithm of Myers (1999). There are no false
negatives within the maximum edit distance.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from policylens.llm.corpus import doc_id, materialize, clean_text
from policylens.llm.tasks import map_text_chunks, cache_per_worker
from policylens.llm.words import extend_hashes, hash_ngrams
from policylens.operators.frames import union_all

ERROR_RATE = 0.2
MIN_WORDS = 5
BLOCK_BYTES = 2**22

_WORD_RE = re.compile(r"[^\W_]+")
_FILTER_SIZE = 2**22


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair of document row and `benchmark` item (`item_id`, `text`).

    Words are runs of letters and digits, compared case-insensitively. An item matches if its
    word-level edit distance to a passage is at most `error_rate` times its word count, rounded down.
    The output columns are `doc_id`, `text_hash` (which distinguishes texts with the same doc_id),
    `item_id`, `distance` and `end_word` (the end offset of the first best-matching passage).

    The benchmark is sent to tasks in blocks of about `block_bytes`. Each block takes one scan of
    the documents, which are not shuffled. Items shorter than `min_words` words, including null and
    empty ones, are skipped because they would match by chance. Items are deduplicated. Each document
    is searched independently and in full, regardless of its doc_id. Other columns are ignored.
    """
    match_cols = _iter_block_match_columns(
        benchmark, error_rate, min_words, block_bytes
    )
    return union_all(_materialize_leaks(docs, match_col) for match_col in match_cols)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return `doc_id`, `contaminated`, sorted `item_ids` and `min_distance` for each input row.

    Uncontaminated rows, including those with null or empty text, have no items and a null distance.
    See `find_leaks` for the options and other edge cases. Only ids and hashes are shuffled.
    """
    leaks = find_leaks(docs, benchmark, **options).groupBy(
        _row_join_key(col("text_hash"))
    )
    leaks = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("min_distance"),
    )
    doc_keys = docs.select(_row_join_key(_text_hash()))
    return doc_keys.join(leaks, "identity", "left").select(
        "identity.doc_id",
        col("min_distance").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "min_distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows that `find_leaks` would match, preserving all columns.

    The first benchmark block is applied as a single-pass filter with no shuffle, regardless of how
    many rows match. Matches from any remaining blocks are removed with one anti join.
    """
    match_cols = _iter_block_match_columns(benchmark, **options)
    filtered_docs = docs.filter(size(next(match_cols)) == 0)
    if remaining_leaks := [
        _materialize_leaks(docs, match_col) for match_col in match_cols
    ]:
        leak_keys = (
            union_all(remaining_leaks)
            .select(_row_join_key(col("text_hash")))
            .distinct()
        )
        return filtered_docs.join(
            leak_keys, _row_join_key(_text_hash()) == leak_keys["identity"], "left_anti"
        )
    return filtered_docs


def _iter_block_match_columns(
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[Column]:
    """Lazily build one column per benchmark block, listing that block's matches in a row's text."""
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_words at least 1."
        )
    items = benchmark.select(
        col("item_id").cast("long"), clean_text().alias("text")
    ).distinct()
    num_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1

    def build_match_column(block_id: int) -> Column:
        block_df = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        block_items = [tuple(item) for item in block_df.collect()]
        get_index = cache_per_worker(
            items.sparkSession, lambda: _PieceIndex(block_items, error_rate, min_words)
        )
        return map_text_chunks(
            lambda texts: list(map(get_index().search, texts)),
            "array<struct<item_id long, distance long, end_word long>>",
            clean_text(),
        )

    return map(build_match_column, range(num_blocks))


def _materialize_leaks(docs: DataFrame, match_col: Column) -> DataFrame:
    return materialize(docs.select(doc_id(), _text_hash(), inline(match_col)))


def _text_hash() -> Column:
    return xxhash64(clean_text()).alias("text_hash")


def _row_join_key(text_hash: Column) -> Column:
    """Build a null-safe join key from doc_id and the text hash. Structs with null fields can match."""
    return struct(doc_id(), text_hash).alias("identity")


class _PieceIndex:
    """Inverted index of one benchmark block's pieces. Word ids start at 1; unknown words map to 0."""

    def __init__(
        self, items: Sequence[tuple[int, str]], error_rate: float, min_words: int
    ):
        self._numbers: dict[str, int] = {}
        self._items: list[tuple[int, list[int], int]] = []
        self._pieces: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        self._may_be_piece = np.zeros(_FILTER_SIZE, bool)
        for item_id, text in items:
            word_ids = [
                self._numbers.setdefault(w, len(self._numbers) + 1)
                for w in _split_normalized_words(text)
            ]
            if len(word_ids) >= min_words:
                self._add(
                    item_id, word_ids, int(len(word_ids) * Fraction(str(error_rate)))
                )
        self._lengths = set(map(len, self._pieces))

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """Return `(item_id, distance, end_word)` for each item found in the text."""
        word_ids = np.fromiter(
            map(self._numbers.get, _split_normalized_words(text), repeat(0)), np.uint64
        )
        matches = []
        for item_idx, starts in self._likely_starts(word_ids).items():
            item_id, pattern, max_edits = self._items[item_idx]
            best = (max_edits + 1, 0)
            for start, stop in _merge_ranges(
                starts, max_edits, len(pattern) + max_edits
            ):
                distance, end = find_closest_passage(
                    pattern, word_ids[start:stop].tolist()
                )
                best = min(best, (distance, start + end))
            if best[0] <= max_edits:
                matches.append((item_id, *best))
        return matches

    def _add(self, item_id: int, word_ids: list[int], max_edits: int) -> None:
        boundaries = [
            len(word_ids) * i // (max_edits + 1) for i in range(max_edits + 2)
        ]
        for start, end in pairwise(boundaries):
            self._pieces[tuple(word_ids[start:end])].append((len(self._items), start))
            piece_hash = hash_ngrams(
                np.array(word_ids[start:end], np.uint64), end - start
            )
            self._may_be_piece[piece_hash % _FILTER_SIZE] = True
        self._items.append((item_id, word_ids, max_edits))

    def _likely_starts(self, word_ids: np.ndarray) -> dict[int, set[int]]:
        """Return candidate start offsets, assuming no edits, for each item with a matching piece."""
        starts = defaultdict(set)
        hashes = np.zeros(len(word_ids) + 1, np.uint64)
        for length in range(1, min(max(self._lengths, default=0), len(word_ids)) + 1):
            hashes = extend_hashes(hashes[:-1], word_ids[length - 1 :])
            if length in self._lengths:
                for pos in np.flatnonzero(
                    self._may_be_piece[hashes % _FILTER_SIZE]
                ).tolist():
                    piece = tuple(word_ids[pos : pos + length].tolist())
                    for item_idx, offset in self._pieces.get(piece, ()):
                        starts[item_idx].add(pos - offset)
        return starts


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to a passage of `text`, and its end offset.

    Ties go to the earliest end. Each column of the edit distance matrix is stored as two bit
    vectors, marking the rows with positive and negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_plus = full_mask
    vert_minus = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_plus) + vert_plus) ^ vert_plus)
            | match_mask
            | vert_minus
        )
        horiz_plus = vert_minus | ~(diag_zero | vert_plus)
        horiz_minus = vert_plus & diag_zero
        distance += (horiz_plus >> last_row & 1) - (horiz_minus >> last_row & 1)
        vert_plus = (horiz_minus << 1 | ~(diag_zero | horiz_plus << 1)) & full_mask
        vert_minus = horiz_plus << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _split_normalized_words(text: str) -> list[str]:
    return _WORD_RE.findall(unicodedata.normalize("NFKC", text).casefold())


def _merge_ranges(
    starts: set[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield the ranges around each start offset, merging any that overlap."""
    sorted_starts = sorted(starts)
    first_start = sorted_starts[0]
    for start, next_start in pairwise([*sorted_starts, None]):
        if next_start is None or next_start - before > start + after:
            yield max(first_start - before, 0), start + after
            first_start = next_start
