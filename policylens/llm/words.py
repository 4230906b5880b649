"""NumPy utilities for hashing and encoding words and n-grams.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return, matching the behavior of `bytes.split` on UTF-8.
"""

from collections.abc import Iterable
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd multiplier that mixes low bits into high bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def assign_word_ids(texts: Iterable[bytes]) -> list[np.ndarray]:
    """Encode each text as collision-free word IDs, using one vocabulary for all texts."""
    get_or_assign_id = {}.setdefault
    id_counter = count()
    return [
        np.fromiter(map(get_or_assign_id, text.split(), id_counter), np.int64)
        for text in texts
    ]


def extend_hashes(prefix_hashes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending its next word."""
    mixed = (prefix_hashes + next_words) * HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` words."""
    hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes = extend_hashes(hashes, word_hashes[offset : offset + len(hashes)])
    return hashes


def assign_ngram_ids(word_ids: np.ndarray, length: int) -> np.ndarray:
    """Assign a collision-free ID to every n-gram of `length` words. Equal n-grams share an ID."""
    ngram_ids = np.zeros(max(len(word_ids) - length + 1, 0), np.int64)
    base, bound = int(word_ids.max(initial=0)) + 1, 1
    for offset in range(length):
        if bound * base >= 2**63:
            ngram_ids, bound = np.unique(ngram_ids, return_inverse=True)[1], len(
                ngram_ids
            )
        ngram_ids = ngram_ids * base + word_ids[offset : offset + len(ngram_ids)]
        bound = bound * base
    return ngram_ids


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - (np.cumsum(lengths) - lengths)[run_ids]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start
