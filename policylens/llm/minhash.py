"""Compute MinHash sketches of word shingles and compare them in batches.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012), using the variant that computes exact similarity for the remaining candidates.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np

from policylens.llm.words import (
    hash_ngrams,
    assign_ngram_ids,
    hash_words,
    assign_word_ids,
)

BATCH_HASHES = 32

# Number of shingles permuted at a time, to bound memory use for very long texts.
_SHINGLE_BATCH_SIZE = 1024


class MinHasher:
    """Computes sketches that miss a pair at `threshold` with at most `miss_probability`.

    This error budget is split evenly between LSH banding and pruning. Bands are as wide as their
    share allows.
    """

    def __init__(
        self,
        shingle_words: int,
        threshold: float,
        num_hashes: int,
        miss_probability: float,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1 or num_hashes % BATCH_HASHES:
            raise ValueError(
                f"Shingles need a word, the threshold must be above 0 and at most 1, "
                f"and the hashes a multiple of {BATCH_HASHES}."
            )
        valid_widths = [
            width
            for width in range(1, num_hashes + 1)
            if (1 - threshold**width) ** (num_hashes // width) <= miss_probability / 2
        ]
        if not valid_widths:
            raise ValueError("This threshold and miss probability need more hashes.")
        self.shingle_words = shingle_words
        self.threshold = Fraction(str(threshold)).limit_denominator(10**6)
        rng = np.random.default_rng(0)
        width = max(valid_widths)
        self._permutations = rng.integers(0, 2**32, (num_hashes, 1), np.uint32) | 1
        self._band_mix = (
            rng.integers(0, 2**64, (num_hashes // width, width), np.uint64) | 1
        )
        # Signatures store one byte of each minimum, so unequal minima collide once in 256 times.
        match_rate = threshold + (1 - threshold) / 256
        batch_ends = range(BATCH_HASHES, num_hashes + 1, BATCH_HASHES)
        error_budget = miss_probability / 2 / len(batch_ends)
        self.fewest_matches = [
            _fewest_matches(num_compared, match_rate, error_budget)
            for num_compared in batch_ends
        ]

    def shingles(self, text: str) -> np.ndarray:
        """Return the 64-bit hashes of a text's distinct shingles."""
        word_hashes = hash_words(text.encode().lower())
        if not len(word_hashes):
            return word_hashes
        shingle_hashes = hash_ngrams(
            word_hashes, min(self.shingle_words, len(word_hashes))
        )
        return _deduplicate_sorted(np.sort(shingle_hashes))

    def sketch(self, text: str) -> tuple[int, bytes, np.ndarray]:
        """Return a text's distinct shingle count, MinHash signature and LSH band keys."""
        shingles = (self.shingles(text) >> np.uint64(32)).astype(np.uint32)
        if not len(shingles):
            return 0, b"", np.empty(0, np.int64)
        minima = np.full(len(self._permutations), 2**32 - 1, np.uint32)
        for offset in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                self._permutations * shingles[offset : offset + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(minima, permuted.min(axis=1), out=minima)
        bands = (
            minima[: self._band_mix.size].reshape(self._band_mix.shape) * self._band_mix
        )
        return (
            len(shingles),
            minima.astype(np.uint8).tobytes(),
            bands.sum(axis=1).view(np.int64),
        )


class SignatureMatcher:
    """Compares signatures to prune candidate pairs that are unlikely to be similar."""

    def __init__(self, hasher: MinHasher, signatures: Sequence[bytes]):
        matrix = np.frombuffer(b"".join(signatures), np.uint8)
        self._batches = (
            matrix.reshape(len(signatures), -1, BATCH_HASHES).swapaxes(0, 1).copy()
        )
        self._fewest_matches = hasher.fewest_matches

    def __call__(self, doc_index: int, candidates: np.ndarray) -> np.ndarray:
        match_counts = np.zeros(len(candidates), np.int64)
        for batch, min_matches in zip(self._batches, self._fewest_matches):
            is_equal = batch.take(candidates, axis=0) == batch[doc_index]
            match_counts += np.einsum("ij->i", is_equal.view(np.uint8))
            keep_mask = match_counts >= min_matches
            candidates = candidates[keep_mask]
            match_counts = match_counts[keep_mask]
            if not len(candidates):
                break
        return candidates


class ExactJaccardMatcher:
    """Verifies pairs that pass `SignatureMatcher` by the Jaccard similarity of full shingle sets."""

    def __init__(
        self, hasher: MinHasher, signatures: Sequence[bytes], texts: Sequence[str]
    ):
        self._survivors = SignatureMatcher(hasher, signatures)
        self._threshold = hasher.threshold
        self._sets, num_distinct = _build_shingle_sets(texts, hasher.shingle_words)
        self._sizes = np.array([len(shingle_set) for shingle_set in self._sets])
        self._marked = np.zeros(num_distinct, bool)

    def __call__(self, doc_index: int, candidates: np.ndarray) -> np.ndarray:
        candidates = self._survivors(doc_index, candidates)
        if not len(candidates):
            return candidates
        self._marked[self._sets[doc_index]] = True
        is_shared = self._marked.take(
            np.concatenate([self._sets[index] for index in candidates.tolist()])
        )
        self._marked[self._sets[doc_index]] = False
        sizes = self._sizes[candidates]
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        union_sizes = self._sizes[doc_index] + sizes - intersection_sizes
        return candidates[
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        ]


def _fewest_matches(num_compared: int, match_rate: float, error_budget: float) -> int:
    """Return the minimum match count at which P(rate >= `match_rate`) exceeds `error_budget`.

    Under a uniform prior, the rate's posterior after m matches in n = `num_compared` hashes is
    Beta(m + 1, n - m + 1). Its mass above `match_rate` equals the probability of at most m
    successes in n + 1 trials at that rate.
    """
    trials = num_compared + 1
    mismatch_rate = 1 - match_rate
    pmf = (
        comb(trials, m) * match_rate**m * mismatch_rate ** (trials - m)
        for m in range(num_compared)
    )
    return next(
        (m for m, posterior in enumerate(accumulate(pmf)) if posterior > error_budget),
        num_compared,
    )


def _build_shingle_sets(
    texts: Sequence[str], shingle_words: int
) -> tuple[list[np.ndarray], int]:
    """Return each text's distinct shingle IDs, assigned without hashing, and the total ID count."""
    word_ids = assign_word_ids(text.encode().lower() for text in texts)
    # Shift word IDs to start at 1 so that 0 can pad a short text to one full shingle.
    padded_ids = [
        np.append(ids + 1, np.zeros(max(shingle_words - len(ids), 0), np.int64))
        for ids in word_ids
    ]
    ngram_ids = assign_ngram_ids(np.concatenate(padded_ids), shingle_words)
    distinct_ids, shingle_ids = np.unique(ngram_ids, return_inverse=True)
    shingles_per_text = (
        shingle_ids[end - len(words) : end - shingle_words + 1]
        for words, end in zip(padded_ids, accumulate(map(len, padded_ids)))
    )
    return [
        _deduplicate_sorted(np.sort(shingles)) for shingles in shingles_per_text
    ], len(distinct_ids)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
