"""Prefix partitioning and subtree construction for a word-level suffix tree.

The algorithm follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction
for Very Long Strings" (2011): a prefix is extended until its suffixes fit in memory, and each
subtree is then built top down, reading more symbols per step as fewer suffixes remain unresolved.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from policylens.llm.words import extend_hashes, is_run_start


def find_deep_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the full-depth internal nodes, i.e. groups of identical rows in a matrix of word ids.

    Returns the row indices of the leaves under those nodes, in tree order, and the offset in that
    array of each node's first leaf. A suffix that becomes unique at a shallower depth is pruned
    there, and the rest of it is never read.
    """
    leaves = np.arange(len(suffixes))
    node_ids = np.zeros(len(suffixes), np.int64)
    word_bits = max(int(suffixes.max(initial=0)).bit_length(), 1)
    depth = 0
    while depth < suffixes.shape[1] and len(leaves):
        words_per_step = (63 - int(node_ids[-1]).bit_length()) // word_bits
        edge_keys = node_ids
        for word_ids in suffixes[leaves, depth : depth + words_per_step].T:
            edge_keys = edge_keys << word_bits | word_ids
        order = np.argsort(edge_keys)
        is_child_start = is_run_start(edge_keys[order])
        has_sibling = ~(is_child_start & np.append(is_child_start[1:], True))
        leaves = leaves[order[has_sibling]]
        node_ids = np.cumsum(is_child_start[has_sibling])
        depth += words_per_step
    return leaves, np.flatnonzero(is_run_start(node_ids))


def _iter_prefix_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    prefix_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(depth):
        prefix_hashes = extend_hashes(prefix_hashes, word_hashes[starts + offset])
        yield prefix_hashes


def count_prefixes(
    word_hashes: np.ndarray, starts: np.ndarray, depth: int, n_buckets: int
) -> np.ndarray:
    """Count suffixes by prefix length and prefix hash bucket. `n_buckets` must be a power of 2."""
    buckets_by_depth = (
        hashes.view(np.int64) & (n_buckets - 1)
        for hashes in _iter_prefix_hashes(word_hashes, starts, depth)
    )
    return np.stack(
        [np.bincount(buckets, minlength=n_buckets) for buckets in buckets_by_depth]
    )


@dataclass(frozen=True)
class PrefixPlan:
    """A mask of the hot `count_prefixes` buckets: those with too many suffixes for one subtree.

    Hash collisions can only overestimate a prefix's frequency. That extends the prefix needlessly
    but never separates equal suffixes, so the plan can have a fixed size on any corpus.
    """

    crowded: np.ndarray

    def subtrees(
        self, word_hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest non-hot prefix hash, and the indices of those with none."""
        prefix_hashes = np.zeros(len(starts), np.uint64)
        hot_indices = np.arange(len(starts))
        for offset, is_hot in enumerate(self.crowded):
            extended_hashes = extend_hashes(
                prefix_hashes[hot_indices], word_hashes[starts[hot_indices] + offset]
            )
            prefix_hashes[hot_indices] = extended_hashes
            hot_indices = hot_indices[
                is_hot[extended_hashes.view(np.int64) & (len(is_hot) - 1)]
            ]
        return prefix_hashes, hot_indices
