"""Vectorized deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 2004).

Multikey quicksort orders suffixes by their first few bytes. Groups that remain tied share long
prefixes, which make quicksort slow, so blind tries sort them by skipping directly to the bytes
where they differ. Each iteration processes all unresolved groups at once.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loanloom.llm.arrays import find_equal_runs, sizes_to_offsets

SHALLOW_DEPTH = 16
_SYMBOL_BYTES = 8


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank suffixes by bucket number, then by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Ties share the minimum rank, so
    ``starts[argsort(ranks)]`` is the suffix array.
    """
    shallow_depth = min(SHALLOW_DEPTH, depth - depth % _SYMBOL_BYTES)
    ranks = _multikey_quicksort(data, starts, buckets, shallow_depth)
    if shallow_depth < depth and len(starts):
        tails = sliding_window_view(data[shallow_depth:], depth - shallow_depth)
        _blind_trie_sort(tails, starts, ranks)
    return ranks


def _multikey_quicksort(data, starts, buckets, depth: int) -> np.ndarray:
    """Partition each group around a pivot; only the equal partition advances to the next symbol."""
    padded = np.concatenate([data, np.zeros(_SYMBOL_BYTES, np.uint8)])
    symbols = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    group_rank = sizes_to_offsets(np.bincount(buckets))[:-1]
    group_depth = np.zeros_like(group_rank)
    ranks = group_rank[buckets]
    # Randomize the order so that the last suffix of each group is a random pivot.
    active = np.random.default_rng(0).permutation(len(starts) if depth else 0)
    group, position = buckets[active], starts[active]
    while len(active):
        keys = symbols[position + group_depth[group]]
        pivots = np.empty(len(group_rank), np.uint64)
        pivots[group] = keys
        pivot = pivots[group]
        partition = 3 * group + (keys >= pivot) + (keys > pivot)

        sizes = np.bincount(partition, minlength=3 * len(group_rank)).reshape(-1, 3)
        partition_rank = (group_rank[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        partition_depth = (group_depth[:, None] + [0, _SYMBOL_BYTES, 0]).ravel()
        ranks[active] = partition_rank[partition]

        is_unresolved = (sizes.ravel() > 1) & (partition_depth < depth)
        remaining = np.flatnonzero(is_unresolved[partition])
        active = active[remaining]
        position = position[remaining]
        group = (np.cumsum(is_unresolved) - 1)[partition[remaining]]
        group_rank = partition_rank[is_unresolved]
        group_depth = partition_depth[is_unresolved]
    return ranks


def _blind_trie_sort(tails: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> None:
    """Refine tied ranks in place by the leaf order of a trie of only skips and branching bytes.

    The tries are built one root-to-leaf path at a time. Each suffix is compared with a single leaf
    of its subtrie to find the node where it diverges from that leaf's path and the byte on its
    edge. Suffixes that diverge on the same edge form the next subtrie.
    """
    active = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    leaves = np.empty_like(ranks)
    while len(active):
        subtrie = ranks[active]
        row = np.arange(len(active))
        leaves[subtrie] = active
        suffix = tails[starts[active]]
        leaf = tails[starts[leaves[subtrie]]]
        skip = (suffix != leaf).argmax(axis=1)
        branch_byte = suffix[row, skip].astype(np.int64)
        side = np.sign(branch_byte - leaf[row, skip])
        # Sort order: smaller branches top-down, then the leaf, then larger branches bottom-up.
        edge = side * (tails.shape[1] - skip) * 256 + branch_byte

        order = np.lexsort((edge, subtrie))
        active, subtrie = active[order], subtrie[order]
        edge_starts, edge_sizes = find_equal_runs(subtrie, edge[order])
        ranks[active] += np.repeat(edge_starts, edge_sizes) - np.repeat(
            *find_equal_runs(subtrie)
        )
        active = active[(side[order] != 0) & np.repeat(edge_sizes > 1, edge_sizes)]
