"""Shingling, tensored MinHash keys, and exact Jaccard comparison within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loanloom.llm.arrays import (
    RangeHasher,
    find_equal_runs,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from loanloom.llm.words import hash_words


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH candidate generation for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. Each text has ``n_halves`` left and ``n_halves``
    right half keys of ``half_rows`` minhashes each, and every left-right pair is an LSH table key
    (Christiani, SISAP 2019). With the defaults, 72 minhashes cover 144 tables, where standard
    banding needs 864. The false negative rate is 0.0004 at similarity 0.8 and 0.00002 at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    n_halves: int = 12
    half_rows: int = 3

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text.

        A text shorter than ``shingle_words`` has one shingle, and a text without words has none.
        """
        word_hashes, n_words = hash_words(texts)
        widths = np.clip(n_words, 1, self.shingle_words)
        counts = n_words - widths + 1
        starts = concat_ranges(sizes_to_offsets(n_words)[:-1], counts)
        text_ids = parent_indices(counts)
        shingles = RangeHasher(word_hashes).hashes(starts, starts + widths[text_ids])
        for text_shingles in np.split(shingles, np.cumsum(counts)):
            text_shingles.sort()
        distinct, _ = find_equal_runs(text_ids, shingles)
        return shingles[distinct], np.bincount(text_ids[distinct], minlength=len(texts))

    def half_keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one row per set: left half keys (even values), then right half keys (odd)."""
        values = shingles.astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        seeds = np.arange(1, 2 * self.n_halves * self.half_rows + 1, dtype=np.uint64)
        multipliers = mix64(seeds).astype(np.uint32) | 1
        minhashes = np.array(
            [np.minimum.reduceat(values * m, starts) for m in multipliers]
        )

        slots = np.arange(2 * self.n_halves, dtype=np.uint64)[:, None]
        keys = mix64(slots)
        for row in np.split(minhashes, self.half_rows):
            keys = mix64(keys + row)
        halves = np.zeros((len(sizes), len(slots)), np.uint64)
        halves[sizes > 0] = (keys << 1 | (slots >= self.n_halves)).T
        return halves

    def merge_similar(
        self, shingles: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ):
        """Return the smallest label in each set's connected component of similar sets.

        Sets with equal labels are treated as already connected. The first set is compared with all
        others, and sets in its component are then skipped, so a cluster of duplicates costs one
        comparison per member. Sets with too few shared shingles to reach the threshold are also
        skipped.
        """
        _, shingle_ids, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        shingle_ids = shingle_ids[is_shared]
        set_ids = parent_indices(sizes)[is_shared]
        n_shared = np.bincount(set_ids, minlength=len(sizes))
        offsets = sizes_to_offsets(n_shared)
        labels = labels.copy()
        for i in np.flatnonzero(100 * n_shared >= self.percent * sizes):
            if i and labels[i] == labels[0]:
                continue
            in_current_set = np.zeros(len(counts), bool)
            in_current_set[shingle_ids[offsets[i] : offsets[i + 1]]] = True
            overlap = np.bincount(
                set_ids[in_current_set[shingle_ids]], minlength=len(sizes)
            )
            overlap[i] = sizes[i]
            matched_labels = labels[
                100 * overlap >= self.percent * (sizes + sizes[i] - overlap)
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels
