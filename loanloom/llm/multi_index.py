"""Learned binary codes and multi-index hashing over a single shard of codes.

The codes are the signs of rotated principal components (Gong and Lazebnik, CVPR 2011). Two codes
that differ in fewer than m * (s + 1) bits differ in at most s bits in one of m substrings, so
probing m small tables finds every code within a Hamming radius (Norouzi et al., CVPR 2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from loanloom.llm.arrays import sizes_to_offsets, concat_ranges
from loanloom.llm.vectors import principal_axes

CODE_BITS = 64
_ROTATION_STEPS = 30


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes unit vectors as 64-bit codes."""

    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "BinaryCoder":
        """Fit by iterative quantization (ITQ), alternately updating the signs and the rotation."""
        mean, axes = principal_axes(sample)
        axes = axes[:, :CODE_BITS]
        components = (sample - mean) @ axes
        target = np.random.default_rng(0).normal(size=(axes.shape[1], CODE_BITS))
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vt
            # Adding the rotation keeps it stable along directions that the sample does not span.
            target = components.T @ np.sign(components @ rotation) + rotation
        return cls(mean, axes @ rotation)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one unsigned 64-bit code per row."""
        bits = (unit_vectors - self.mean) @ self.projection > 0
        return np.packbits(bits, axis=1).view(np.uint64).ravel()

    def radius(
        self, unit_vector: np.ndarray, min_cosine: float, n_stddevs: float
    ) -> int:
        """Return a Hamming radius very likely to cover all vectors with cosine >= ``min_cosine``.

        Each bit differs with probability angle / pi, where the angle is measured at the mean.
        """
        chord = math.sqrt(max(2 - 2 * min_cosine, 0))
        diameter = 2 * np.linalg.norm(unit_vector - self.mean)
        flip_prob = 2 * math.asin(chord / diameter) / math.pi if chord < diameter else 1
        stddev = math.sqrt(CODE_BITS * flip_prob * (1 - flip_prob))
        return math.ceil(CODE_BITS * flip_prob + n_stddevs * stddev)


class _SubstringTable:
    def __init__(self, codes: np.ndarray, low_bit: int, high_bit: int):
        self._shift = low_bit
        self._n_keys = 1 << (high_bit - low_bit)
        keys = ((codes >> low_bit) % self._n_keys).astype(np.int64)
        self._rows = np.argsort(keys, kind="stable")
        self._sizes = np.bincount(keys, minlength=self._n_keys)
        self._starts = sizes_to_offsets(self._sizes)
        popcounts = np.bitwise_count(np.arange(self._n_keys))
        self._flips = [
            np.flatnonzero(popcounts == distance) for distance in range(CODE_BITS + 1)
        ]

    def probe(self, code: int, distance: int) -> np.ndarray:
        """Return rows whose substring differs from ``code``'s in exactly ``distance`` bits."""
        keys = (code >> self._shift) % self._n_keys ^ self._flips[distance]
        return self._rows[concat_ranges(self._starts[keys], self._sizes[keys])]


class MultiIndex:
    """Hash tables on substrings of the codes, each with about as many keys as there are codes."""

    def __init__(self, codes: np.ndarray):
        n_tables = math.ceil(CODE_BITS / math.log2(max(len(codes), 16)))
        bounds = [CODE_BITS * i // n_tables for i in range(n_tables + 1)]
        self._codes = codes
        self._tables = [
            _SubstringTable(codes, low, high) for low, high in pairwise(bounds)
        ]

    def rings(self, code: int) -> Iterator[np.ndarray]:
        """Yield all rows at Hamming distance 0 from ``code``, then all at distance 1, and so on.

        Each additional distance costs one probe: of the next table, or with one more bit flipped.
        """
        seen = np.zeros(len(self._codes), bool)
        candidates = np.zeros(0, np.int64)
        distances = np.zeros(0, np.uint8)
        for radius in range(CODE_BITS + 1):
            n_flips, table_idx = divmod(radius, len(self._tables))
            rows = self._tables[table_idx].probe(code, n_flips)
            rows = rows[~seen[rows]]
            seen[rows] = True
            candidates = np.concatenate([candidates, rows])
            distances = np.concatenate(
                [distances, np.bitwise_count(self._codes[rows] ^ code)]
            )
            yield candidates[distances == radius]
