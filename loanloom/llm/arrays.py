"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array."""

import numpy as np

# SplitMix64 constants: the odd increment and the two multipliers.
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each segment, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return offsets.cumsum()


def parent_indices(sizes) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts, sizes) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for all segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(sizes)


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of True within segments; return starts, exclusive ends and counts per segment."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def lookup_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching keys in ``keys`` and ``sorted_keys``, respectively."""
    positions = np.searchsorted(sorted_keys, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matched_indices = in_bounds[sorted_keys[positions[in_bounds]] == keys[in_bounds]]
    return matched_indices, positions[matched_indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 mix with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MULTIPLIERS[1])
    return values ^ (values >> 31)


class RangeHasher:
    """Compute 64-bit polynomial hashes over ranges of unsigned symbols using prefix sums."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.broadcast_to(np.uint64(_BASE), len(symbols) + 1))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers[:-1] * symbols, out=self._sums[1:])
        self._inverse_powers = powers[::-1] * np.uint64(pow(_BASE, -len(powers), 2**64))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a well-mixed hash for each ``[start, end)`` range."""
        sums = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        return mix64(sums + (ends - starts).astype(np.uint64))

    def rolling(self, window_size: int) -> np.ndarray:
        """Hash each sliding window. Cheaper than ``hashes``, but only high bits are well mixed."""
        return (
            self._sums[window_size:] - self._sums[:-window_size]
        ) * self._inverse_powers[:-window_size]
