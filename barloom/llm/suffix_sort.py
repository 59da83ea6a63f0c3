"""Sort suffixes by comparing hashes instead of bytes.

Polynomial prefix hashes test two substrings for equality in constant time. Binary search with that
test finds the longest common prefix (LCP) of two suffixes, and the next byte determines their
order, so a comparison takes logarithmic time. A bottom-up merge sort vectorises the comparisons at
each level. Hashes may collide, so the final order is verified against the bytes and the sort is
retried with a new base on failure. The result is always exact.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barloom.llm.arrays import expand_segments

# A prime small enough that twice its square fits in an int64.
MODULUS = (1 << 31) - 1
_VERIFIED_BYTES = 1 << 20


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``data``, with a random base derived from ``seed``."""

    def __init__(self, data: np.ndarray, seed: int, modulus: int) -> None:
        base = int(np.random.default_rng(seed).integers(2, modulus - 1))
        powers = np.ones(1, np.int64)
        while len(powers) <= len(data):
            low_powers = powers[: len(data) + 1 - len(powers)]
            powers = np.append(
                powers, low_powers * pow(base, len(powers), modulus) % modulus
            )
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(powers[:-1] * data % modulus, out=sums[1:])
        self._sums = (sums % modulus).astype(np.int32)
        self._powers = powers.astype(np.int32)
        self._modulus = modulus

    def common_extensions(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return each suffix pair's LCP length, capped at ``depth``. Collisions may inflate it."""
        lengths = np.full(len(left), depth)
        mismatches = np.flatnonzero(
            self._gap(left, right, depth) != self._gap(left, right, 0)
        )
        left, right = left[mismatches], right[mismatches]
        baseline = self._gap(left, right, 0)
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range((depth - 1).bit_length())):
            probe = np.minimum(lcp + (1 << bit), depth)
            lcp = np.where(self._gap(left, right, probe) == baseline, probe, lcp)
        lengths[mismatches] = lcp
        return lengths

    def _gap(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        """Return a hash difference that equals its value at length 0 while the prefixes match."""
        diff = np.multiply(
            self._sums[left + length], self._powers[right], dtype=np.int64
        )
        diff -= np.multiply(
            self._sums[right + length], self._powers[left], dtype=np.int64
        )
        return diff - diff // self._modulus * self._modulus


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes. Each must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int, modulus: int = MODULUS) -> None:
        self._data, self._depth = data, depth
        self._attempts = (PrefixHashes(data, seed, modulus) for seed in count())
        self._hashes = next(self._attempts)

    def sort(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a separate suffix array for each consecutive group of ``sizes`` suffixes.

        Returns the sorted start offsets and a mask of suffixes equal to their predecessor in the
        group.
        """
        group_ids, positions = expand_segments(sizes)
        while True:
            sorted_starts = self._merge_sort(starts, positions, sizes[group_ids])
            signs = self._compare_bytes(sorted_starts, np.flatnonzero(positions > 0))
            if (signs <= 0).all():
                return sorted_starts, signs == 0
            self._hashes = next(self._attempts)

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose left suffix is less than or equal to the right."""
        lcp = self._hashes.common_extensions(left, right, self._depth)
        offsets = np.minimum(lcp, self._depth - 1)
        return self._data[left + offsets] <= self._data[right + offsets]

    def _merge_sort(
        self, starts: np.ndarray, positions: np.ndarray, group_sizes: np.ndarray
    ) -> np.ndarray:
        sorted_starts, width = starts.copy(), 1
        unsorted = np.flatnonzero(group_sizes > 1)
        while len(unsorted):
            sorted_starts[unsorted] = self._merge_runs(
                sorted_starts[unsorted], positions[unsorted], width
            )
            width *= 2
            unsorted = unsorted[group_sizes[unsorted] > width]
        return sorted_starts

    def _merge_runs(
        self, starts: np.ndarray, positions: np.ndarray, width: int
    ) -> np.ndarray:
        """Merge adjacent runs by binary searching the left run for each right suffix's rank."""
        right = np.flatnonzero(positions & width)
        low = right - positions[right] % width - width
        high, active = low + width, np.arange(len(right))
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_after = self._precedes(starts[middle], starts[right[active]])
            low[active[is_after]] = middle[is_after] + 1
            high[active[~is_after]] = middle[~is_after]
            active = active[low[active] < high[active]]
        # Force ranks to be monotonic so the result is a permutation even after a hash collision.
        targets = np.maximum.accumulate(low) + positions[right] % width
        merged = np.empty_like(starts)
        is_free = np.ones(len(starts), bool)
        is_free[targets] = False
        merged[targets], merged[is_free] = (
            starts[right],
            starts[(positions & width) == 0],
        )
        return merged

    def _compare_bytes(
        self, sorted_starts: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the exact sign of ``previous - current`` per suffix; -1 for the first in a group."""
        signs = np.full(len(sorted_starts), -1, np.int8)
        windows = sliding_window_view(self._data, self._depth)
        batch_size = max(1, _VERIFIED_BYTES // self._depth)
        for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
            previous = sorted_starts[batch - 1]
            current = sorted_starts[batch]
            offsets = (windows[previous] != windows[current]).argmax(axis=1)
            diff = (
                self._data[previous + offsets].astype(np.int16)
                - self._data[current + offsets]
            )
            signs[batch] = np.sign(diff)
        return signs
