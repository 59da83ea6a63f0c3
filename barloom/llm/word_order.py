"""A vocabulary ordering in which a word's rank determines its count, class and tree path."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from barloom.llm import arrays

_WORDS_PER_BATCH = 2_048
# Each step is one compact record because path lookups are memory-bound. Its branch is twice the
# node id, plus 1 for the right child; node ids wrap around beyond two billion words.
_STEP_DTYPE = np.dtype([("branch", np.uint32), ("odds", np.float32)])


class Paths(NamedTuple):
    """Tree paths from class root to word, as flat ``steps`` delimited per word by ``offsets``."""

    offsets: np.ndarray
    steps: np.ndarray

    @property
    def forks(self) -> np.ndarray:
        return self.steps["branch"] >> 1

    @property
    def turns(self) -> np.ndarray:
        """The direction of each branch taken: -1 for left, 1 for right."""
        return 2 * (self.steps["branch"] & 1).astype(np.float32) - 1

    @property
    def odds(self) -> np.ndarray:
        """The prior log-odds of each branch taken, based only on word counts."""
        return self.steps["odds"]

    def take(self, indices: np.ndarray) -> Paths:
        """Return the paths at ``indices``, in the given order."""
        starts = self.offsets[indices]
        depths = self.offsets[indices + 1] - starts
        offsets = arrays.sizes_to_offsets(depths)
        step_indices = np.repeat(starts - offsets[:-1], depths) + np.arange(offsets[-1])
        return Paths(offsets, self.steps.take(step_indices))


class PathSequence(NamedTuple):
    """A sequence of words, dictionary-encoded as indices into ``paths``."""

    paths: Paths
    words: np.ndarray

    def take(self, indices: np.ndarray) -> PathSequence:
        """Return the words at ``indices``, in the given order."""
        return PathSequence(self.paths, self.words.take(indices))

    def part(self, word_slice: slice) -> Paths:
        """Return the paths for a short slice, decoded on demand so they stay in the CPU cache."""
        return self.paths.take(self.words[word_slice])


class WordOrder(NamedTuple):
    """A vocabulary sorted by shape and descending count, and run-length encoded on both.

    A corpus of n words has fewer than ``sqrt(2 n)`` distinct counts, so there are few runs.
    ``firsts`` holds each run's starting rank, ``masses`` the cumulative count before each run, and
    ``bounds`` the ranks of the class boundaries.
    """

    firsts: np.ndarray
    masses: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        shapes: np.ndarray,
        counts: np.ndarray,
        run_lengths: np.ndarray,
        num_classes: int,
    ) -> WordOrder:
        """Build the ordering from runs; classes have about equal mass and one of four shapes."""
        run_starts = arrays.sizes_to_offsets(run_lengths)
        masses = arrays.sizes_to_offsets(run_lengths * counts)
        thresholds = -(-np.arange(num_classes - 3) * masses[-1] // (num_classes - 3))
        runs = np.searchsorted(masses[:-1], thresholds, "right") - 1
        mass_bounds = run_starts[runs] - (masses[runs] - thresholds) // counts[runs]
        shape_bounds = run_starts[np.flatnonzero(np.diff(shapes)) + 1]
        return cls(
            run_starts,
            masses,
            np.unique(np.concatenate([mass_bounds, shape_bounds, run_starts[-1:]])),
        )

    @property
    def last(self) -> int:
        return int(self.firsts[-1]) - 1

    def mass_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the cumulative count of all words before each rank."""
        return np.interp(ranks, self.firsts, self.masses)

    def classes(self, ranks: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, ranks, "right") - 1

    def class_masses(self) -> np.ndarray:
        return np.diff(self.mass_before(self.bounds))

    def paths(self, ranks: np.ndarray) -> PathSequence:
        """Compute each word's path by bisecting its class; a node's id is the rank it splits at."""
        ranks, path_indices = np.unique(ranks, return_inverse=True)
        batches = np.split(ranks, range(_WORDS_PER_BATCH, len(ranks), _WORDS_PER_BATCH))
        depths, steps = map(
            np.concatenate, zip(*map(self._descend, batches), strict=True)
        )
        return PathSequence(Paths(arrays.sizes_to_offsets(depths), steps), path_indices)

    def _descend(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's path length and the concatenated steps of all paths."""
        classes = self.classes(ranks)
        low = self.bounds[classes]
        high = self.bounds[classes + 1]
        max_depth = int((high - low).max(initial=1) - 1).bit_length()
        steps, is_valid = (
            np.empty((len(ranks), max_depth), dtype) for dtype in (_STEP_DTYPE, bool)
        )
        low_mass = self.mass_before(low)
        high_mass = self.mass_before(high)
        for depth in range(max_depth):
            mid = (low + high) >> 1
            mid_mass = self.mass_before(mid)
            is_right = ranks >= mid
            log_odds = np.log(
                (high_mass - mid_mass) / np.maximum(mid_mass - low_mass, 1),
                dtype=np.float32,
            )
            steps["branch"][:, depth], is_valid[:, depth] = (
                2 * mid + is_right,
                mid > low,
            )
            steps["odds"][:, depth] = np.where(is_right, log_odds, -log_odds)
            low = np.where(is_right, mid, low)
            high = np.where(is_right, high, mid)
            low_mass = np.where(is_right, mid_mass, low_mass)
            high_mass = np.where(is_right, high_mass, mid_mass)
        return is_valid.sum(axis=1), steps.take(np.flatnonzero(is_valid))
