"""Align two tokenisations of the same bytes by divide and conquer on their shared boundaries.

Each side is represented by its *edges*: the ascending start byte offsets of its tokens, plus the
end offset of the last token. A *cut* is an edge that both sides share. The interval between two
cuts is scanned from the middle outwards for an edge of A that binary search also finds in B. The
interval is split at that cut and both halves are processed recursively. An interval with no
interior cut is a leaf, and its tokens form an alignment group.

The recursion runs breadth-first, vectorised over all intervals of all texts at each level.
"""

from __future__ import annotations

import numpy as np

from barloom.llm import arrays

_NO_CUT = -1
# Growth factor of the search radius after a miss, so a long leaf needs few iterations.
_WIDENING = 4


def _bisect(b_edges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each offset's index in ``b_edges``, or ``_NO_CUT`` if it falls inside a token."""
    indices = np.searchsorted(b_edges, offsets)
    return np.where(b_edges.take(indices) == offsets, indices, _NO_CUT)


def _find_cut_near_middle(
    a_edges: np.ndarray, b_edges: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find a shared cut strictly inside each interval of A and return its A and B edge indices."""
    a_cut = (low + high) >> 1
    b_cut = _bisect(b_edges, a_edges.take(a_cut))
    active = np.flatnonzero((b_cut == _NO_CUT) & (high - low > 2))
    radius = 1
    while len(active):
        starts = np.maximum(a_cut[active] - radius, low[active] + 1)
        widths = np.minimum(a_cut[active] + radius + 1, high[active]) - starts
        interval_ids, positions = arrays.expand_segments(widths)
        probes = starts[interval_ids] + positions
        b_indices = _bisect(b_edges, a_edges.take(probes))
        hits = np.flatnonzero(b_indices != _NO_CUT)
        hits = hits[np.diff(interval_ids[hits], prepend=-1) > 0]
        resolved = active[interval_ids[hits]]
        a_cut[resolved], b_cut[resolved] = probes[hits], b_indices[hits]
        has_more = widths < high[active] - low[active] - 1
        active = active[(b_cut[active] == _NO_CUT) & has_more]
        radius = radius * _WIDENING
    return a_cut, b_cut


def _split_intervals(
    low: np.ndarray, cut: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each interval at its cut and return the bounds of both halves in ascending order."""
    return np.column_stack([low, cut]).ravel(), np.column_stack([cut, high]).ravel()


def find_groups(
    a_edges: np.ndarray,
    b_edges: np.ndarray,
    a_offsets: np.ndarray,
    b_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each side, the first token index of every group followed by the token count.

    ``a_offsets`` and ``b_offsets`` delimit whole texts in the same format and define the initial
    intervals.
    """
    a_to_b = np.full(len(a_edges), _NO_CUT)
    a_to_b[a_offsets] = b_offsets
    a_low = a_offsets[:-1]
    a_high = a_offsets[1:]
    b_low = b_offsets[:-1]
    b_high = b_offsets[1:]
    while len(a_low):
        # An interval with a single token on either side has no interior edge to share.
        active = np.flatnonzero((a_high - a_low > 1) & (b_high - b_low > 1))
        a_cut, b_cut = _find_cut_near_middle(
            a_edges, b_edges, a_low.take(active), a_high.take(active)
        )
        hits = np.flatnonzero(b_cut != _NO_CUT)
        to_split = active.take(hits)
        a_cut = a_cut.take(hits)
        b_cut = b_cut.take(hits)
        a_to_b[a_cut] = b_cut
        a_low, a_high = _split_intervals(
            a_low.take(to_split), a_cut, a_high.take(to_split)
        )
        b_low, b_high = _split_intervals(
            b_low.take(to_split), b_cut, b_high.take(to_split)
        )
    a_cuts = np.flatnonzero(a_to_b != _NO_CUT)
    return a_cuts, a_to_b.take(a_cuts)


def _find_inner_starts(
    edges: np.ndarray, cuts: np.ndarray, other_edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens that start inside a group, and the other side's token at each start."""
    is_inner = np.ones(len(edges), bool)
    is_inner[cuts] = False
    inner = np.flatnonzero(is_inner)
    return inner, np.searchsorted(other_edges, edges.take(inner)) - 1


def find_links(
    a_edges: np.ndarray, b_edges: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B indices of every overlapping token pair in the groups, unordered.

    An overlap starts where its later token starts: at the start of a group, or at an interior edge
    of one side.
    """
    a_inner, b_enclosing = _find_inner_starts(a_edges, a_cuts, b_edges)
    b_inner, a_enclosing = _find_inner_starts(b_edges, b_cuts, a_edges)
    return (
        np.concatenate([a_cuts[:-1], a_inner, a_enclosing]),
        np.concatenate([b_cuts[:-1], b_enclosing, b_inner]),
    )
