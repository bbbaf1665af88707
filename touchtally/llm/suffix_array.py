"""Suffix array and longest previous factor (LPF) construction for the suffixes assigned to one task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARISON_CHUNK_SIZE = 2048


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for the suffixes at ``starts``, comparing their first ``depth`` bytes.

    The suffix array holds indices into ``starts``. The LCP array holds the length of the longest common prefix
    of each suffix and its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    lcp = np.zeros(len(order), np.int64)
    for offset in range(1, len(order), _COMPARISON_CHUNK_SIZE):
        chunk = prefixes[order[offset - 1 : offset + _COMPARISON_CHUNK_SIZE]]
        mismatches = chunk[1:] != chunk[:-1]
        mismatch_idx = mismatches.argmax(axis=1)
        lcp[offset : offset + len(mismatch_idx)] = np.where(
            (mismatch_idx > 0) | mismatches[:, 0], mismatch_idx, depth
        )
    return order, lcp


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's previous smaller position in suffix order and their common prefix length."""
    prev_idx = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    pending = np.arange(len(positions))
    while len(
        pending := pending[
            (lengths[pending] > 0) & (positions[prev_idx[pending]] > positions[pending])
        ]
    ):
        skipped = prev_idx[pending]
        lengths[pending], prev_idx[pending] = (
            np.minimum(lengths[pending], lengths[skipped]),
            prev_idx[skipped],
        )
    return positions[prev_idx], lengths


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source position of the longest earlier match for each position.

    The source is either the previous or the next smaller position in suffix order (Crochemore and Ilie, 2008).
    It is undefined when the length is 0.
    """
    prev_pos, prev_lcp = _previous_smaller(order, lcp)
    next_pos, next_lcp = (
        values[::-1]
        for values in _previous_smaller(order[::-1], np.append(0, lcp[:0:-1]))
    )
    lengths = np.empty_like(order)
    sources = np.empty_like(order)
    lengths[order] = np.maximum(prev_lcp, next_lcp)
    sources[order] = np.where(prev_lcp >= next_lcp, prev_pos, next_pos)
    return lengths, sources
