"""Depth-limited suffix arrays and their longest previous factor (LPF) arrays.

Among the suffixes that start before a given suffix, the one with the longest common prefix (LCP) is
the nearest on either side in sorted order (Crochemore and Ilie, "Computing longest previous factor
in linear time and applications", 2008).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the sort order and the LCP lengths
    of adjacent suffixes. Ties are broken randomly to keep nearest-smaller-value searches short.
    """
    order = np.random.default_rng(0).permutation(len(starts))
    prefixes = sliding_window_view(data, depth)[starts[order]]
    prefix_order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes.take(prefix_order, axis=0)
    differs = prefixes[1:] != prefixes[:-1]
    first_diff = differs.argmax(axis=1)
    return order[prefix_order], np.where(
        differs[np.arange(len(first_diff)), first_diff], first_diff, depth
    )


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    depth: int,
    floor: int = 1,
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix at a strictly smaller position.

    Lengths are capped at ``depth``. Matches shorter than ``floor`` are pruned and reported as 0.
    """
    factors = np.zeros(len(starts), np.int64)
    if len(starts) > 1:
        order, lcp = build_suffix_array(data, starts, depth)
        left_lcp = _lcp_with_previous_smaller(positions[order], lcp, floor)
        right_lcp = _lcp_with_previous_smaller(positions[order[::-1]], lcp[::-1], floor)
        factors[order] = np.maximum(left_lcp, right_lcp[::-1])
    return factors


def _lcp_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray, floor: int
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix at a smaller position.

    The search is vectorised with pointer jumping: a suffix whose neighbour's position is not
    smaller jumps to that neighbour's neighbour, tracking the minimum LCP along the path.
    """
    neighbour = np.arange(len(positions)) - 1
    lcp = np.concatenate([[0], adjacent_lcp])
    active = np.flatnonzero(lcp >= floor)
    while len(active):
        active = active[positions[neighbour[active]] >= positions[active]]
        skipped = neighbour[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        neighbour[active] = neighbour[skipped]
        active = active[lcp[active] >= floor]
    return np.where(lcp >= floor, lcp, 0)
