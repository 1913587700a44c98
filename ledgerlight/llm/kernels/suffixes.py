"""Bounded-depth suffix arrays and their longest previous factor (LPF) arrays."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerlight.llm.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    window_hashes,
)

_POSITION_BATCH_SIZE = 1 << 15
_SUFFIX_BATCH_SIZE = 1 << 11
_POSITION_MASK = np.uint64(2**32 - 1)


def segment_by_anchor(
    data: np.ndarray, offsets: np.ndarray, depth: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the suffixes of at least ``depth`` bytes into runs that share an anchor (minimizer).

    A suffix's anchor is the ``width``-byte window with the smallest hash in its first ``depth``
    bytes, so suffixes sharing that prefix have the same anchor. Returns each run's start position
    in ``data``, its suffix count and its anchor hash.
    """
    num_suffixes = len(data) - depth + 1
    boundaries = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    previous = -1
    for start in range(0, num_suffixes, _POSITION_BATCH_SIZE):
        hashes = window_hashes(
            data[start : start + _POSITION_BATCH_SIZE + depth - 1], width
        )
        minima = _leftmost_minima(hashes, depth - width + 1)
        changed = np.flatnonzero(
            np.append(minima[0] + start != previous, minima[1:] != minima[:-1])
        )
        boundaries.append(start + changed)
        anchors.append(hashes[minima[changed]])
        previous = minima[-1] + start
    boundaries = np.concatenate(boundaries)
    anchors = np.concatenate(anchors)

    # Runs never span texts: they stop at a text's last full-depth suffix and restart at the next.
    starts = np.union1d(boundaries, offsets[offsets < num_suffixes])
    text_limits = offsets[np.searchsorted(offsets, starts, "right")] - depth + 1
    counts = np.minimum(np.append(starts, num_suffixes)[1:], text_limits) - starts
    starts = starts[counts > 0]
    counts = counts[counts > 0]
    return (
        starts,
        counts,
        anchors[np.searchsorted(boundaries, starts, "right") - 1].view(np.int64),
    )


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes and return the sort order and its LCP array."""
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    lcp = np.zeros(len(order), np.int64)
    for start in range(0, len(order) - 1, _SUFFIX_BATCH_SIZE):
        rows = prefixes[order[start : start + _SUFFIX_BATCH_SIZE + 1]]
        differs = rows[1:] != rows[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[start + 1 : start + len(rows)] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, depth
        )
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each sorted suffix's longest common prefix length with any earlier-starting suffix.

    The best match is the nearest suffix with a smaller position on either side in sort order.
    Factors shorter than ``min_length`` are reported as 0, which lets the search stop early.
    """
    left_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(left_lcp, right_lcp[::-1])


def find_repeated_ranges(
    data: np.ndarray,
    offsets: np.ndarray,
    ranks: np.ndarray,
    depth: int,
    keep_first: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each segment's repeated byte range, or (0, 0) if it has none.

    ``ranks`` gives the segments' corpus order. Suffixes within a segment are distinct and start
    less than ``depth`` bytes apart, so their repeats always form one contiguous range.
    """
    counts = np.diff(offsets) - depth + 1
    segment_ids = lengths_to_row_indices(counts)
    local_starts = concat_ranges(0, counts)
    order, lcp = build_suffix_array(data, offsets[segment_ids] + local_starts, depth)
    positions = (ranks[segment_ids] * depth + local_starts)[order]
    factors = longest_previous_factors(positions, lcp, depth)
    if not keep_first:
        factors = np.maximum(factors, longest_previous_factors(-positions, lcp, depth))

    repeated = np.empty(len(order), bool)
    repeated[order] = factors >= depth
    suffix_offsets = lengths_to_offsets(counts)[:-1]
    ends = np.maximum.reduceat(
        np.where(repeated, local_starts + depth, 0), suffix_offsets
    )
    return (
        np.minimum(
            np.minimum.reduceat(
                np.where(repeated, local_starts, depth), suffix_offsets
            ),
            ends,
        ),
        ends,
    )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find previous smaller values by pointer jumping and return the minimum LCP of each span."""
    previous = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[positions[previous[active]] > positions[active]]):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0)
