"""Utilities for ragged arrays and rolling hashes.

A ragged array is a flat array of values with ``offsets``: row i is
``values[offsets[i]:offsets[i + 1]]``. Arrow uses the same layout for strings and lists.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
# The multipliers of SplitMix64's finalizer.
_HASH_MIX_CONSTANTS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    num_rows = len(columns[0])
    is_boundary = np.ones(num_rows + 1, bool)
    is_boundary[1:num_rows] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def iter_row_blocks(offsets: np.ndarray, block_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges with at most ``block_size`` values each.

    A row that exceeds the limit gets its own block.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + block_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null strings or byte strings to a ragged array without copying their data."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_blocks(texts: pa.Array, block_size: int) -> Iterator[pa.Array]:
    """Yield slices of about ``block_size`` bytes, to bound the size of intermediate arrays."""
    for start, end in iter_row_blocks(flatten_bytes(texts)[1], block_size):
        yield texts[start:end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` so that rows with equal keys stay in the same table."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        if table.num_rows:
            last_group_start = run_offsets(*[table[key].to_numpy() for key in keys])[-2]
            pending = table[last_group_start:].to_batches()
            if last_group_start:
                yield table[:last_group_start]
    if pending:
        yield pa.Table.from_batches(pending)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of runs of true values, split at row boundaries."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_true_run = mask[boundaries[:-1]]
    return boundaries[:-1][is_true_run], boundaries[1:][is_true_run]


def range_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a position-independent Karp-Rabin hash of the values in each range."""
    powers = np.full(len(values) + 1, _HASH_BASE, np.uint64)
    np.cumprod(powers, out=powers)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts]
    hashes *= np.uint64(pow(_HASH_BASE, -len(values), 2**64))
    for multiplier in _HASH_MIX_CONSTANTS:
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(multiplier)
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values."""
    return range_hashes(
        values, slice(0, max(len(values) - width + 1, 0)), slice(width, None)
    )
