"""SimHash fingerprinting and connected components of similar fingerprints within a bucket."""

from itertools import islice, repeat

import numpy as np
import xxhash

SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace only.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(batch, bitorder="little").reshape(-1, 64).sum(0, np.uint16)
        )
    majority = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)


def find_component_roots(
    fingerprints: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component within its bucket.

    Close pairs are merged by union-find as they are found, so a bucket has fewer edges than nodes.
    """
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    remaining_in_bucket = np.repeat(offsets[1:], np.diff(offsets)) - roots - 1
    rows, gap = np.flatnonzero(remaining_in_bucket), 1
    while len(rows):
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + gap]) <= max_distance
        ]
        _unite(roots, matched_rows, matched_rows + gap)
        rows = rows[remaining_in_bucket[rows] > gap]
        gap = gap + 1
    return roots


def _unite(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
