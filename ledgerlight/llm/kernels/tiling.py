"""Word-level greedy string tiling of benchmark items against documents.

Based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerlight.llm.kernels.arrays import (
    lengths_to_offsets,
    range_hashes,
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
    find_true_runs,
    window_hashes,
)

# Kana and ideographs are written without spaces, so each character is treated as a word.
_CJK_RANGE = range(0x3040, 0xA000)
# Seeds that occur more often than this across items are common. Affects performance, not results.
_COMMON_SEED_THRESHOLD = 8


def build_case_folding_table() -> np.ndarray:
    """Map each UTF-16 code unit to its case-folded form, or 0 if not a letter, mark or digit."""
    units = map(chr, range(2**16))
    folded = (
        ord(c.casefold()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in units
    )
    return np.fromiter(folded, np.uint16)


def hash_words(
    texts: pa.Array, folding_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts into a ragged array of word hashes, ignoring case and punctuation."""
    encoded = [text.encode("utf-16-le") for text in texts.to_pylist()]
    units = folding_table[np.frombuffer(b"".join(encoded), "<u2")]
    offsets = lengths_to_offsets(list(map(len, encoded))) // 2
    cjk_indices = np.flatnonzero(
        (units >= _CJK_RANGE.start) & (units < _CJK_RANGE.stop)
    )
    starts, ends = find_true_runs(
        units > 0, np.concatenate([offsets, cjk_indices, cjk_indices + 1])
    )
    return range_hashes(units, starts, ends), np.searchsorted(starts, offsets)


def extract_seeds(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, text index and position in ``words`` of each text's ``width``-grams."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    positions = concat_ranges(offsets[:-1], counts)
    return (
        window_hashes(words, width)[positions],
        lengths_to_row_indices(counts),
        positions,
    )


def select_distinctive_seeds(
    freqs: np.ndarray, min_match: int, min_coverage: float
) -> tuple[np.ndarray, int]:
    """Return a mask of the item's seeds to join on and the number of words the others cover.

    ``freqs`` is each seed's frequency across all items. Common seeds are dropped, most frequent
    first, while their coverage stays below ``min_coverage``. Every leak therefore still has a
    distinctive seed, and a text containing only the items' shared instruction joins with no item.
    """
    common = np.argsort(-freqs, kind="stable")[
        : np.count_nonzero(freqs > _COMMON_SEED_THRESHOLD)
    ]
    _, first_indices = np.unique(
        common[:, None] + np.arange(min_match), return_index=True
    )
    covered = lengths_to_offsets(
        np.bincount(first_indices // min_match, minlength=len(common))
    )
    num_dropped = np.count_nonzero(
        covered[1:] / (len(freqs) + min_match - 1) < min_coverage
    )
    is_distinctive = np.ones(len(freqs), bool)
    is_distinctive[common[:num_dropped]] = False
    return is_distinctive, int(covered[num_dropped])


def index_items(
    words: np.ndarray, offsets: np.ndarray, min_match: int, min_coverage: float
) -> dict[str, np.ndarray]:
    """Index the items' words and sorted seeds, mapping distinctive seeds (``telling``) to items.

    ``sieve`` is a bitmap prefilter that rejects most unindexed seeds faster than a binary search.
    """
    seeds, item_ids, _ = extract_seeds(words, offsets, min_match)
    unique_seeds, inverse, counts = np.unique(
        seeds, return_inverse=True, return_counts=True
    )
    seed_filter = np.zeros(16 << len(seeds).bit_length(), bool)
    seed_filter[_seed_filter_indices(unique_seeds, seed_filter)] = True

    freqs = counts[inverse]
    is_distinctive = np.ones(len(seeds), bool)
    common_word_counts = np.zeros(len(offsets) - 1, np.int64)
    for item_id in np.unique(item_ids[freqs > _COMMON_SEED_THRESHOLD]):
        item_slice = slice(*np.searchsorted(item_ids, [item_id, item_id + 1]))
        is_distinctive[item_slice], common_word_counts[item_id] = (
            select_distinctive_seeds(freqs[item_slice], min_match, min_coverage)
        )
    order = np.flatnonzero(is_distinctive)[np.argsort(seeds[is_distinctive])]
    return {
        "words": words,
        "offsets": offsets,
        "seeds": unique_seeds,
        "sieve": seed_filter,
        "telling": seeds[order],
        "items": item_ids[order],
        "stock_words": common_word_counts,
    }


def find_covered_items(
    index: dict[str, np.ndarray],
    words: np.ndarray,
    offsets: np.ndarray,
    min_match: int,
    min_coverage: float,
) -> Iterator[tuple[int, int, float, list]]:
    """Yield (text index, item index, coverage, tiles) for each pair reaching ``min_coverage``."""
    seeds, text_ids, positions = extract_seeds(words, offsets, min_match)
    hits = np.flatnonzero(index["sieve"][_seed_filter_indices(seeds, index["sieve"])])
    hits = hits[_equal_ranges(index["seeds"], seeds[hits])[1] > 0]
    hits = hits[np.lexsort((seeds[hits], text_ids[hits]))]
    hit_offsets = run_offsets(text_ids[hits])
    item_offsets = index["offsets"]

    for text_hits in (
        hits[start:end] for start, end in zip(hit_offsets, hit_offsets[1:])
    ):
        text_id, hit_seeds = int(text_ids[text_hits[0]]), seeds[text_hits]
        postings = concat_ranges(*_equal_ranges(index["telling"], np.unique(hit_seeds)))
        item_ids, seed_counts = np.unique(index["items"][postings], return_counts=True)
        # Each seed covers at most min_match words. This bound prunes most items before tiling.
        max_covered_words = seed_counts * min_match + index["stock_words"][item_ids]
        max_coverage = max_covered_words / (
            item_offsets[item_ids + 1] - item_offsets[item_ids]
        )
        for item_id in item_ids[max_coverage >= min_coverage].tolist():
            item_words = index["words"][
                item_offsets[item_id] : item_offsets[item_id + 1]
            ]
            matching = concat_ranges(
                *_equal_ranges(
                    hit_seeds, np.unique(window_hashes(item_words, min_match))
                )
            )
            candidate_positions = np.unique(
                positions[text_hits[matching], None] + np.arange(min_match)
            )
            tiles = find_greedy_tiles(item_words, words, candidate_positions, min_match)
            coverage = sum(length for *_, length in tiles) / len(item_words)
            if coverage >= min_coverage:
                yield text_id, item_id, coverage, [
                    (i, pos - offsets[text_id], n) for i, pos, n in tiles
                ]


def find_greedy_tiles(
    item: np.ndarray, text: np.ndarray, text_positions: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Greedily mark the longest common runs of unmarked words, down to ``min_match`` words.

    Only text words at ``text_positions`` are considered. Ties are broken by earliest position in
    the item, then in the text. Returns (item start, text start, length) tuples.
    """
    tiles, item_positions, max_length = [], np.arange(len(item)), len(item)

    def find_matches(length: int) -> list[tuple[int, np.ndarray]]:
        starts, hashes = _hash_unmarked_runs(item, item_positions, length)
        text_starts, text_hashes = _hash_unmarked_runs(text, text_positions, length)
        order = np.argsort(text_hashes, kind="stable")
        lower_bounds, counts = _equal_ranges(text_hashes[order], hashes)
        candidates = text_starts[order]
        return [
            (starts[i], candidates[lower_bounds[i] :][: counts[i]])
            for i in np.flatnonzero(counts)
        ]

    while (
        max_length := min(max_length, len(item_positions), len(text_positions))
    ) >= min_match:
        # Try the maximum length first as a fast path for verbatim copies, then binary search.
        length, matches, probe = min_match - 1, [], max_length
        while length < max_length:
            if probe_matches := find_matches(probe):
                length, matches = probe, probe_matches
            else:
                max_length = probe - 1
            probe = (length + max_length + 1) // 2

        new_tiles = []
        for start, candidates in matches:
            if new_tiles and start < new_tiles[-1][0] + length:
                continue
            for pos in candidates:
                is_unmarked = all(
                    abs(pos - tile_pos) >= length for _, tile_pos in new_tiles
                )
                if is_unmarked and np.array_equal(
                    item[start : start + length], text[pos : pos + length]
                ):
                    new_tiles.append((int(start), int(pos)))
                    break
        marked = np.array(new_tiles, np.int64).reshape(-1, 2, 1) + np.arange(length)
        item_positions = np.setdiff1d(item_positions, marked[:, 0])
        text_positions = np.setdiff1d(text_positions, marked[:, 1])
        tiles = tiles + [(start, pos, length) for start, pos in new_tiles]
        max_length = length - 1
    return tiles


def _hash_unmarked_runs(
    words: np.ndarray, positions: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the start and rolling hash of each contiguous ``length``-word run in ``positions``."""
    hashes = window_hashes(words[positions], length)
    starts = positions[: len(hashes)]
    is_contiguous = positions[length - 1 :] - starts == length - 1
    return starts[is_contiguous], hashes[is_contiguous]


def _equal_ranges(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lower_bounds = np.searchsorted(sorted_values, queries)
    return lower_bounds, np.searchsorted(sorted_values, queries, "right") - lower_bounds


def _seed_filter_indices(seeds: np.ndarray, seed_filter: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(65 - len(seed_filter).bit_length())).view(np.int64)
