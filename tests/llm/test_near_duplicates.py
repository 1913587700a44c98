"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
import re
from collections import Counter

import pytest
import xxhash

from ledgerlight.llm.near_duplicates import (
    build_block_masks,
    drop_near_duplicates,
    group_near_duplicates,
    simhash_groups,
)
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    generate_text,
    stored,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's id, its fingerprint and the smallest id in its connected component."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    groups: list[set] = []
    for simhash in {simhash for _, simhash in fingerprints}:
        matching_groups = [
            g for g in groups if any((simhash ^ other).bit_count() <= 4 for other in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            {simhash}.union(*matching_groups)
        ]
    group_ids = {}
    for group in groups:
        doc_ids = [
            doc_id
            for doc_id, simhash in fingerprints
            if simhash in group and doc_id is not None
        ]
        group_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [(doc_id, simhash, group_ids[simhash]) for doc_id, simhash in fingerprints]


def make_near_duplicates() -> list[tuple]:
    """Build edge cases, a near-duplicate cluster, and an edit chain with dissimilar endpoints."""
    rng = random.Random(0)
    rows = make_edge_case_documents()
    chain_words = generate_text(1, 300).split()
    for doc_id in range(150):
        cluster_words = generate_text(2, 120).split()
        cluster_words[rng.randrange(120)] = chain_words[rng.randrange(300)] = (
            f"edit{doc_id}"
        )
        rows += [
            (doc_id, " ".join(cluster_words)),
            (1000 - doc_id, " ".join(chain_words).upper()),
        ]
    return rows


@pytest.mark.parametrize(
    "distance, population", [(0, 1), (3, 1), (4, 1), (4, 10**9), (4, 10**10)]
)
def test_fingerprints_within_hamming_distance_match_on_a_block_mask(
    distance, population
):
    masks = build_block_masks(distance, population)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(flipped_bits & mask == 0 for mask in masks)
    assert all(2 ** (mask % 2**64).bit_count() * 32 > population for mask in masks)


@pytest.mark.parametrize("slice_size", [2048, 2])
def test_groups_match_brute_force_regardless_of_slice_size(spark, slice_size):
    rows = make_near_duplicates()
    actual = group_near_duplicates(
        documents(spark, rows), slice_size=slice_size
    ).collect()
    expected = brute_force_groups(rows)
    assert Counter(
        (doc_id, simhash % 2**64, group_id) for doc_id, simhash, group_id in actual
    ) == Counter(expected)
    assert 10 < len({group_id for *_, group_id in expected}) < len(rows) - 100


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_near_duplicates()
    actual = collect_and_check_passthrough(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    groups = brute_force_groups(rows)
    expected = {
        row[:2]
        for row, (doc_id, _, group_id) in zip(rows, groups)
        if doc_id == group_id
    }
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, sample_folder):
    groups = brute_force_groups(stored(sample_folder, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{simhash:016x}", group_id) for doc_id, simhash, group_id in groups
    ]
    assert sorted(map(tuple, simhash_groups(spark, sample_folder).collect())) == sorted(
        expected
    )
