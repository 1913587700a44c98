"""Packing preserves all tokens, leaves no gaps, and matches worst-fit decreasing bin packing."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlight.llm.packing import (
    PACKING_VOCABULARY,
    assemble_sequences,
    tokenize_and_split,
    pack,
    packed_pieces,
    build_packing_manifest,
    plan_patterns,
)
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    stored,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import get_cached_encoder, reference_token_ids


def reference_sequence_fills(lengths: list[int], capacity: int) -> Counter:
    fills = []
    for length in sorted(lengths, reverse=True):
        has_room = fills and fills[0] + length <= capacity
        heapq.heappush(fills, length + (heapq.heappop(fills) if has_room else 0))
    return Counter(fills)


def sequence_fills(placements: list[tuple], capacity: int) -> list[int]:
    """Return token counts per sequence, asserting (sequence, offset, length) rows have no gaps."""
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills))) and max(fills.values()) <= capacity
    return list(fills.values())


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(
        rng.sample(range(1, 65), rng.randint(1, 64)), k=rng.randint(1, 900)
    )
    patterns = plan_patterns(Counter(lengths), 64)
    fills = Counter()
    placed = Counter()
    for pattern in patterns:
        fills[pattern.filled] += pattern.sequences
        placed.update(
            {length: count * pattern.sequences for length, count in pattern.runs}
        )
    assert placed == Counter(lengths)
    assert fills == reference_sequence_fills(lengths, 64)
    assert len(patterns) <= 3 * len(set(lengths))


def test_plan_size_stays_bounded_for_large_piece_counts():
    assert (
        len(plan_patterns({length: 10**9 + length for length in range(1, 257)}, 256))
        <= 3 * 256
    )


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = [*make_edge_case_documents(), (1, "before <|endoftext|> after", None)]
    pieces = tokenize_and_split(
        documents(spark, rows), get_cached_encoder(PACKING_VOCABULARY), 64
    )
    recovered, expected = Counter(), Counter()
    for sequence in assemble_sequences(pack(pieces, 64), 64, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        *chunks, padding = np.split(ids, np.cumsum(sequence.lengths))
        assert len(ids) == 64 and set(padding) <= {7}
        recovered.update(zip(sequence.doc_ids, map(tuple, chunks)))
    for doc_id, text, _ in rows:
        ids = (*reference_token_ids(PACKING_VOCABULARY, text), 0)
        expected.update(
            (doc_id, ids[start : start + 64]) for start in range(0, len(ids), 64)
        )
    assert recovered == expected


def test_duplicate_rows_fill_sequences_to_capacity(spark):
    pieces = with_conflicting_columns(
        spark.range(1000).selectExpr("10 AS length", "'old' AS `offset`")
    )
    placements = collect_and_check_passthrough(
        pack(pieces, 100), "sequence_id", "offset", "length"
    )
    assert sequence_fills(placements, 100) == [100] * 100


@pytest.mark.parametrize("length", ["0", "101", "CAST(NULL AS INT)"])
def test_rejects_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack(spark.sql(f"SELECT {length} AS length"), 100)


def test_empty_input(spark):
    assert (
        build_packing_manifest(
            documents(spark, []), get_cached_encoder(PACKING_VOCABULARY)
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference(spark, sample_folder):
    pieces = packed_pieces(spark, sample_folder).collect()
    expected = []
    for doc_id, text in stored(sample_folder, "documents", "doc_id", "text"):
        ids = np.array([*reference_token_ids(PACKING_VOCABULARY, text), 0], "<u4")
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    fills = sequence_fills([(p.sequence_id, p.offset, p.length) for p in pieces], 1024)
    assert np.mean(fills) > 0.98 * 1024
