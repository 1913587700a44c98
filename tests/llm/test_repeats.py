"""Substring deduplication matches a brute-force index of all minimum-length substrings."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlight.llm.kernels.suffixes import (
    longest_previous_factors,
    build_suffix_array,
)
from ledgerlight.llm.repeats import remove_repeats, repeated_passages
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    generate_text,
    stored,
)


def reference_remove_repeats(
    rows: list[tuple], min_length: int, keep_first: bool
) -> list[tuple]:
    """Return the document ID, removed spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    texts.sort(key=lambda row: (row[0] is None, row[0] or 0))
    counts, first_seen = Counter(), {}
    for doc_id, text in texts:
        for offset in range(len(text) - min_length + 1):
            counts[ngram_hash := hash(text[offset : offset + min_length])] += 1
            if keep_first:
                first_seen.setdefault(ngram_hash, (doc_id, text, offset))

    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - min_length + 1):
            ngram_hash = hash(text[offset : offset + min_length])
            if (
                first_seen[ngram_hash] != (doc_id, text, offset)
                if keep_first
                else counts[ngram_hash] > 1
            ):
                removal_mask[offset : offset + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(text, removal_mask) if not is_removed),
            )
        )
    return results


def make_repetitive_texts() -> list[tuple]:
    """Build edge-case rows, periodic texts, random repeats and one passage in varied contexts."""
    rng = random.Random(0)
    passage = "The quick brown fox jumps over the lazy dog"
    texts = ["z" * 24, "y" * 25, "xw" * 50, "abcdefghijklm", "nopqrstuvwxyz", "é" * 40]
    texts += [
        "abcdefghijklmnopqrstuvwxyz",
        "0123456789-0123456789+0" * 2,
        generate_text(5, 30) * 3,
    ]
    texts += [
        "".join(rng.choices(["aaab", "ab", "bbbbb"], k=n)) for n in range(0, 200, 10)
    ]
    texts += [
        f"{generate_text(n, n % 5)}{passage[n % 9 : 43 - n % 13]}{generate_text(-n, 4)}"
        for n in range(60)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


@pytest.mark.parametrize("seed", range(5))
def test_longest_previous_factors_match_brute_force(seed):
    text = bytes(random.Random(seed).choices(b"\x00a\xff", [5, 1, 1], k=150))
    prefixes = [text[offset : offset + 12] for offset in range(139)]
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), np.arange(139), 12
    )
    assert [prefixes[offset] for offset in suffix_array] == sorted(prefixes)
    expected = [
        max(
            (
                len(os.path.commonprefix([prefixes[offset], previous]))
                for previous in prefixes[:offset]
            ),
            default=0,
        )
        for offset in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp, 1).tolist() == expected


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("bucket_size", [256, 3])
def test_spans_match_reference_regardless_of_bucket_size(
    spark, keep_first, bucket_size
):
    rows = make_repetitive_texts()
    result_df = remove_repeats(documents(spark, rows), 24, keep_first, bucket_size)
    actual = [
        (doc_id, tuple((span["start"], span["end"]) for span in spans), kept_bytes)
        for doc_id, spans, kept_bytes in collect_and_check_passthrough(
            result_df, "doc_id", "spans", "kept"
        )
    ]
    assert Counter(actual) == Counter(reference_remove_repeats(rows, 24, keep_first))


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_folder):
    rows = stored(sample_folder, "documents", "doc_id", "text")
    expected = set()
    for doc_id, spans, kept_bytes in reference_remove_repeats(
        rows, 400, keep_first=False
    ):
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.add(
            (doc_id, len(kept_bytes) + num_removed, num_removed, len(spans), digest)
        )
    assert (
        set(map(tuple, repeated_passages(spark, sample_folder).collect())) == expected
    )
