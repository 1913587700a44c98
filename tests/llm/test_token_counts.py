"""The vectorized encoder produces the same token IDs as the ``tokenizers`` library."""

import json
import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ledgerlight.llm.kernels.bpe import Encoder
from ledgerlight.llm.packing import PACKING_VOCABULARY
from ledgerlight.llm.token_counts import (
    COUNTING_VOCABULARY,
    count_tokens,
    document_token_counts,
    load_encoder,
)
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    stored,
)

# Text fragments that could trigger incorrect pre-tokenization splits.
EDGE_CASE_FRAGMENTS = [
    *"a A s t re ll é É İ Σ Я ß 1 23 ' . ! | < = > _ 東 😀 <|endoftext|> <|startoftext|>".split(),
    *[" ", "  ", "\n", "\n\n", "\t", "\r", "\x0b", "\x1c", "\x00", "\x85", "\xa0", " "],
    *["　", " ", "᠎", "́", "̸", "<|ENDOFTEXT|>", "﻿", "​"],
]

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [COUNTING_VOCABULARY, PACKING_VOCABULARY]
)
get_cached_encoder = cache(load_encoder)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def assert_same_ids(name: str, texts: list[str]) -> None:
    ids, offsets = get_cached_encoder(name).encode(pa.array(texts, pa.string()), {})
    for text, actual_ids in zip(texts, np.split(ids, offsets[1:-1])):
        assert actual_ids.tolist() == reference_token_ids(name, text), repr(text[:80])


@parametrize_vocabularies
def test_encodes_mixed_whitespace_contractions_and_special_tokens(name):
    rng = random.Random(0)
    assert_same_ids(
        name,
        ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 9)) for n in range(20_000)],
    )


@parametrize_vocabularies
@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(st.characters(codec="utf-8"), max_size=30), max_size=8))
def test_encodes_arbitrary_unicode(name, texts):
    assert_same_ids(name, texts)


@parametrize_vocabularies
def test_encodes_overlapping_pairs_and_very_long_words(name):
    letters = "".join(random.Random(1).choices("abcdehint", k=5000))
    runs = [
        unit * count
        for unit in ("a", "!", "ab", " ", "\n", "0")
        for count in range(1, 40)
    ]
    assert_same_ids(name, [*runs, letters, "a" * 200_001, "-" * 100_000])


@parametrize_vocabularies
def test_long_chunks_without_spaces_are_not_cached(name):
    chunk_cache = {}
    text = "東京は大きい都市" * 500 + " short"
    for _ in range(2):
        ids, _ = get_cached_encoder(name).encode(pa.array([text]), chunk_cache)
        assert ids.tolist() == reference_token_ids(name, text)
        assert list(chunk_cache) == [" short"]


def test_rejects_unsupported_tokenizer_type():
    definition = json.loads(
        Path(os.environ["TOKENIZER_DIR"], PACKING_VOCABULARY).read_bytes()
    )
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(definition | {"pre_tokenizer": {"type": "Whitespace"}})


def test_counts_tokens_in_edge_case_documents_without_shuffle(spark):
    rows = make_edge_case_documents()
    docs = documents(spark, rows).withColumn("n_tokens", lit("stale"))
    counts_df = count_tokens(docs, get_cached_encoder(COUNTING_VOCABULARY))
    expected = [
        (doc_id, len(reference_token_ids(COUNTING_VOCABULARY, text)))
        for doc_id, text, _ in rows
    ]
    assert Counter(
        collect_and_check_passthrough(counts_df, "doc_id", "n_tokens")
    ) == Counter(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_invalid_utf8_counts_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).select(lit(b"ok \xff").cast("string").alias("text"))
    counts_df = count_tokens(docs, get_cached_encoder(COUNTING_VOCABULARY)).select(
        "n_tokens"
    )
    assert counts_df.first()[0] == len(reference_token_ids(COUNTING_VOCABULARY, "ok �"))


def test_empty_input(spark):
    assert (
        count_tokens(
            documents(spark, []), get_cached_encoder(COUNTING_VOCABULARY)
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference(spark, sample_folder):
    expected = set()
    for doc_id, text in stored(sample_folder, "documents", "doc_id", "text"):
        count = len(reference_token_ids(COUNTING_VOCABULARY, text))
        expected.add((doc_id, len(text.encode()), count, count > 2048))
    assert (
        set(map(tuple, document_token_counts(spark, sample_folder).collect()))
        == expected
    )
