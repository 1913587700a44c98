"""Vectorized byte-pair encoding that produces the same ids as the ``tokenizers`` library.

Texts are split into chunks at guaranteed pre-token boundaries. Only chunks missing from the task's
cache are split into pre-tokens, and merges are applied to all of those as one ragged array.
"""

import json
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlight.llm.kernels.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")

# The two pre-tokenization pipelines whose boundaries ``_build_boundary_table`` supports.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# These characters are letters in every Unicode version, so a matching chunk is one pre-token.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_CUT_BEFORE, _CUT_BETWEEN = 1, 2
_NO_MERGE = np.iinfo(np.int32).max
_MAX_CACHED_CHUNKS = 500_000
# Longer chunks rarely repeat, and in writing systems without spaces each is a whole paragraph.
_MAX_CACHED_CHUNK_LENGTH = 32


class MergeTable:
    """The ranked BPE merges of a vocabulary, stored as sorted arrays."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, self._merged = np.array(ids, np.int32).reshape(-1, 3).T.copy()
        rank_by_token = np.full(max(vocabulary.values()) + 1, -1)
        rank_by_token[self._merged] = ranks = np.arange(len(pairs), dtype=np.int32)
        if np.any(np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks):
            raise ValueError(
                "Each merge must rank after the merges that make its two parts"
            )
        order = np.argsort(keys := _pair_keys(left, right))
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(_NO_MERGE))

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to each row and return the resulting symbols and offsets.

        Rows must be non-empty. In each iteration, every row merges all occurrences of its own
        lowest-ranked pair. Rows with no merges left are removed from the working arrays.
        """
        output = np.full(len(symbols), -1, np.int32)
        symbols, positions = symbols.astype(np.int32), np.arange(len(symbols))
        is_last = np.zeros(len(symbols), bool)
        is_last[offsets[1:] - 1] = True
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        is_stale = ~is_last

        while len(symbols):
            pairs = np.flatnonzero(is_stale)
            ranks[pairs] = self._rank_of(symbols[pairs], symbols[pairs + 1])
            row_offsets = np.append(0, np.flatnonzero(is_last) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, row_offsets[:-1]), np.diff(row_offsets)
            )
            is_active = min_ranks != _NO_MERGE
            output[positions[~is_active]] = symbols[~is_active]

            merge_indices = _drop_overlaps(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            # Write the merged symbol to the pair's second position, which has the end-of-row flag.
            symbols[merge_indices + 1] = self._merged[ranks[merge_indices]]
            is_active[merge_indices] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_indices - 1] = is_stale[merge_indices + 1] = True
            active_indices = np.flatnonzero(is_active)
            symbols, positions, ranks, is_last = (
                a[active_indices] for a in (symbols, positions, ranks, is_last)
            )
            is_stale = is_stale[active_indices] & ~is_last

        has_symbol = output >= 0
        return output[has_symbol], lengths_to_offsets(has_symbol)[offsets]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)


class Encoder:
    """Encodes texts as token ids, given the contents of a ``tokenizers`` JSON file.

    No BOS or EOS token is added. A special token's string within a text is encoded as that token.
    """

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        steps = _parse_steps(config["normalizer"]) + _parse_steps(
            config["pre_tokenizer"]
        )
        unsupported_options = [
            model.get(n)
            for n in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            t[n]
            for t in added_tokens
            for n in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or steps not in (_BYTE_LEVEL_STEPS, _WORD_LEVEL_STEPS)
            or any(unsupported_options)
        ):
            raise ValueError(
                "Only byte-level BPE with one of the two usual word splits is known"
            )

        vocabulary = model["vocab"]
        alphabet = _byte_alphabet()
        word_suffix = model.get("end_of_word_suffix") or ""
        self._bare_words = steps == _WORD_LEVEL_STEPS
        self._merges = MergeTable(vocabulary, model["merges"])
        self._inner_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocabulary[char + word_suffix] for char in alphabet], np.int32
        )
        self._byte_of = {ord(char): byte for byte, char in enumerate(alphabet)}

        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special_ids = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._cuts = _build_boundary_table(list(self._special_ids))
        empty_vocab_overrides = {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(config | empty_vocab_overrides))

    def encode(
        self, texts: pa.Array, cache: dict[str, bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array.

        ``cache`` stores the encodings of a bounded number of short chunks across calls.
        """
        data, offsets = flatten_bytes(texts)
        boundaries = self._chunk_edges(data, offsets)
        chunks = unflatten_bytes(data, boundaries).dictionary_encode()
        distinct_chunks = chunks.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        if len(cache) > _MAX_CACHED_CHUNKS:
            cache.clear()
        cache_misses = [chunk for chunk in distinct_chunks if chunk not in cache]
        cache.update(zip(cache_misses, self._encode_chunks(cache_misses), strict=True))

        encoded = pa.array(list(map(cache.get, distinct_chunks)), pa.large_binary())
        for chunk in cache_misses:
            if len(chunk) > _MAX_CACHED_CHUNK_LENGTH:
                del cache[chunk]
        ids, id_offsets = flatten_bytes(encoded.take(chunks.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _chunk_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        flags = np.zeros(len(data) + 1, np.uint8)
        flags[:-2] = self._cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        # Ignore byte pairs that span two texts.
        flags[offsets - 1] = 0
        boundary_flags = flags & _CUT_BEFORE
        boundary_flags[1:] |= flags[:-1] & _CUT_BETWEEN
        boundary_flags[offsets] = 1
        return np.flatnonzero(boundary_flags > 0)

    def _encode_chunks(self, chunks: list[str]) -> np.ndarray:
        """Return each chunk's token ids packed into a byte string."""
        chunk_pre_tokens = list(map(self._pre_tokens, chunks))
        pre_tokens = list(chain.from_iterable(chunk_pre_tokens))
        special_ids = self._special_ids
        specials_by_index = {
            index: special_ids[word]
            for index, word in enumerate(pre_tokens)
            if word in special_ids
        }
        # Replace each special token with a one-symbol placeholder. Its id is filled in below.
        for index in specials_by_index:
            pre_tokens[index] = b"?"

        data, offsets = flatten_bytes(pa.array(pre_tokens, pa.large_binary()))
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        symbols[offsets[list(specials_by_index)]] = list(specials_by_index.values())
        ids, offsets = self._merges.merge(symbols, offsets)
        chunk_offsets = (
            offsets[lengths_to_offsets(list(map(len, chunk_pre_tokens)))]
            * ID_TYPE.itemsize
        )
        encoded = unflatten_bytes(ids.astype(ID_TYPE).view(np.uint8), chunk_offsets)
        return encoded.to_numpy(zero_copy_only=False)

    def _pre_tokens(self, chunk: str) -> tuple[bytes, ...]:
        if _PLAIN_WORD.fullmatch(chunk):
            return ((chunk.lstrip().lower() if self._bare_words else chunk).encode(),)
        pre_tokens = []
        normalizer = self._splitter.normalizer
        for index, part in enumerate(self._specials.split(chunk)):
            if index % 2:
                pre_tokens.append(part.encode())
                continue
            normalized = normalizer.normalize_str(part) if normalizer else part
            for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(normalized):
                pre_tokens.append(word.translate(self._byte_of).encode("latin-1"))
        return tuple(pre_tokens)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs, as in "aaaa", by keeping even offsets within each consecutive run."""
    is_consecutive = np.diff(positions, prepend=-2) == 1
    if not is_consecutive.any():
        return positions
    run_start = np.maximum.accumulate(np.where(is_consecutive, 0, positions))
    return positions[(positions - run_start) % 2 == 0]


def _parse_steps(config: dict | None) -> list[dict]:
    """Return normalizer or pre-tokenizer steps without ``trim_offsets``, which can't affect ids."""
    steps = (
        config.get("normalizers") or config.get("pretokenizers") or [config]
        if config
        else []
    )
    return [{k: v for k, v in step.items() if k != "trim_offsets"} for step in steps]


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]


def _build_boundary_table(special_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of guaranteed pre-token boundaries before or within each byte pair."""
    letters = list(string.ascii_letters.encode())
    ambiguous_bytes = {*_WHITESPACE_LEAD_BYTES, *(token[0] for token in special_tokens)}
    visible_bytes = [byte for byte in range(33, 256) if byte not in ambiguous_bytes]
    table = np.zeros((256, 256), np.uint8)
    table[np.ix_(letters, [byte for byte in range(128) if byte not in letters])] = (
        _CUT_BETWEEN
    )
    table[ord(" "), visible_bytes] = _CUT_BEFORE
    table[np.ix_(list(b"\t\n\r"), visible_bytes)] = _CUT_BEFORE | _CUT_BETWEEN
    for token in special_tokens:
        table[list(token[:-1]), list(token[1:])] = 0
    return table.ravel()
