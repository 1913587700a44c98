"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing plan is computed from the length histogram, so its cost is independent of corpus size.
It specifies how many sequences use each pattern of lengths. Each piece is then assigned a position
from its global rank by descending length. Based on Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    rpad,
    struct,
    xxhash64,
)

from ledgerlight.llm.corpus import read_table, sanitize_text
from ledgerlight.llm.kernels.arrays import (
    unflatten_bytes,
    flatten_bytes,
    concat_ranges,
    iter_row_blocks,
    lengths_to_row_indices,
)
from ledgerlight.llm.kernels.bpe import ID_TYPE, Encoder
from ledgerlight.llm.token_counts import ENCODING_BLOCK_BYTES, load_encoder
from ledgerlight.operators.ordered import add_row_numbers
from ledgerlight.storage.scratch import Scratch

PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "abreast",
)


class Pattern(NamedTuple):
    """A packing layout shared by one or more sequences.

    ``filled`` is the number of tokens used per sequence, ``runs`` holds (piece length, consecutive
    piece count) pairs, and ``sequences`` is the number of sequences with this layout.
    """

    filled: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def plus(self, length: int, num_sequences: int) -> "Pattern":
        """Return a pattern for ``num_sequences`` sequences with a piece of ``length`` appended."""
        *previous_runs, (last_length, run_size) = self.runs
        if last_length != length:
            previous_runs, run_size = self.runs, 0
        return Pattern(
            self.filled + length,
            (*previous_runs, (length, run_size + 1)),
            num_sequences,
        )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Build patterns by assigning pieces, longest first, to the shortest sequence they fit in."""
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_placed = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.plus(length, num_placed))
            if num_placed < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_placed),
                )
            remaining -= num_placed
        # No existing sequence has room, so fill each new sequence before starting the next.
        num_full, remainder = divmod(remaining, capacity // length)
        for run_size, num_sequences in ((capacity // length, num_full), (remainder, 1)):
            if run_size and num_sequences:
                heapq.heappush(
                    patterns,
                    Pattern(length * run_size, ((length, run_size),), num_sequences),
                )
    return patterns


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into full-length pieces and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` (little-endian 32-bit) and ``doc_tokens``. A
    null or empty text yields one piece containing only ``eos_id``. Duplicate rows and rows with
    null ids are processed normally. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = {}
        for batch in batches:
            for start, end in iter_row_blocks(
                flatten_bytes(batch["text"])[1], ENCODING_BLOCK_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"][start:end], cache)
                ids = np.insert(ids, offsets[1:], eos_id)
                doc_tokens = np.diff(offsets) + 1
                piece_counts = -(-doc_tokens // capacity)
                doc_idx = lengths_to_row_indices(piece_counts)
                piece_starts = concat_ranges(0, piece_counts) * capacity
                boundaries = np.append(
                    offsets[doc_idx] + doc_idx + piece_starts, len(ids)
                )
                encoded = unflatten_bytes(
                    ids.view(np.uint8), boundaries * ID_TYPE.itemsize
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(start + doc_idx),
                        "start": piece_starts,
                        "length": np.diff(boundaries),
                        "ids": encoded.cast(pa.binary()),
                        "doc_tokens": doc_tokens[doc_idx],
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    ranked by row hash, which also randomizes their order; duplicate rows get distinct positions.
    Other columns pass through. Raises ``ValueError`` unless every ``length`` is between 1 and
    ``capacity``.
    """
    spark = pieces.sparkSession
    with Scratch(spark) as scratch:
        rows = scratch.keep(pieces.select("length", struct("*").alias("row")))
        # Collecting capacity + 1 distinct lengths is enough to detect one that is out of range.
        histogram = dict(
            rows.groupBy("length").count().orderBy("length").take(capacity + 1)
        )
        if any(length not in range(1, capacity + 1) for length in histogram):
            raise ValueError(f"Every piece must have a length from 1 to {capacity}")
        sort_keys = [desc("length"), xxhash64("row")]
        ranked = add_row_numbers(rows, sort_keys, "rank", Scratch(spark))

    rank = col("rank")
    # Safe to broadcast: each length adds at most three patterns, so capacity alone bounds the size.
    placements = broadcast(_build_placements(spark, plan_patterns(histogram, capacity)))
    joined = ranked.join(placements, "length").filter(
        (rank >= col("first_rank")) & (rank < col("end_rank"))
    )
    relative_rank = rank - col("first_rank")
    sequence_id = col("first_sequence") + call_function("div", relative_rank, "abreast")
    offset = col("first_offset") + relative_rank % col("abreast") * col("length")
    output_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return joined.select(output_row.alias("row")).select("row.*")


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``doc_ids`` and piece ``lengths``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def build_packing_manifest(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return each piece's sequence and offset, with a CRC32 checksum in place of its token ids."""
    pieces = tokenize_and_split(docs, encoder, capacity).withColumn("ids", crc32("ids"))
    return pack(pieces.withColumnRenamed("ids", "ids_crc32"), capacity)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return one row per piece."""
    docs = read_table(spark, data_dir, "documents")
    return build_packing_manifest(docs, load_encoder(PACKING_VOCABULARY))


def _build_placements(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Build a lookup table of the piece rank range assigned to each run of each pattern."""
    runs_by_length, sequence_id = defaultdict(list), 0
    for pattern in patterns:
        offset = 0
        for length, run_size in pattern.runs:
            runs_by_length[length].append(
                (pattern.sequences * run_size, sequence_id, offset, run_size)
            )
            offset += length * run_size
        sequence_id += pattern.sequences

    placements, rank = [], 0
    for length in sorted(runs_by_length, reverse=True):
        for num_pieces, *run_layout in runs_by_length[length]:
            placements.append((length, rank, rank + num_pieces, *run_layout))
            rank += num_pieces
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(
        pa.table(dict(zip(_PLACEMENT_COLUMNS, columns, strict=True)))
    )
