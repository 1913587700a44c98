"""Assign rows to shards using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards claim
their next free slot in weighted round-robin order. Equally weighted shards differ by at most one
slot, and most slots keep their assignment when a shard is added or removed. Based on Eisenbud et
al., "Maglev" (2016).
"""

import heapq
import math
from collections.abc import Iterable, Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    pmod,
    struct,
    xxhash64,
)

from ledgerlight.llm.corpus import read_table, text_bytes

SHARD_COUNT = 64
TABLE_SIZE = 65_537
# Keeps the table small enough to broadcast while allowing 100 slots each for 20,000 shards.
MAX_TABLE_SIZE = 2**21


def build_lookup_table(
    shards: Iterable[int] | Mapping[int, float], size: int = TABLE_SIZE
) -> list[int]:
    """Build the lookup table that maps each slot to a shard.

    ``shards`` is an iterable of shard ids or a mapping from id to weight, in any order. Slots are
    allocated in proportion to weight. Keep ``size`` fixed to keep row assignments stable.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    remainders = (size % divisor for divisor in range(2, math.isqrt(size) + 1))
    if not (2 <= size <= MAX_TABLE_SIZE and all(remainders)):
        raise ValueError(
            f"The table's size must be a prime of at most {MAX_TABLE_SIZE}"
        )
    if not 0 < len(weights) <= size or min(weights.values()) <= 0:
        raise ValueError(f"Give from 1 to {size} shards, with positive weights")

    heap = [
        (0.0, shard, 0, *_get_offset_and_skip(shard, size)) for shard in sorted(weights)
    ]
    slot_to_shard: dict[int, int] = {}
    while len(slot_to_shard) < size:
        _, shard, num_slots, slot, skip = heap[0]
        while slot in slot_to_shard:
            slot = (slot + skip) % size
        slot_to_shard[slot] = shard
        heapq.heapreplace(
            heap, ((num_slots + 1) / weights[shard], shard, num_slots + 1, slot, skip)
        )
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame, lookup_table: list[int], key_col: str = "doc_id"
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to, and the ``shard`` assigned to that slot.

    No shuffle is required. Keys are hashed as strings, so integer width doesn't matter. Rows with
    the same key share a shard. To avoid skew, rows with a null key are hashed by ``text`` if that
    column exists. Existing ``slot`` and ``shard`` columns are replaced; others pass through.
    """
    slots = pa.table(
        {"slot": range(len(lookup_table)), "shard": pa.array(lookup_table, pa.int32())}
    )
    lookup = broadcast(df.sparkSession.createDataFrame(slots))
    shard_key = coalesce(
        col(key_col).cast("string"), *{"text"}.intersection(df.columns)
    )
    with_slots = df.select(
        pmod(xxhash64(shard_key), len(lookup_table)).alias("slot"),
        struct("*").alias("row"),
    )
    output_row = (
        col("row").withField("slot", col("slot")).withField("shard", col("shard"))
    )
    return (
        with_slots.join(lookup, "slot", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Spark splits a large shard into several files, so no single task has to write all of it.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 64 shards and return each document's shard, slot and size in bytes."""
    docs = read_table(spark, data_dir, "documents")
    sharded = assign_shards(docs, build_lookup_table(range(SHARD_COUNT)))
    n_bytes = length(text_bytes()).cast("long").alias("n_bytes")
    return sharded.select("doc_id", "shard", "slot", n_bytes)


def _get_offset_and_skip(shard: int, size: int) -> tuple[int, int]:
    """Return a shard's starting slot and probe step. A prime ``size`` ensures full coverage."""
    name = str(shard).encode()
    return (
        xxhash.xxh64_intdigest(name, 1) % size,
        xxhash.xxh64_intdigest(name, 2) % (size - 1) + 1,
    )
