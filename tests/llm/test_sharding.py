"""The Maglev lookup table is balanced and stable, and shard assignment needs no shuffle."""

from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit

from ledgerlight.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_placement,
    write_shards,
)
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    stored,
)


def reference_hash_slot(key: str, size: int) -> int:
    return int.from_bytes(xxhash.xxh64_digest(key.encode(), 42), signed=True) % size


def test_slots_are_assigned_round_robin_from_preference_lists():
    size, preferences, table = 101, {}, {}
    for shard in range(7):
        offset, skip = (
            xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (1, 2)
        )
        preferences[shard] = [
            (offset + n * (skip % (size - 1) + 1)) % size for n in range(size)
        ]
        assert sorted(preferences[shard]) == list(range(size))
    for i in range(size):
        table[next(slot for slot in preferences[i % 7] if slot not in table)] = i % 7
    assert build_lookup_table(reversed(range(7)), size) == [
        table[slot] for slot in range(size)
    ]


def test_slot_counts_are_balanced_and_respect_weights():
    assert set(Counter(build_lookup_table(range(64))).values()) == {1024, 1025}
    assert Counter(build_lookup_table({0: 1, 1: 3}, 1009)) == {0: 253, 1: 756}


def test_removing_shard_reassigns_few_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    extra_reassignments = sum(
        old != new for old, new in zip(before, after) if old != 17
    )
    assert extra_reassignments < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size", [([0], 9), ([], 7), (range(8), 7), ({0: 0}, 7), ([0], 1)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_are_sharded_without_shuffle_and_written_intact(spark, tmp_path):
    rows = make_edge_case_documents()
    table = build_lookup_table(range(3), 31)
    sharded_df = assign_shards(
        documents(spark, rows).withColumn("shard", lit("stale")), table
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(sharded_df)

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = Counter()
    for doc_id, text, _ in rows:
        key = text if doc_id is None else str(doc_id)
        expected[
            doc_id,
            text,
            table[42 % 31 if key is None else reference_hash_slot(key, 31)],
        ] += 1
    assert (
        Counter(collect_and_check_passthrough(written_df, "doc_id", "text", "shard"))
        == expected
    )


def test_empty_input(spark):
    assert (
        assign_shards(documents(spark, []), build_lookup_table([0], 2)).collect() == []
    )


def test_sample_corpus_matches_reference(spark, sample_folder):
    table = build_lookup_table(range(64))
    expected = set()
    for doc_id, text in stored(sample_folder, "documents", "doc_id", "text"):
        slot = reference_hash_slot(str(doc_id), len(table))
        expected.add((doc_id, table[slot], slot, len(text.encode())))
    assert set(map(tuple, shard_placement(spark, sample_folder).collect())) == expected
