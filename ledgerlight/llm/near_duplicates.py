"""Near-duplicate document detection using SimHash with pigeonhole blocking.

If two fingerprints differ in at most d bits and are split into b blocks, at least b - d blocks are
equal. Each combination of b - d blocks forms a bucket key, and only fingerprints in the same bucket
are compared. No pair within the distance is missed. Based on Manku et al., "Detecting
Near-Duplicates for Web Crawling" (2007).

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a group
of exact duplicates costs the same as one document.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledgerlight.llm.corpus import (
    DOC_KEY,
    doc_key,
    to_keyed_rows,
    read_table,
    text_bytes,
)
from ledgerlight.llm.kernels.arrays import run_offsets, rebatch_by_key
from ledgerlight.llm.kernels.simhash import fingerprint, find_component_roots
from ledgerlight.operators.components import connected_components
from ledgerlight.operators.joins import skew_join
from ledgerlight.storage.scratch import Scratch, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Buckets with more fingerprints than this are split into slices. Affects the plan, not the results.
SLICE_SIZE = 2048

# Blocks are added until the expected number of random collisions per bucket is at most this.
_MAX_EXPECTED_COLLISIONS = 16


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and its group's ``component_id``.

    Documents share an edge if their fingerprints are within Hamming distance ``max_distance``.
    Each group is a connected component labelled with its smallest id, or null if all ids are null.
    Null or blank text has fingerprint zero and is matched like any other. Duplicate rows are
    preserved, and other columns are ignored.
    """
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    groups = _group_fingerprints(fingerprints, max_distance, slice_size).select(
        "fingerprint", "component_id"
    )
    labelled = skew_join(
        fingerprints.select("doc_id", "fingerprint"), groups, ["fingerprint"]
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns, by smallest id (nulls last)."""
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.keep(_compute_fingerprints(docs, shingle_words))
        canonical_keys = (
            _group_fingerprints(fingerprints, max_distance, slice_size)
            .filter("leads")
            .select("first.*")
        )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(DOC_KEY)
        .join(canonical_keys, list(DOC_KEY))
        .select("row.*")
    )


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build bit masks so that any two fingerprints within the distance match under at least one.

    More fingerprints need more blocks, giving more masks and longer keys. At distance 4 there are
    15 masks of about 21 bits, 35 of 27 bits from 42 million, and 70 of 32 bits from 3 billion.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("The distance must be from 0 to 16 bits")
    blocks_per_key = 2
    while num_fingerprints > _MAX_EXPECTED_COLLISIONS * 2 ** (
        64 * blocks_per_key / (max_distance + blocks_per_key)
    ):
        blocks_per_key += 1
    num_blocks = max_distance + blocks_per_key
    blocks = [
        (1 << 64 * (i + 1) // num_blocks) - (1 << 64 * i // num_blocks)
        for i in range(num_blocks)
    ]
    return (
        np.array(list(map(sum, combinations(blocks, blocks_per_key))), np.uint64)
        .view(np.int64)
        .tolist()
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its exact and near duplicates."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return docs.select("doc_id", *doc_key(), simhash(text_bytes()).alias("fingerprint"))


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, slice_size: int
) -> DataFrame:
    """Assign each distinct fingerprint to a connected component.

    ``first`` is its smallest document key, and ``leads`` flags the component's canonical document.
    """
    with Scratch(fingerprints.sparkSession) as scratch:
        nodes = scratch.keep(
            fingerprints.groupBy(col("fingerprint").alias("node")).agg(
                F.min("doc_id").alias("doc_id"), F.min(struct(*DOC_KEY)).alias("first")
            )
        )
        edges = _find_near_duplicate_edges(nodes, max_distance, slice_size, scratch)
        labelled_nodes = scratch.keep(connected_components(nodes, edges, steps=2))
        canonical_docs = labelled_nodes.groupBy("component").agg(
            F.min("doc_id").alias("component_id"), F.min("first").alias("leader")
        )
        return materialize(
            skew_join(
                labelled_nodes, scratch.keep(canonical_docs), ["component"]
            ).select(
                col("node").alias("fingerprint"),
                "component_id",
                "first",
                (col("first") == col("leader")).alias("leads"),
            )
        )


def _find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, slice_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within the distance."""
    masks = map(lit, build_block_masks(max_distance, nodes.count()))
    bucket_keys = [xxhash64(mask, col("node").bitwiseAND(mask)) for mask in masks]
    bucketed = nodes.select("node", explode(array(*bucket_keys)).alias("bucket"))
    slice_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / slice_size).alias("slices")
    )
    skewed_buckets = scratch.keep(slice_counts.filter(col("slices") > 1))
    if skewed_buckets.isEmpty():
        return scratch.keep(
            _find_edges_within_slices(
                bucketed.withColumn("slice", lit(0)), max_distance
            )
        )

    sliced = skew_join(bucketed, skewed_buckets, ["bucket"], "left").withColumn(
        "slice", pmod(xxhash64("bucket", "node"), coalesce("slices", lit(1)))
    )
    edges = scratch.keep(_find_edges_within_slices(sliced, max_distance))
    skewed_nodes = scratch.keep(sliced.filter(col("slices").isNotNull()))
    skewed_nodes = scratch.keep(connected_components(skewed_nodes, edges, steps=2))
    return edges.unionByName(
        scratch.keep(_find_edges_across_slices(skewed_nodes, max_distance, scratch))
    )


def _find_edges_within_slices(sliced: DataFrame, max_distance: int) -> DataFrame:
    keys = ["bucket", "slice"]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, keys):
            nodes = table["node"].to_numpy()
            offsets = run_offsets(*[table[key].to_numpy() for key in keys])
            roots = nodes[find_component_roots(nodes, offsets, max_distance)]
            yield pa.record_batch({"source": nodes, "target": roots}).filter(
                nodes != roots
            )

    partitioned = (
        sliced.select(*keys, "node")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "node")
    )
    return partitioned.mapInArrow(find_edges, "source long, target long").distinct()


def _find_edges_across_slices(
    skewed_nodes: DataFrame, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Find the edges missed by splitting skewed buckets into slices.

    Most near duplicates in a skewed bucket already share a component, and edges inside it are
    redundant. Only nodes outside the bucket's largest component are replicated to all its slices.
    """
    sizes = skewed_nodes.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(
        max_by("component", "count").alias("component")
    )
    remaining_nodes = skew_join(
        skewed_nodes, scratch.keep(largest), ["bucket", "component"], "left_anti"
    )
    replicated_nodes = remaining_nodes.select(
        "bucket",
        explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
        col("node").alias("visitor"),
        col("component").alias("home"),
    )
    is_near_duplicate = (
        bit_count(col("visitor").bitwiseXOR(col("node"))) <= max_distance
    )
    edge = struct(col("visitor").alias("source"), col("node").alias("target"))
    return (
        replicated_nodes.join(skewed_nodes, ["bucket", "slice"])
        .filter(is_near_duplicate & (col("home") != col("component")))
        .groupBy("home", "component")
        .agg(F.min(edge).alias("link"))
        .select("link.*")
    )
