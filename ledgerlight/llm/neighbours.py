"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Vectors are hash-partitioned into shards of bounded size, and each shard is serialized as one row of
flat arrays that can be stored as Parquet. Each block of queries is searched against every shard.
The candidates are rescored exactly, and the top results are merged across shards.

A vector is excluded if its id is null, or if it is null, all zeros, or has a null or non-finite
component. Only vectors of the same dimension are compared. Duplicate ids are deduplicated by
keeping the lexicographically smallest vector. Other columns are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ledgerlight.llm.corpus import read_table
from ledgerlight.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from ledgerlight.llm.kernels.hnsw import (
    NO_NODE,
    WAVE_SIZE,
    Graph,
    lengths,
    rescale_vectors,
    normalize_vectors,
)
from ledgerlight.operators.skew import get_shuffle_partitions
from ledgerlight.storage.scratch import materialize

NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50

# Identical vectors share a node, whose ids are ``ids[id_offsets[node]:id_offsets[node + 1]]``.
_INDEX_SCHEMA = (
    "dimensions int, shard long, shards long, degree int, layer_sizes array<int>, "
    "neighbours array<int>, vectors array<double>, id_offsets array<long>, ids array<long>"
)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    shard_size: int = 8192,
    degree: int = 16,
    ef_construction: int = 64,
) -> DataFrame:
    """Index each ``embedding`` by ``vec_id``, in shards of about ``shard_size`` vectors.

    Each node gets ``degree`` edges, selected from its ``ef_construction`` nearest candidates.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        unique_vectors, node_ids = np.unique(
            _to_embedding_matrix(shard), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        unique_vectors = unique_vectors[order]
        node_ids = np.argsort(order)[node_ids.ravel()]
        graph = Graph.build(
            normalize_vectors(unique_vectors), degree, max(ef_construction, degree)
        )
        return pa.table(
            {
                "dimensions": shard["dimensions"][:1],
                "shard": shard["part"][:1],
                "shards": shard["parts"][:1],
                "degree": pa.array([degree], pa.int32()),
                "layer_sizes": [np.array(graph.sizes, np.int32)],
                "neighbours": [graph.neighbours],
                "vectors": [unique_vectors.ravel()],
                "id_offsets": [lengths_to_offsets(np.bincount(node_ids))],
                "ids": [
                    shard["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
                ],
            }
        )

    if degree < 2:
        raise ValueError("A graph needs a degree of at least 2")
    partitioned, _ = _partition_vectors(vectors, shard_size)
    return _repartition_and_group(partitioned, ["dimensions", "part"]).applyInArrow(
        build_shard, _INDEX_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    ef_search: int = 128,
    block_size: int = 8192,
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same columns as the indexed table. ``index`` is read twice, so materialize
    it first. The score is the cosine similarity in double precision, with ties broken by smallest
    id. A larger ``ef_search`` improves recall. With fewer than ``k`` candidates, all are returned.
    """

    def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(shard) and len(query_block)):
            return _HIT_SCHEMA.empty_table()
        return _search_shard(
            shard, query_block, k + exclude_self, max(ef_search, k + 1)
        )

    partitioned, block_counts = _partition_vectors(queries, block_size)
    shard_counts = materialize(index.select("dimensions", "shards").distinct())
    replicated_queries = partitioned.join(shard_counts, "dimensions").withColumn(
        "shard", _explode_range("shards")
    )
    replicated_shards = index.join(block_counts, "dimensions").withColumn(
        "part", _explode_range("parts")
    )
    group_keys = ["dimensions", "shard", "part"]
    hits = (
        _repartition_and_group(replicated_shards, group_keys)
        .cogroup(
            _repartition_and_group(
                replicated_queries.select(*group_keys, "vec_id", "embedding"),
                group_keys,
            )
        )
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
    )
    if exclude_self:
        hits = hits.filter(col("vec_id") != col("query_id"))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return search_index(materialize(build_index(vectors)), queries)


def _partition_vectors(
    vectors: DataFrame, target_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return valid vectors with their hash partition (``part``), and ``parts`` per dimension."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid = typed.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    dimensions = size("embedding").alias("dimensions")
    counts = materialize(
        valid.groupBy(dimensions).agg(ceil(count("*") / target_size).alias("parts"))
    )
    deduplicated = valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    with_counts = deduplicated.select("*", dimensions).join(counts, "dimensions")
    return (
        with_counts.withColumn("part", pmod(xxhash64("vec_id"), col("parts"))),
        counts,
    )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _repartition_and_group(df: DataFrame, keys: list[str]) -> GroupedData:
    """Group with a fixed partition count so Spark doesn't coalesce small but expensive groups."""
    # Re-alias the columns to avoid ambiguous references when both cogroup sides share a source.
    aliased = df.toDF(*df.columns)
    return aliased.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(
        *keys
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return rescale_vectors(
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, ef_search: int
) -> pa.Table:
    """Find each query's top ``k`` nodes in a shard, returning up to ``k`` smallest ids per node."""
    layer_sizes, neighbours, vectors, id_offsets, ids = (
        shard[name][0].values.to_numpy()
        for name in ("layer_sizes", "neighbours", "vectors", "id_offsets", "ids")
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    graph = Graph(
        normalize_vectors(vectors),
        layer_sizes.tolist(),
        shard["degree"][0].as_py(),
        neighbours,
    )
    norms, hits = lengths(vectors), []
    for start in range(0, len(query_block), WAVE_SIZE):
        queries = _to_embedding_matrix(batch := query_block[start : start + WAVE_SIZE])
        nodes = graph.search(normalize_vectors(queries), ef_search)
        dot_products = np.column_stack(
            [(vectors[column] * queries).sum(axis=1) for column in nodes.T]
        )
        scores = dot_products / (norms[nodes] * lengths(queries)[:, None])
        top_k = np.lexsort((ids[id_offsets[:-1][nodes]], -scores, nodes == NO_NODE))[
            :, :k
        ]
        nodes, scores = (
            np.take_along_axis(a, top_k, axis=1).ravel() for a in (nodes, scores)
        )
        id_counts = np.where(
            nodes == NO_NODE, 0, np.minimum(np.diff(id_offsets)[nodes], k)
        )
        query_ids = np.repeat(batch["vec_id"].to_numpy(), k)
        columns = (
            query_ids.repeat(id_counts),
            ids[concat_ranges(id_offsets[nodes], id_counts)],
            scores.repeat(id_counts),
        )
        hits.append(pa.table(list(columns), schema=_HIT_SCHEMA))
    return pa.concat_tables(hits)
