"""Test the sharded HNSW index against brute-force nearest neighbour search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from ledgerlight.llm.kernels.hnsw import NO_NODE, Graph, normalize_vectors
from ledgerlight.llm.neighbours import build_index, embedding_neighbours, search_index
from ledgerlight.storage.scratch import materialize
from tests.llm.corpora import stored, with_conflicting_columns

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def table(spark, rows: list[tuple]) -> DataFrame:
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    )


def recall(hits: list, rows: list[tuple], stride: int) -> float:
    """Return recall@5, asserting that the scores and ranks of all hits are correct."""
    ids, vectors = np.array([row[0] for row in rows]), np.array(
        [row[1] for row in rows]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    is_true_neighbour = []
    for query_idx in np.flatnonzero(ids % stride == 0):
        similarities = {
            i: c
            for i, c in zip(ids, vectors @ vectors[query_idx])
            if i != ids[query_idx]
        }
        query_hits = sorted(hit for hit in hits if hit.query_id == ids[query_idx])
        assert [hit.rank for hit in query_hits] == [1, 2, 3, 4, 5]
        assert query_hits == sorted(
            query_hits, key=lambda hit: (-hit.score, hit.vec_id)
        )
        assert all(
            hit.score == pytest.approx(similarities[hit.vec_id], abs=1e-14)
            for hit in query_hits
        )
        true_neighbours = sorted(
            similarities, key=lambda i: (-round(similarities[i], 13), i)
        )[:5]
        is_true_neighbour += [hit.vec_id in true_neighbours for hit in query_hits]
    return np.mean(is_true_neighbour)


@pytest.mark.parametrize("clusters, spread", [(1, 100.0), (30, 0.02)])
def test_single_graph_has_valid_layers_and_high_recall(clusters, spread):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(clusters, 64))[rng.integers(clusters, size=4200)]
    unit_vectors = normalize_vectors(centres + spread * rng.normal(size=centres.shape))
    graph = Graph.build(unit_vectors[:4000], degree=16, breadth=64)
    queries = unit_vectors[4000:]

    assert [layer.shape for layer in graph.layers] == [(4000, 32), (250, 16), (15, 16)]
    for layer in graph.layers:
        for node, row in enumerate(layer):
            neighbours = row[row != NO_NODE]
            assert node not in neighbours and 0 < len(neighbours) == len(
                set(neighbours)
            )
            assert neighbours.max() < len(layer)
    true_neighbours = np.argsort(-queries @ unit_vectors[:4000].T)[:, :5]
    assert (
        np.mean(
            [
                np.isin(*pair)
                for pair in zip(true_neighbours, graph.search(queries, 128))
            ]
        )
        > 0.97
    )


@pytest.mark.usefixtures("as_if_large")
def test_merges_shards_and_blocks_and_breaks_ties_by_id(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index_df = materialize(build_index(table(spark, rows), shard_size=700))
    shards = [row.ids for row in index_df.select("ids").collect()]
    assert sorted(sum(shards, [])) == list(range(3000)) and max(map(len, shards)) < 700

    hits = search_index(index_df, table(spark, rows[::20]), block_size=40).collect()
    assert recall(hits, rows, 20) > 0.98
    assert [hit.vec_id for hit in sorted(hits) if hit.query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1, 0])] * 2 + [
        (2, [1e300, 0]),
        (3, [0, 1e-300]),
        (3, [5, 5]),
        (4, [-2, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0]), (5, [1, 0, 0])],
    )
    hits = sorted(
        map(
            tuple,
            search_index(materialize(build_index(vectors_df)), vectors_df).collect(),
        )
    )
    assert [hit[0] for hit in hits] == [1] * 3 + [2] * 3 + [3] * 3 + [4] * 3
    assert hits[:3] == [(1, 1, 2, 1.0), (1, 2, 3, 0.0), (1, 3, 4, -1.0)]
    assert [hit[2] for hit in hits[6:9]] == [1, 2, 4]


def test_empty_index_returns_no_rows(spark):
    assert (
        search_index(
            build_index(table(spark, [])), table(spark, [(1, [1.0])])
        ).collect()
        == []
    )


def test_recall_on_sample_embeddings(spark, large_folder):
    rows = stored(large_folder, "embeddings", "vec_id", "embedding")
    assert recall(embedding_neighbours(spark, large_folder).collect(), rows, 50) >= 0.98
