"""Directed triangle enumeration that avoids pairing all edges of a high-degree node."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, inline, struct

from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.skew import HeavyKeys
from ledgerlight.storage.scratch import materialize


def find_directed_triangles(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Find every cycle ``a -> b -> c -> a``, returning one row per rotation.

    Edges go from ``source`` to a different ``target``, and a cycle's edges must share the same
    ``group_keys``. Each triangle is searched for only from its lowest-degree node (Suri and
    Vassilvitskii, WWW 2011), so m edges yield O(m^1.5) candidates and a hub yields none.
    """
    edges = materialize(edges.select(*group_keys, "source", "target").distinct())
    endpoints = edges.select(
        *group_keys, explode(array("source", "target")).alias("node")
    )
    degree_ranks = endpoints.groupBy(*group_keys, "node").agg(
        struct(count("*"), "node")
    )
    ranked = edges
    for endpoint in ("source", "target"):
        join_keys = [*group_keys, endpoint]
        endpoint_ranks = degree_ranks.toDF(*join_keys, f"{endpoint}_rank")
        ranked = skew_join(
            ranked, endpoint_ranks, join_keys, heavy=HeavyKeys(edges, join_keys)
        )
    rank_increases = (col("source_rank") < col("target_rank")).alias("rising")
    oriented = materialize(ranked.select(*edges.columns, rank_increases))

    incoming = (
        oriented.filter(~col("rising")).drop("rising").toDF(*group_keys, "a", "b")
    )
    outgoing = oriented.filter("rising").drop("rising").toDF(*group_keys, "b", "c")
    wedges = incoming.join(outgoing, [*group_keys, "b"])
    closing_keys = [*group_keys, "c", "a"]
    # Estimating heavy keys would compute all candidates twice, so rely on Spark's skew join.
    triangles = wedges.join(edges.toDF(*closing_keys), closing_keys, "left_semi")
    rotations = [
        struct(
            *[col(node).alias(name) for node, name in zip(rotation, "abc", strict=True)]
        )
        for rotation in ("abc", "bca", "cab")
    ]
    return triangles.select(*group_keys, inline(array(*rotations)))
