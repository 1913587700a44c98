"""Connected and strongly connected components of an edge list of ``source`` and ``target`` ids.

Both algorithms use label propagation and graph contraction. Each node takes the minimum id in its
neighbourhood as its label, nodes known to share a component are merged, and the process repeats on
the remaining edges. Every contraction is materialized, so losing an executor recomputes at most
the current one.

Ids are hashed first, so that a chain of increasing ids is not a worst case. The number of passes
for a long chain is then logarithmic in its length.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct, when, xxhash64

from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.skew import HeavyKeys
from ledgerlight.storage.scratch import Scratch, materialize

# Number of hops a label propagates between materializations.
_STEPS_PER_PASS = 5
# Initial pass limit. Labels that have not converged by then are used for merging, then reset.
_FIRST_PASS_BUDGET = 24

_ENDPOINT_COLUMNS = ("source", "target")
_LABEL_KEY = ("backward", "node")


def connected_components(
    nodes: DataFrame, edges: DataFrame, steps: int = _STEPS_PER_PASS
) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each ``node``.

    A node is in the same component as any label that reaches it, so labels need not converge. They
    propagate ``steps`` hops between materializations; use fewer steps for graphs with short paths.
    """
    edges, merges = _hash_edge_ids(edges), []
    with Scratch(edges.sparkSession) as edge_scratch:
        while not merges or not edges.isEmpty():
            routes = _build_propagation_routes(edges, directed=False)
            labels = _propagate_labels(
                routes, _initialize_labels(routes), HeavyKeys(routes, _LABEL_KEY), steps
            )
            merges.append(
                materialize(labels.select("node", F.col("label").alias("merged")))
            )
            edges = edge_scratch.save(
                _contract_edges(_join_endpoint_attributes(edges, merges[-1]))
            )
    return _assign_components(nodes, merges)


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the strongly connected component of each ``node``.

    Each node gets two labels: the minimum id that can reach it and the minimum id it can reach. If
    they are equal, the node is on a cycle with that id. Once the labels have converged, an edge
    between nodes with different labels cannot be on a cycle and is dropped.
    """
    edges = _hash_edge_ids(edges)
    merges = []
    max_passes = _FIRST_PASS_BUDGET
    with Scratch(edges.sparkSession) as edge_scratch:
        while not merges or not edges.isEmpty():
            with Scratch(edges.sparkSession) as label_scratch:
                routes = label_scratch.keep(
                    _build_propagation_routes(_prune_dead_ends(edges), directed=True)
                )
                labels, converged = _propagate_until_converged(
                    routes, max_passes, label_scratch
                )
                merges.append(materialize(_resolve_merges(labels)))
            labelled_edges = _join_endpoint_attributes(edges, merges[-1])
            if converged:
                labelled_edges = labelled_edges.filter(
                    F.col("source_labels") == F.col("target_labels")
                )
            else:
                max_passes *= 2
            edges = edge_scratch.save(_contract_edges(labelled_edges))
    return _assign_components(nodes, merges)


def _hash_id(column: str) -> Column:
    """Hash an id to a pseudo-random value. The hash is collision-free for a single 64-bit input."""
    return xxhash64(F.col(column).cast("long"))


def _hash_edge_ids(edges: DataFrame) -> DataFrame:
    return edges.select(
        *[_hash_id(endpoint).alias(endpoint) for endpoint in _ENDPOINT_COLUMNS]
    )


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edges or whose target has no outgoing edges."""
    pruned = edges
    for endpoint, opposite in zip(
        _ENDPOINT_COLUMNS, reversed(_ENDPOINT_COLUMNS), strict=True
    ):
        opposite_ids = edges.select(F.col(opposite).alias(endpoint)).distinct()
        pruned = skew_join(
            pruned, opposite_ids, [endpoint], "left_semi", HeavyKeys(edges, [endpoint])
        )
    return pruned


def _build_propagation_routes(edges: DataFrame, directed: bool) -> DataFrame:
    """Build the routes for each node's label: forward edges, reversed edges and self-loops."""

    def build_route(backward: bool, node: str, receiver: str) -> Column:
        return struct(
            lit(backward).alias("backward"),
            F.col(node).alias("node"),
            F.col(receiver).alias("receiver"),
        )

    edge_routes = [
        build_route(False, "source", "target"),
        build_route(directed, "target", "source"),
    ]
    self_loops = [
        build_route(backward, col, col)
        for backward in {False, directed}
        for col in _ENDPOINT_COLUMNS
    ]
    return edges.select(inline(array(*edge_routes, *self_loops))).distinct()


def _initialize_labels(routes: DataFrame) -> DataFrame:
    return _select_min_labels(routes.withColumn("label", F.col("node")))


def _select_min_labels(messages: DataFrame) -> DataFrame:
    """Return the minimum ``label`` per receiver, with ``moved`` set if its label changed."""
    current_label = F.min(when(F.col("node") == F.col("receiver"), F.col("label")))
    return messages.groupBy("backward", F.col("receiver").alias("node")).agg(
        F.min("label").alias("label"), (F.min("label") < current_label).alias("moved")
    )


def _propagate_labels(
    routes: DataFrame, labels: DataFrame, heavy_keys: HeavyKeys, steps: int
) -> DataFrame:
    """Run one propagation pass. Its steps form one Spark query and reuse the shuffle of routes."""
    for _ in range(steps):
        labels = _select_min_labels(
            skew_join(routes, labels, _LABEL_KEY, heavy=heavy_keys)
        )
    return labels


def _propagate_until_converged(
    routes: DataFrame, max_passes: int, scratch: Scratch
) -> tuple[DataFrame, bool]:
    """Return the labels after at most ``max_passes`` passes, and whether they converged."""
    labels = _initialize_labels(routes)
    heavy_keys = HeavyKeys(routes, _LABEL_KEY)
    for _ in range(max_passes):
        labels = scratch.save(
            _propagate_labels(routes, labels, heavy_keys, _STEPS_PER_PASS)
        )
        if labels.filter("moved").isEmpty():
            return labels, True
        # Pointer jumping: any id that reaches a node's label also reaches the node.
        pointers = labels.select("backward", "label", "node").toDF(*_LABEL_KEY, "asker")
        resolved = skew_join(pointers, labels, _LABEL_KEY)
        labels = resolved.select("backward", F.col("asker").alias("node"), "label")
    return labels, False


def _resolve_merges(labels: DataFrame) -> DataFrame:
    """Return each node's two ``labels`` and the node it is ``merged`` into (itself by default)."""
    label = F.col("label")
    backward = F.col("backward")
    label_pair = array(F.min(when(~backward, label)), F.min(when(backward, label)))
    merged = when(F.min(label) == F.max(label), F.min(label)).otherwise(F.col("node"))
    return labels.groupBy("node").agg(
        label_pair.alias("labels"), merged.alias("merged")
    )


def _join_endpoint_attributes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join node attributes onto both endpoints of each edge, as ``source_*`` and ``target_*``."""
    joined = edges
    for endpoint in _ENDPOINT_COLUMNS:
        names = [
            endpoint if name == "node" else f"{endpoint}_{name}"
            for name in nodes.columns
        ]
        joined = skew_join(
            joined, nodes.toDF(*names), [endpoint], heavy=HeavyKeys(edges, [endpoint])
        )
    return joined


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Map edges onto their merged endpoints, dropping self-loops and duplicates."""
    contracted = edges.select("source_merged", "target_merged").toDF(*_ENDPOINT_COLUMNS)
    return contracted.filter(F.col("source") != F.col("target")).distinct()


def _assign_components(nodes: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """Resolve each node through all merges. Later merges are smaller, so they are joined first."""

    def compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
        mapping = later.select(
            F.col("node").alias("merged"), F.col("merged").alias("onward")
        )
        joined = skew_join(earlier, mapping, ["merged"], "left")
        return joined.withColumn("merged", coalesce("onward", "merged")).drop("onward")

    unmerged = nodes.withColumn("merged", _hash_id("node"))
    return reduce(compose_merges, [*reversed(merges), unmerged]).withColumnRenamed(
        "merged", "component"
    )
