"""Distributed connected components by alternating large-star/small-star (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.staging import stage
from traitlens.operators.joins import lookup_join
from traitlens.operators.reshape import aggregate

# Number of edges a task buffers before contracting them.
_CONTRACTION_BATCH_EDGES = 2**20


def with_representatives(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column: the ``row_key`` with the smallest id in each member's component.

    ``members`` is a materialised table of ``row_key`` and ``node``, in which any number of rows may
    share a node. ``edges`` has two nodes per row. A null id is chosen only if there is no other.
    """
    roots = component_roots(edges)
    labelled = lookup_join(members, roots, ["node"], "left", ["row_key"])
    labelled = stage(labelled.withColumn("root", F.coalesce("root", "node")))
    leader_expr = "min_by(row_key, (row_key.id IS NULL, row_key))"
    leaders = stage(aggregate(labelled, ["root"], leader=leader_expr))
    return lookup_join(labelled, leaders, ["root"], "inner", ["row_key"]).drop("root")


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    The number of iterations is logarithmic in the component size, and the edge count never grows.
    A node's neighbours are never collected into a list, only aggregated to their minimum.
    """
    edges = _contract_locally(input_edges.toDF("node", "root"))
    while not _is_star_forest(edges):
        edges = _contract_locally(_small_star(_large_star(edges)))
    return edges


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert edges to a star forest linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Compress paths within each partition, without a shuffle."""

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (column.to_numpy() for column in pa.concat_batches(batches).columns)
        return pa.record_batch(list(spanning_stars(*endpoints)), ["node", "root"])

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _CONTRACTION_BATCH_EDGES:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    return stage(edges.mapInArrow(contract_partition, "node bigint, root bigint"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = stage(
        aggregate(edges, ["node"], least="min(root)").toDF("root", "least")
    )
    joined = lookup_join(edges, min_neighbours, ["root"], "left", ["node"])
    return stage(joined.selectExpr("node", "coalesce(least, root) AS root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = stage(aggregate(edges, ["node"], least="min(root)"))
    joined = lookup_join(edges, min_neighbours, ["node"], "inner", ["root"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    nodes = aggregate(
        endpoints, ["node"], is_unsettled="bool_or(points) AND count(*) > 1"
    )
    return nodes.filter("is_unsettled").isEmpty()
