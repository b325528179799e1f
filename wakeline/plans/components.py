"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is polylogarithmic in the component size, regardless of diameter, and the edge
count never exceeds the input's. The module is pickled by value, so executors need not import it.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from wakeline.functions.sql import named_columns
from wakeline.plans.groups import join_totals, with_group_totals
from wakeline.plans.scratch import materialize, scratch_scope

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges a task buffers for path compression before the shuffle. This bounds its memory usage.
BLOCK_EDGES = 500_000


def group_connected_nodes(
    memberships: DataFrame, node_column: str, link_columns: Sequence[str]
) -> DataFrame:
    """Group nodes that are transitively connected by shared values of ``link_columns``.

    Nodes that share a value are connected to their minimum node rather than pairwise, so a value
    shared by many nodes adds only one edge per node.

    Returns:
        The string column ``node_column`` and ``component``, the minimum node of its component. These
        root nodes are omitted from the result, and therefore so are isolated nodes.
    """
    edges = with_group_totals(memberships, link_columns, low=f"min({node_column})")
    return connected_components(edges, node_column, "low").withColumnRenamed(
        "node", node_column
    )


@scratch_scope()
def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Compute the connected components of an edge list with endpoint columns ``left`` and ``right``.

    Returns:
        ``node`` and ``component``, the minimum node of its component. These root nodes are omitted. Self-loops,
        duplicate edges and edges with a null endpoint are ignored. Only the result is kept in scratch storage.
    """
    edges = edges.selectExpr(
        f"greatest({left}, {right}) AS high", f"least({left}, {right}) AS low"
    )
    edges = materialize(edges.filter("high != low"), "edges")
    # Fewer, fuller partitions let each task compress more paths locally.
    num_partitions = edges.count() // BLOCK_EDGES + 1
    while True:
        edges = materialize(
            _compress_local_paths(edges.coalesce(num_partitions)), "stars"
        )
        if _is_star_forest(edges):
            return materialize(
                edges.selectExpr("high AS node", "low AS component"),
                "components",
                is_result=True,
            )
        edges = _small_star(_large_star(edges)).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(*named_columns(lowest="min(low)"))
        .selectExpr("high AS low", "lowest")
    )
    return join_totals(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return with_group_totals(edges, ["high"], lowest="min(low)").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(*named_columns(unsettled="bool_or(is_high) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )


def _compress_local_paths(edges: DataFrame) -> DataFrame:
    """Compress paths within each partition into stars, acting as a map-side combiner before the shuffle."""
    block_edges = BLOCK_EDGES

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= block_edges:
                yield _build_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(pa.Table.from_batches(buffer))

    return edges.mapInArrow(compress_partition, edges.schema)


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes = pa.chunked_array(edges["high"].chunks + edges["low"].chunks).unique().sort()
    left, right = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("high", "low")
    )
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        {"high": nodes.take(non_roots), "low": nodes.take(parent[non_roots])}
    )
