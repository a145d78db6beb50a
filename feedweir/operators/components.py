"""Compute connected components in a number of iterations logarithmic in the component size.

Follows the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Before each iteration, every task also contracts its own edges locally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least, when

from feedweir.operators.relational import join_aggregate
from feedweir.scratch import materialize


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union indices ``src`` and ``dst`` in place. ``roots`` maps each to its component's minimum."""
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite the edges so that each node points to the smallest node in its component."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    indices = np.arange(len(nodes))
    roots = indices.copy()
    merge_roots(
        roots, *(pc.index_in(edges[col], nodes).to_numpy() for col in ("node", "root"))
    )
    is_child = roots != indices
    return pa.record_batch(
        {"node": nodes.filter(is_child), "root": nodes.take(roots[is_child])}
    )


def _contract_edges(edges: DataFrame, edges_at_once: int) -> DataFrame:
    if not edges_at_once:
        return materialize(edges.distinct(), "components")

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), edges_at_once):
                buffer.append(batch.slice(start, edges_at_once))
                if sum(map(len, buffer)) >= edges_at_once:
                    yield _to_star_edges(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    return materialize(
        edges.distinct().mapInArrow(contract_partition, edges.schema).distinct(),
        "components",
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "name")
    node_stats = endpoints.groupBy("name").agg(
        count("*").alias("edges"), bool_or(F.col("end") == "node").alias("has_root")
    )
    return node_stats.filter(F.col("has_root") & (F.col("edges") > 1)).isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = join_aggregate(edges, min_roots, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_aggregate(edges, _min_root_per_node(edges), ["node"])
    node = when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root"))
    return joined.select(node.alias("node"), F.col("least").alias("root"))


def connected_components(
    edge_list: DataFrame, edges_at_once: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no output row. Each task buffers about ``edges_at_once`` edges in memory. Set it
    to 0 to disable local contraction, which takes more iterations but runs no Python UDFs.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(F.col(src) != F.col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = _contract_edges(edges, edges_at_once)
    while not _has_converged(edges):
        edges = _contract_edges(_small_star(_large_star(edges)), edges_at_once)
    return edges
