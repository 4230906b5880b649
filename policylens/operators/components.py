"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases
the edge count, and a chain of n nodes converges in about log n iterations. Each step is an
aggregation and a join, so a high-degree node's neighbours are never collected in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from policylens.operators.joins import join_summary
from policylens.runtime import checkpoint

# The number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the minimum id in its component.

    The root of a component has no row of its own.
    """
    directed_edges = edges.select(
        greatest(*edges.columns).cast("long").alias("node"),
        least(*edges.columns).cast("long").alias("root"),
    ).filter(col("node") != col("root"))
    while True:
        directed_edges = checkpoint(_compress_paths(directed_edges, edges_per_chunk))
        if _has_converged(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that node's own minimum root, if it has one."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = join_summary(edges, min_roots, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_summary(edges, _get_min_roots(edges), "node")
    return joined.select(source_node.alias("node"), col("lowest").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    is_node = col("role") == "node"
    id_counts = (
        edges.unpivot([], ["node", "root"], "role", "id")
        .groupBy("id")
        .agg(count_if(is_node).alias("as_node"), count("*").alias("in_all"))
    )
    return id_counts.filter((col("as_node") > 0) & (col("in_all") > 1)).isEmpty()


def _compress_paths(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Run union-find on each chunk of a partition, linking nodes to their minimum reachable id.

    Resolving each chunk locally reduces the number of iterations. The helpers are nested so that
    they are serialized with the task and executors don't need this package installed.
    """

    def union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches)]
        )
        ids, indices = np.unique(endpoints, return_inverse=True)
        left, right = indices.reshape(2, -1)
        root = np.arange(len(ids))
        while (roots_differ := root[left] != root[right]).any():
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
        is_non_root = ids[root] != ids
        return pa.record_batch(
            {"node": ids[is_non_root], "root": ids[root][is_non_root]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield union_find(chunk)
                chunk = []
        if chunk:
            yield union_find(chunk)

    rebalanced = edges.hint("rebalance", "root")
    return rebalanced.mapInArrow(process_partition, "node long, root long").distinct()
