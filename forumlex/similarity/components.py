"""Connected components by alternating star contraction (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter,
and adjacency lists are never collected. Each task first contracts the edges in its own partition,
like a map-side combiner, which saves most of the iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlex.plans.joins import lookup_join
from forumlex.sources.scratch import materialize

# A task flushes its union-find state once it holds this many nodes, about 100 MB.
NODES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, nodes_per_task: int = NODES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, given edges (``high``, ``low``) with high > low.

    The root is the minimum node of the component. Roots have no row of their own.
    """
    edges = materialize(
        _contract_locally(edges.select("high", "low"), nodes_per_task), "links"
    )
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges.toDF("node", "root")


def _contract_locally(edges: DataFrame, nodes_per_task: int) -> DataFrame:
    """Point each node to its local root using per-partition union-find, preserving components."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while node in parents:
                parent = parents[node]
                parents[node] = parents.get(parent, parent)
                node = parents[node]
            return node

        def flush(schema: pa.Schema) -> pa.RecordBatch:
            star_edges = pa.record_batch(
                [list(parents), [find_root(node) for node in parents]], schema
            )
            parents.clear()
            return star_edges

        for batch in batches:
            for high, low in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
                low_root, high_root = sorted((find_root(high), find_root(low)))
                if low_root != high_root:
                    parents[high_root] = low_root
                if len(parents) >= nodes_per_task:
                    yield flush(batch.schema)
        if parents:
            yield flush(batch.schema)

    return edges.hint("rebalance").mapInArrow(union_find, edges.schema)


def _lowest_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _lowest_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _lowest_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
