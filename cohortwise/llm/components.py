"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.storage import materialize

LINK_SCHEMA = "node long, parent long"


class DisjointSets:
    """Vectorized union-find over ``range(size)``."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge each pair's sets, so that ``roots`` maps every element to its set's minimum."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each node to the smallest node in its set, excluding self-loops.

        ``nodes`` maps element indices to node IDs.
        """
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, self.roots, nodes)
        parents = min_nodes[self.roots]
        has_parent = parents != nodes
        return pa.record_batch(
            {"node": nodes[has_parent], "parent": parents[has_parent]}
        )


def _build_star_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    """Convert a batch of edges into star graphs with the same connected components."""
    endpoints = np.concatenate([column.to_numpy() for column in links.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    sets = DisjointSets(len(nodes))
    sets.union(*np.split(node_indices, 2))
    return sets.links(nodes)


def _build_star_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``_build_star_edges`` to edges sorted by node, keeping a node's edges in one batch."""
    carryover = []
    for batch in batches:
        links = pa.concat_batches([*carryover, batch])
        nodes = links["node"].to_numpy()
        last_node_start = np.searchsorted(nodes, nodes[-1])
        carryover = [links[last_node_start:]]
        yield _build_star_edges(links[:last_node_start])
    yield from map(_build_star_edges, carryover)


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other edge, with their ``lowest`` parent."""
    parents_df = links.select("parent", F.lit(None).cast("long"))
    return (
        links.union(parents_df)
        .groupBy("node")
        .agg(F.min("parent").alias("lowest"), F.count("*").alias("degree"))
        .filter(F.col("lowest").isNotNull() & (F.col("degree") > 1))
        .drop("degree")
    )


def _link_to_grandparents(links: DataFrame, unconverged_df: DataFrame) -> DataFrame:
    """Link nodes to their grandparents, leaving at most one parent per node in each batch."""
    grandparents_df = unconverged_df.withColumnRenamed("node", "parent")
    relinked_df = links.join(grandparents_df, "parent", "left").select(
        "node", F.coalesce("lowest", "parent")
    )
    return relinked_df.toDF("node", "parent").mapInArrow(
        lambda batches: map(_build_star_edges, batches), LINK_SCHEMA
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component.

    Each row of ``links`` has a ``node`` and a smaller ``parent``, as in a union of spanning
    forests. Each iteration merges every node's parents and halves path lengths without increasing
    the edge count. Intermediate tables are written to shared storage, so losing an executor reruns
    only its own tasks. A skewed parent, even one with a third of all edges, is either
    pre-aggregated or goes through a join whose skewed partitions Spark can split.
    """
    while True:
        partitioned_df = links.repartition("node").sortWithinPartitions("node")
        links = materialize(
            partitioned_df.mapInArrow(_build_star_edge_batches, LINK_SCHEMA), "links"
        )
        unconverged_df = materialize(_find_unconverged_nodes(links), "unsettled-nodes")
        if unconverged_df.isEmpty():
            return links
        links = _link_to_grandparents(links, unconverged_df)
