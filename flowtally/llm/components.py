"""Cluster near-duplicates into connected components without materialising all similar pairs.

Similarity operators compare *nodes*, each representing all exact duplicates of one value, in
tiles of bounded size. A tile emits one row per linked node, with its link count and the root of
its component within the tile. Spark then merges these local components into global ones.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.staging import Store

REPORT_SCHEMA = "node long, root long, links long"


class TileLinkAccumulator:
    """Track link counts and connected components for one tile using vectorised union-find."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._root = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the nodes at these indices pairwise. Pass each pair once, in one direction."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while len(left):
            left, right = self._root[left], self._root[right]
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def report(self) -> pa.RecordBatch:
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._root, self._nodes)
        linked = np.flatnonzero(self._links)
        columns = (
            self._nodes[linked],
            min_nodes[self._root[linked]],
            self._links[linked],
        )
        return pa.record_batch(list(columns), ["node", "root", "links"])


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Given edges (`node`, `root`), map each `node` to the smallest in its component, the `root`.

    The roots themselves are omitted. Each iteration makes a node's smallest neighbour its parent,
    points the node at its grandparent (pointer jumping), and rewires its other edges to the parents
    of their endpoints. Path lengths halve on each iteration, and no step collects a node's
    adjacency list.
    """
    edges = store(_canonicalise_edges(edges))
    while not _is_star_forest(edges):
        parents = store(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        source = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        rewired = joined.select(
            source.alias("node"), F.coalesce("above", "root").alias("root")
        )
        edges = store(_canonicalise_edges(rewired))
    return edges


def with_components(
    nodes: DataFrame, tile_reports: DataFrame, store: Store
) -> DataFrame:
    """Add `n_links`, `component_id` and `leads` to nodes (`node`, `first_id`, `copies`).

    `n_links` is the number of other rows linked to each of the node's rows, including its exact
    duplicates. `component_id` is the smallest `first_id` in the connected component, and `leads`
    flags the single representative node that supplies it.
    """
    tile_reports = store(tile_reports)
    roots = connected_components(tile_reports, store)
    link_counts = tile_reports.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_nodes = store(
        nodes.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    nulls_last = F.struct(
        F.col("first_id").isNull().alias("unnamed"), "first_id", "node"
    )
    representatives = store(
        labelled_nodes.groupBy("root").agg(F.min(nulls_last).alias("leader"))
    )
    return labelled_nodes.join(representatives, "root").select(
        *nodes.columns,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("leader.first_id").alias("component_id"),
        (F.col("leader.node") == F.col("node")).alias("leads"),
    )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from the larger node to the smaller, and deduplicate."""
    return (
        edges.where(F.col("node") != F.col("root"))
        .select(
            F.greatest("node", "root").alias("node"),
            F.least("node", "root").alias("root"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("upper").alias("upper"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("upper") == 1) & (F.col("degree") > 1)).count() == 0
