"""Connected components of an undirected graph, each labelled by its smallest node id."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit, pmod, xxhash64

from shelfcast.operators.joins import join_group_aggregates
from shelfcast.sources.workspace import Materializer

EDGES_PER_TASK = 2**20


def build_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a star forest, with one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def find_connected_components(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (`node`, `root`) for every node except the smallest of each component, given a two-column edge list.

    Each iteration partitions the edges into groups of bounded size and contracts each group to a star forest. Both
    endpoints are hashed so that high-degree nodes do not cause skew. While stars from different groups still share
    nodes, the large-star and small-star steps of Kiveris et al. (2014) merge them, which converges in few iterations
    even for long chains.
    """
    edges = materialize(edges.toDF("node", "root"))
    while True:
        n_groups = math.ceil(edges.count() / edges_per_task) or 1
        groups = edges.withColumn(
            "group", pmod(xxhash64("node", "root"), lit(n_groups))
        ).groupBy("group")
        edges = materialize(
            groups.applyInArrow(_contract_edges, "node long, root long")
        )
        if n_groups == 1 or _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(materialize(_large_star(edges))))


def _contract_edges(edges: pa.Table) -> pa.Table:
    return pa.table(
        list(build_star_forest(edges["node"].to_numpy(), edges["root"].to_numpy())),
        ["node", "root"],
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return node_stats.filter("least < node AND degree > 1").isEmpty()


def _find_min_neighbours(directed_edges: DataFrame) -> DataFrame:
    return directed_edges.groupBy("node").agg(
        count("*").alias("degree"), F.min(least("node", "other")).alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _find_min_neighbours(_symmetrize_edges(edges)).withColumnRenamed(
        "node", "root"
    )
    return join_group_aggregates(
        edges, min_neighbours, ["root"], "degree", ["node"]
    ).selectExpr("node", "least AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges.toDF("node", "other"))
    neighbour_edges = join_group_aggregates(
        edges, min_neighbours, ["node"], "degree", ["root"]
    ).select("root", "least")
    return (
        neighbour_edges.union(min_neighbours.select("node", "least"))
        .toDF("node", "root")
        .filter("node <> root")
        .distinct()
    )
