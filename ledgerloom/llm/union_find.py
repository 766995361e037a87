"""Connected components using partition-local union-find, iterated until convergence.

Each node is hashed to a home partition, and each edge is sent to the home partitions of both endpoints. A partition
replaces its edges with a forest of depth two: each node points to its local leader (the smallest node in its
component with the same home partition), and each leader points to the component's smallest node (based on Park,
Park, Myaeng and Kang, 2016). This avoids skew: however large a component is, its root has at most one edge from
each other partition, so the component stays evenly distributed across tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    explode,
    lit,
    pmod,
    xxhash64,
)

from ledgerloom.llm.batches import ship_package
from ledgerloom.sources.storage import materialize

EDGES_PER_PARTITION = 250_000

_FOREST_SCHEMA = "node long, other long, root long, at_home boolean, is_new boolean"


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node in the component of each node 0 to n - 1, using union-find with path compression."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return parent


def connected_components(
    links: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return ``doc_id, component_id`` for every node of a two-column edge list, except each component's smallest.

    Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint are ignored. Each
    iteration is materialized to shared storage, so losing an executor only recomputes part of one iteration.
    """
    sc = links.sparkSession.sparkContext
    ship_package(sc)
    edges = (
        links.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    forest = materialize(edges, "links")
    n_partitions = max(
        sc.defaultParallelism, math.ceil(forest.count() / edges_per_partition)
    )

    # Partition the first pass by the larger endpoint only, to prune the edges of high-degree nodes before
    # they are shuffled to those nodes' home partitions.
    forest = _contract_edges(forest, n_partitions, array("node_home"))
    while True:
        forest = materialize(
            _contract_edges(forest, n_partitions, array("node_home", "other_home")),
            "forest",
        )
        if not forest.agg(bool_or("is_new")).first()[0]:
            return forest.where("at_home").selectExpr(
                "node AS doc_id", "root AS component_id"
            )


def _contract_edges(
    links: DataFrame, n_partitions: int, target_partitions: Column
) -> DataFrame:
    endpoints = {name: F.col(name).cast("long") for name in ("node", "other")}
    partition_cols = {
        f"{name}_home": pmod(xxhash64(col), lit(n_partitions))
        for name, col in endpoints.items()
    }
    routed_edges = (
        links.select(*endpoints.values())
        .withColumns(partition_cols)
        .withColumn("home", explode(array_distinct(target_partitions)))
    )
    return routed_edges.groupBy("home").applyInArrow(
        _build_local_forest, _FOREST_SCHEMA
    )


def _build_local_forest(links: pa.Table) -> pa.Table:
    """Build the forest for one partition's edges. ``is_new`` is true if it differs from the input edges."""
    endpoints, endpoint_partitions = (
        np.concatenate([links[name].to_numpy() for name in names])
        for names in (("node", "other"), ("node_home", "other_home"))
    )
    ids, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    larger, smaller = np.split(inverse_indices, 2)
    partitions = endpoint_partitions[first_indices]
    nodes = np.arange(len(ids))
    roots = find_component_roots(larger, smaller, len(ids))
    _, leaders, group_ids = np.unique(
        partitions * len(ids) + roots, return_index=True, return_inverse=True
    )
    parents = np.where(leaders[group_ids] == nodes, roots, leaders[group_ids])
    forest = {
        "node": ids,
        "other": ids[parents],
        "root": ids[roots],
        "at_home": partitions == links["home"][0].as_py(),
        "is_new": np.full(len(ids), not np.array_equal(parents[larger], smaller)),
    }
    return pa.table(forest).filter(parents != nodes)
