"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import materialize
from txnrisk.operators.joins import lookup_join


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to at most one per node, pointing to its smallest reachable node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def component_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node``, given edges from ``node`` to a smaller ``parent``.

    The root is the smallest node in the component and has no row of its own. Two edge rewrites
    alternate until every component is a star, in a number of iterations logarithmic in its size
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Neighbours are only
    aggregated and joined, so no task has to collect an entire component.
    """
    edges = _deduplicate_and_materialize(edges.withColumn("moved", F.lit(True)))
    while not edges.where("moved").isEmpty():
        edges = _attach_to_grandparents(_merge_parents(edges))
    return edges.select("node", F.col("parent").alias("root"))


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach its other parents to that one."""
    moved = F.col("parent") != F.col("least")
    return _deduplicate_and_materialize(
        _with_min_parent(edges, of="node").select(
            F.when(moved, F.col("parent")).otherwise(F.col("node")).alias("node"),
            F.col("least").alias("parent"),
            moved.alias("moved"),
        )
    )


def _attach_to_grandparents(edges: DataFrame) -> DataFrame:
    return _deduplicate_and_materialize(
        _with_min_parent(edges, of="parent").select(
            "node",
            F.coalesce("least", "parent").alias("parent"),
            (F.col("moved") | F.col("least").isNotNull()).alias("moved"),
        )
    )


def _with_min_parent(edges: DataFrame, of: str) -> DataFrame:
    min_parents = (
        edges.groupBy("node").agg(F.min("parent").alias("least")).toDF(of, "least")
    )
    return lookup_join(edges, min_parents, of, "left", lookup_rows=edges.count())


def _deduplicate_and_materialize(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
    )
