"""Connected components: distributed over an edge table, or in memory within a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.llm.lanes import SaltingPlan


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``/``right`` pair and return the updated ``roots``.

    ``roots`` maps each node to the smallest node in its component.
    """
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return roots
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges ``a``-``b``.

    Root nodes are omitted from the result. In each iteration every node takes its smallest
    neighbor as its parent, shortcuts to its grandparent, and moves its other edges to its parent
    (Liu and Tarjan 2019). The edge count never grows, and a path graph converges in a logarithmic
    number of iterations. Each iteration is materialized to shared storage, so losing an executor
    recomputes at most one iteration.
    """
    edges = _materialize_edges(pairs, F.col("a"), F.col("b"))
    while True:
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("low").alias("parent"), F.count("*").alias("degree")
            )
        )
        if nodes.filter("parent < node AND degree > 1").isEmpty():
            return edges.toDF("node", "root")
        salting = SaltingPlan.plan(nodes, "node", "degree")
        for side, other_side in (("high", "low"), ("low", "high")):
            parents = nodes.select("node", F.col("parent").alias(f"{side}_parent"))
            edges = salting.join(
                edges.withColumn("node", F.col(side)), parents, spread=other_side
            )
        is_parent_edge = F.col("low") == F.col("high_parent")
        new_endpoint = F.when(is_parent_edge, F.col("high")).otherwise(
            F.col("high_parent")
        )
        edges = _materialize_edges(edges, new_endpoint, F.col("low_parent"))


def _materialize_edges(pairs: DataFrame, a: Column, b: Column) -> DataFrame:
    edges = pairs.filter(a != b).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    return materialize(edges.distinct())
