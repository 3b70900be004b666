"""Forest and graph algorithms that converge in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.operators.lookup import LookupTable
from postsift.sources.storage import ObservedMetrics, materialize, stage

_HOPS_PER_PASS = 4


def aggregate_ancestors(
    forest: DataFrame, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Combine each node's ``value`` with those of all its ancestors, nearest first.

    ``forest`` has one row per ``node``. A root's ``parent`` is null or missing from the table.
    Uses pointer jumping: each iteration follows the parent pointers computed by the previous one.
    """
    value = F.col("value")
    ancestor = F.col("_value_above")
    max_hops = 1
    while True:
        parents = LookupTable(
            forest.select("node", "parent", "value").toDF(
                "parent", "_next", "_value_above"
            ),
            "parent",
        )
        updates = {
            "parent": F.col("_next"),
            "value": F.when(ancestor.isNull(), value).otherwise(
                combine(value, ancestor)
            ),
        }
        for _ in range(_HOPS_PER_PASS):
            forest = (
                parents.attach(forest)
                .withColumns(updates)
                .drop("_next", "_value_above")
            )
        metrics = ObservedMetrics(nodes=F.count("*"), unfinished=F.count("parent"))
        forest = materialize(metrics.over(forest))
        if not metrics["unfinished"]:
            return forest.drop("parent")
        max_hops *= _HOPS_PER_PASS + 1
        if max_hops > metrics["nodes"]:
            raise ValueError("A node is its own ancestor.")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component``, the smallest node in its connected component.

    ``edges`` has the columns ``a`` and ``b``. Each iteration links nodes to their smallest
    neighbour and contracts the resulting trees into their roots.
    """
    labelled = nodes.withColumn("component", F.col("node"))
    while True:
        metrics = ObservedMetrics(edges=F.count("*"))
        oriented_edges = edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges = stage(
            metrics.over(oriented_edges.filter(F.col("a") != F.col("b")).distinct())
        )
        if not metrics["edges"]:
            return labelled
        forest = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent"), F.min("b").alias("value")
        )
        trees = aggregate_ancestors(forest, lambda _, ancestor: ancestor)
        roots = LookupTable(
            trees.withColumnsRenamed({"node": "_node", "value": "_root"}), "_node"
        )
        edges = _map_to_roots(_map_to_roots(edges, "a", roots), "b", roots)
        labelled = _map_to_roots(labelled, "component", roots)


def _map_to_roots(df: DataFrame, column: str, roots: LookupTable) -> DataFrame:
    joined = roots.attach(df.withColumnRenamed(column, "_node"))
    return joined.withColumn(column, F.coalesce("_root", "_node")).drop(
        "_node", "_root"
    )
