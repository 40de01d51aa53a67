"""Connected components for graphs of any size."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from termwise.llm.frames import broadcast_if_small, stored


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column undirected edge list to ``root``, the smallest node in its component.

    In each iteration a node takes its smallest neighbour as its parent. Parent edges are shortcut to the grandparent
    and all other edges are rewired to the parents of both endpoints (Liu and Tarjan, 2019), so long paths halve until
    every component is a star.
    """
    edges = stored(_distinct_edges(edge_list, *map(col, edge_list.columns)))
    while True:
        parents = broadcast_if_small(
            edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("root"))
        )
        edges_with_parents = edges.join(
            parents.toDF("high", "above_high"), "high"
        ).join(parents.toDF("low", "above_low"), "low", "left")
        is_parent_edge = col("low") == col("above_high")
        if (
            edges_with_parents.filter(
                ~is_parent_edge | col("above_low").isNotNull()
            ).count()
            == 0
        ):
            return parents
        new_src = when(is_parent_edge, col("high")).otherwise(col("above_high"))
        edges = stored(
            _distinct_edges(edges_with_parents, new_src, coalesce("above_low", "low"))
        )


def _distinct_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return df.filter(src != dst).select(*endpoints).distinct()


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run task-local union-find on the edges (``left``, ``right``) and return each node's smallest reachable index."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
