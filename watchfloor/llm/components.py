"""Distributed connected components for graphs that are too large for one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.frames import salted_join
from watchfloor.storage.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must satisfy ``high`` > ``low``. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until every component is a star. The edge count never increases, a path of n
    nodes takes about log n iterations, and each iteration is checkpointed.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while True:
        parents = _min_neighbours(edges).withColumnRenamed("high", "low")
        joined, join_metrics = materialize_with_metrics(
            salted_join(edges, parents, ["low"], "high", "left"), moved="count(least)"
        )
        edges = joined.selectExpr("high", "coalesce(least, low) AS low")
        branch_nodes, branch_metrics = materialize_with_metrics(
            _min_neighbours(edges).filter("least < greatest"), count="count(*)"
        )
        if branch_metrics["count"]:
            edges = _merge_branches(edges, branch_nodes)
        elif not join_metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS root")
        else:
            edges = materialize(edges.distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(
        F.min("low").alias("least"), F.max("low").alias("greatest")
    )


def _merge_branches(edges: DataFrame, branch_nodes: DataFrame) -> DataFrame:
    """For each node with several smaller neighbours, connect those neighbours to the smallest."""
    return materialize(
        salted_join(edges, branch_nodes, ["high"], "low", "left")
        .selectExpr("if(low > least, low, high) AS high", "coalesce(least, low) AS low")
        .distinct()
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each (``left``, ``right``) pair using task-local union-find.

    ``roots`` maps each element to the smallest member of its set and is updated in place.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
