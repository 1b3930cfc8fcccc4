"""Cluster near-duplicates using connected components, without enumerating all pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from flawdex.operators.graphs import connected_components
from flawdex.operators.skew import salted_join
from flawdex.sources.workspace import checkpoint, staging


def local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``n_nodes - 1`` to the smallest node in its connected component.

    This lets a task emit one node-to-root edge per node instead of every edge it found.
    """
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def with_component_min_key(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``first`` column holding the minimum ``key`` in each member's connected component.

    Members are connected if they share a ``node`` or if a path of edges (``one``, ``other``) links
    their nodes. Every table here scales with the number of members, so none is broadcast.
    """
    with staging(members.sparkSession) as stage:
        components = connected_components(edges).hint("merge")
        joined = salted_join(members, components, ["node"], spread_by="key", how="left")
        labelled = stage(joined.withColumn("component", coalesce("component", "node")))
        min_keys = stage(labelled.groupBy("component").agg(F.min("key").alias("first")))
        result = salted_join(
            labelled, min_keys.hint("merge"), ["component"], spread_by="key"
        )
        return checkpoint(result.drop("component"))
