"""Connected components, computed with Spark for a full graph or in memory within a task for a small one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pricefall.llm.runtime import Materializer
from pricefall.llm.skew import skew_join


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``node`` and ``other``. Large-star and small-star steps alternate until every
    component is a star (Kiveris et al., 2014). Neither step increases the edge count, and the number of
    iterations grows with the logarithm of a component's size, not with its diameter.
    """
    # Orient the edges so that ``node > other`` holds from here on.
    oriented_edges = edges.where("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented_edges.distinct())
    while True:
        reversed_edges = edges.selectExpr("other AS node", "node AS other")
        min_neighbours_df = materialize(
            _find_min_neighbours(edges.union(reversed_edges))
        )
        if min_neighbours_df.where("smallest < node AND degree > 1").isEmpty():
            return edges.withColumnRenamed("other", "root")
        large_star_df = skew_join(reversed_edges, min_neighbours_df, "node", "degree")
        edges = materialize(
            large_star_df.selectExpr("other AS node", "least(node, smallest) AS other")
        )
        small_star_df = skew_join(
            edges, materialize(_find_min_neighbours(edges)), "node", "degree"
        )
        edges = materialize(
            small_star_df.selectExpr(
                "if(other = smallest, node, other) AS node", "smallest AS other"
            ).distinct()
        )


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("smallest"), count("*").alias("degree")
    )
