"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.execution import materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for each node with an edge to another node.

    ``raw_edges_df`` has two id columns; direction, duplicates, self-loops and nulls are ignored. The iteration count
    grows logarithmically with the size of the largest component. Adjacency lists are never collected: the minimum
    neighbour is aggregated, materialized and joined back, which lets Spark split skewed joins on high-degree nodes.
    Every step is checkpointed in the shared directory.
    """
    edges_df = raw_edges_df.toDF("one", "other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges_df = materialize(edges_df.where("high > low").distinct())
    while True:
        neighbours_df = edges_df.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        neighbour_bounds_df = neighbours_df.groupBy("node").agg(
            F.min("neighbour").alias("least"), F.max("neighbour").alias("greatest")
        )
        neighbour_bounds_df = materialize(neighbour_bounds_df.where("least < node"))
        # Converged once the graph is a star forest: a node with a smaller neighbour has no other neighbours.
        if not neighbour_bounds_df.where("greatest > least").count():
            roots_df = edges_df.selectExpr("low AS id", "low AS component").distinct()
            return edges_df.selectExpr("high AS id", "low AS component").unionByName(
                roots_df
            )
        edges_df = _small_star(_large_star(edges_df, neighbour_bounds_df))


def _large_star(edges_df: DataFrame, neighbour_bounds_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = edges_df.join(
        neighbour_bounds_df.selectExpr("node AS low", "least"), "low", "left"
    )
    return materialize(joined_df.selectExpr("high", "coalesce(least, low) AS low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = materialize(
        edges_df.groupBy("high").agg(F.min("low").alias("least"))
    )
    new_edges_df = edges_df.join(min_neighbour_df, "high").selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    )
    return materialize(new_edges_df.distinct())
