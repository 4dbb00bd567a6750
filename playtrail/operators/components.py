"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations grows with the logarithm of a component's size, not with its diameter, and the edge count
never increases. Neighbours are only aggregated, never collected, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import skew_join
from playtrail.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by the minimum node.

    Self-loops are ignored, so a node with no other edges is omitted from the result.
    """
    endpoints = edge_list.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = materialize(
        endpoints.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    leaves = edges.toDF("node", "component")
    return leaves.unionByName(leaves.withColumn("node", F.col("component")).distinct())


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_join(edges, _min_neighbours(edges, "high"), "high")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()
