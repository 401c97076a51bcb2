"""Compute connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from ratemill.sources.scratch import materialize


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``: the minimum of the node in ``endpoint_col`` and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined = edges.join(
        min_neighbours.withColumnRenamed("node", endpoint_col), endpoint_col, "left"
    )
    return joined.withColumn("lowest", coalesce("lowest", endpoint_col))


def _large_small_star_step(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to its neighbourhood minimum."""
    large_star = (
        _with_min_neighbour(edges, "low").selectExpr("high", "lowest AS low").distinct()
    )
    high_expr = "if(low = lowest, high, low) AS high"
    return (
        _with_min_neighbour(large_star, "high")
        .selectExpr(high_expr, "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("max(is_high) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes are excluded from the result.
    """
    pairs = edges.toDF("a", "b").filter("a <> b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) high", "least(a, b) low").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_large_small_star_step(edges))
    return edges.selectExpr("high AS node", "low AS root")
