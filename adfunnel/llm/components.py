"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.operators.skew import null_safe_join
from adfunnel.sources.scratch import materialize


def connected_components(input_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a (``src``, ``dst``) edge list with its ``component``.

    A component's id is its smallest node, which has no row of its own. Self-loops, duplicate edges
    and edges with a null endpoint are ignored. Each iteration is materialized to shared storage.
    Neighbours are aggregated to their minimum and never collected, so node degree is unlimited.
    """
    oriented_df = input_df.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    edges_df = materialize(oriented_df.filter("high != low").distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "links")
    return edges_df.toDF("node", "component")


def _min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = null_safe_join(
        edges_df, _min_neighbours(edges_df, "low"), ["low"], "left"
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = null_safe_join(edges_df, _min_neighbours(edges_df, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    is_high = F.bool_or("is_high").alias("is_high")
    degree = F.count("*").alias("n")
    degrees_df = endpoints_df.groupBy("node").agg(is_high, degree)
    return degrees_df.filter("is_high AND n > 1").count() == 0
