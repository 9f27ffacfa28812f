"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so a high-degree node is partially aggregated before the
shuffle and split across tasks in the join. Even a long chain converges in a logarithmic number of
iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteloom.operators.skew import join_dimension
from tasteloom.session import materialize, release_materialized


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    The input is an edge list with two id columns. Root nodes have no output row.
    """
    endpoints = F.greatest(*pairs_df.columns).alias("high"), F.least(
        *pairs_df.columns
    ).alias("low")
    edges_df = materialize(pairs_df.select(*endpoints).filter("high > low").distinct())
    while not _is_star_forest(edges_df):
        large_star_df = materialize(_large_star(edges_df))
        previous_df = edges_df
        edges_df = materialize(_small_star(large_star_df))
        release_materialized(previous_df, large_star_df)
    return edges_df.toDF("node", "root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum id in its neighborhood."""
    min_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined_df = join_dimension(edges_df, min_df, "low", "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum id among them."""
    min_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_dimension(edges_df, min_df, "high")
        .select(node, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller id has no other edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points)"
    )
    is_unconverged = (F.bool_or("points") & (F.count("*") > 1)).alias("tangled")
    return (
        endpoints_df.groupBy("node").agg(is_unconverged).filter("tangled").count() == 0
    )
