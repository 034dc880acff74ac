"""Connected components by alternating large-star and small-star contraction (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.execution import checkpoint_and_free_shuffles
from ticketlake.operators.skew import salted_join
from ticketlake.session import new_workspace


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` must have two columns of non-null node ids. Each step is an aggregation and a salted join, so
    adjacency lists are never collected, and a chain of any length converges in a logarithmic number of steps.
    """
    edges_df = _materialize_edges(_orient_edges(edges_df))
    while not _is_star_forest(edges_df):
        # Link each node's larger neighbours to its minimum neighbour (large-star), then its smaller ones (small-star).
        large_star_df = salted_join(
            edges_df,
            _min_root_per_node(edges_df).toDF("root", "least"),
            ["root"],
            ["node"],
            "left",
        )
        large_star_df = checkpoint_and_free_shuffles(
            large_star_df.select("node", F.coalesce("least", "root").alias("root"))
        )
        joined_df = salted_join(
            large_star_df,
            _min_root_per_node(large_star_df),
            ["node"],
            ["node", "root"],
            "inner",
        )
        other_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
            F.col("root")
        )
        edges_df = _materialize_edges(
            _orient_edges(joined_df.select(other_node.alias("other"), "least"))
        )
    return edges_df


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply new edges to ``roots`` in place (local union-find), mapping each index to its component's minimum."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    """Round-trip through Parquet. A checkpoint keeps the plan's size estimate, which grows until planning stalls."""
    spark = edges_df.sparkSession
    path = new_workspace(edges_df.sparkSession)
    edges_df.write.parquet(path)
    return spark.read.schema(edges_df.schema).parquet(path)


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    directed_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("node"),
        F.least(*edges_df.columns).alias("root"),
    )
    return directed_df.filter("node != root").distinct()


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node points to exactly one root and no root has an outgoing edge."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees_df.filter("points = 1 AND degree > 1").count() == 0
