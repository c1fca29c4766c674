"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and long chains converge in a logarithmic number of iterations in practice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.operators.joins import lookup_join
from mediaperf.session import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, given a two-column edge list without self-loops."""
    edges = df.select(
        F.greatest(*df.columns).alias("high"), F.least(*df.columns).alias("low")
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select("low").distinct()
    return edges.toDF("node", "component").union(roots.select("low", "low"))


def _with_min_neighbor(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``least``, the minimum of the node in ``node_col`` and its neighbors."""
    min_neighbors = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )
    return lookup_join(edges, min_neighbors, node_col, "left").withColumn(
        "least", F.coalesce("least", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return (
        _with_min_neighbor(edges, "low")
        .select("high", F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    source = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbor(edges, "high")
        .select(source.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = (
        edges.select("high", F.lit(True))
        .union(edges.select("low", F.lit(False)))
        .toDF("node", "is_high")
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
