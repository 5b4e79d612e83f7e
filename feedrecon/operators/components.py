"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.operators.joins import skew_join
from feedrecon.sources.storage import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node`` and ``component`` for the undirected edges in ``src_col`` and ``dst_col``.

    Each component is identified by its smallest node, which has no output row of its own.
    """
    edges = materialize(
        df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min(edges["low"]).alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = skew_join(edges, _min_neighbours(edges, "low"), ["low"], "left", "high")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _min_neighbours(edges, "high"), ["high"], "inner", "low")
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(node.alias("high"), F.col("least").alias("low")).distinct()
