"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Path lengths shrink
geometrically, and no step collects an entire component into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.operators.skew import lookup
from regionrisk.sources.scratch import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `id` to its `root`, the minimum ID in its component."""
    edges = edge_list.select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")
    )
    edges = checkpoint(edges.filter(F.col("id") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)).distinct())
    return edges


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined_df = lookup(edges, _min_roots(edges).toDF("root", "least"), ["root"], "left")
    return joined_df.select("id", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each ID and its other roots to its minimum root."""
    child = F.when(F.col("root") == F.col("least"), F.col("id")).otherwise(
        F.col("root")
    )
    return lookup(edges, _min_roots(edges), ["id"]).select(
        child.alias("id"), F.col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every ID with a root has exactly one and is not itself a root."""
    endpoints = edges.unpivot([], ["id", "root"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == "id").alias("has_root")
    )
    return nodes.filter(F.col("has_root") & (F.col("edges") > 1)).isEmpty()
