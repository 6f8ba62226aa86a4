"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest chain and the edge count never grows. Neighbourhoods are
aggregated and never collected, so components can be arbitrarily large.

Every edge points from a `node` to a smaller `parent`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.scratch import materialize, drop_materialized


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, "parent", "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup_join(edges, _min_parents(edges), "node")
        .select(child.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "vertex")
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("side") == 0).alias("has_parent")
    )
    return degrees.filter("has_parent AND degree > 1").count() == 0


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node in its component."""
    edges = links.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        prev_edges = edges
        edges = materialize(_small_star(_large_star(edges)), "edges")
        drop_materialized(prev_edges)
    return edges.withColumnRenamed("parent", "root")
