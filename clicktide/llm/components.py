"""Distributed connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.frames import prepare_for_skew_join
from clicktide.sources.scratch import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum ID in its component, given integer edges ``a`` and ``b``.

    Root nodes have no output row. Each step uses a min aggregation with map-side combine and a splittable join,
    so no task holds all neighbours of a node. Each iteration is materialized to the shared scratch directory.
    """
    edges = pairs.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(edges, "links")
    if edges.isEmpty():
        return edges
    while True:
        edges = materialize(_small_star(_large_star(edges)), "stars")
        if _is_star_forest(edges):
            return edges


def with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself if it is not in ``components``."""
    return df.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = edges.join(prepare_for_skew_join(min_neighbours), "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(prepare_for_skew_join(min_neighbours), "node")
        .select(child.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("is_leaf") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").count() == 0
