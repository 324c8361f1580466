"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from pricelens.storage.scratch import IterationScratch, lookup_side, materialize, weigh


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) for every non-root node. A component's id is its root, the smallest node in it.

    `edge_list` has two node id columns. Neighbours are only aggregated or joined, never collected into a list.
    """
    valid_edges = edge_list.dropna().toDF("one", "other").filter("one != other")
    edges = valid_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    )
    scratch = IterationScratch(edge_list.sparkSession)
    while True:
        with scratch.next_pass():
            edges = materialize(edges.distinct())
            unconverged = weigh(_find_unconverged_nodes(edges))
            if not unconverged.rows:
                return edges.withColumnRenamed("parent", "component")
            edges = _merge_parents(_compress_paths(edges, unconverged.as_join_side()))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return (node, minimum parent) for nodes with a parent and degree > 1. If empty, every component is a star."""
    endpoints = edges.union(edges.select("parent", lit(None)))
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"), count("*").alias("degree")
    )
    return nodes.filter("lowest IS NOT NULL AND degree > 1").drop("degree")


def _compress_paths(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent (the large-star step)."""
    with_grandparent = edges.join(
        min_parents.toDF("parent", "grandparent"), "parent", "left"
    )
    return with_grandparent.select(
        "node", coalesce("grandparent", "parent").alias("parent")
    )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Connect each multi-parent node and its other parents to its minimum parent (the small-star step)."""
    parents = edges.groupBy("node").agg(
        F.min("parent").alias("lowest"), F.max("parent").alias("highest")
    )
    multi_parent_nodes = lookup_side(parents.filter("lowest < highest").drop("highest"))
    return edges.join(multi_parent_nodes, "node", "left").select(
        when(col("parent") > col("lowest"), col("parent"))
        .otherwise(col("node"))
        .alias("node"),
        coalesce("lowest", "parent").alias("parent"),
    )
