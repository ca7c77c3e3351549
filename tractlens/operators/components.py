"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of passes is logarithmic in the component size. Each is an aggregation and a salted
lookup join, so the neighbours of a high-degree node are never concentrated in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.operators.joins import lookup_join
from tractlens.sources.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``pairs`` must have two non-null columns of the same type. Order and duplicates do not matter.
    """
    src, dst = pairs.columns
    directed = pairs.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(directed.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, ["root"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, min_neighbours, ["node"], "inner")
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    is_unresolved = F.bool_or("has_root") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
