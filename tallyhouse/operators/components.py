"""Connected components of a graph given as an edge list.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and each iteration halves the length of a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from tallyhouse.operators.combine import allow_skew_split
from tallyhouse.sources.scratch import materialise


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the `root` (minimum node) of its component.

    Root nodes have no row of their own.
    """
    endpoints = edge_list.columns
    directed = edge_list.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    ).where("high != low")
    edges = materialise(directed.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)), "links")
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return allow_skew_split(
        edges.groupBy(col("high").alias(node)).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if it has one."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, true AS is_high), struct(low AS node, false AS is_high)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS is_open"))
        .where("is_open")
        .isEmpty()
    )
