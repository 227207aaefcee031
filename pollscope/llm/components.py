"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from pollscope.llm.corpus import stored
from pollscope.operators.joins import join_dimension


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour. The root of a large component is a hot key."""
    joined = join_dimension(
        edges, _min_neighbours(edges, "low"), "low", spread_by="high", how="left"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND degree > 1").count() == 0


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Each step aggregates minimums and joins them back, so adjacency lists are never
    collected and the number of edges never grows.
    """
    non_loop_edges = input_edges.toDF("a", "b").filter("a <> b")
    edges = stored(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = stored(_small_star(stored(_large_star(edges), "edges")), "edges")
    return edges.toDF("node", "root")
