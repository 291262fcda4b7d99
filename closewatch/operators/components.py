"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is an
aggregation and a join, the edge count never grows, and a chain of n nodes converges in about log n
iterations. Edges are always directed from the `high` to the `low` node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.operators.joins import lookup
from closewatch.session import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.expr("high AS node")).agg(F.expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup(edges, _min_neighbours(edges), F.expr("low = node"), "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _min_neighbours(edges), F.expr("high = node"))
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has no other edge."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
        .groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `component`, the smallest reachable node.

    Nodes that have only self-loops are excluded.
    """
    directed = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(directed.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.toDF("node", "component").unionByName(roots)
