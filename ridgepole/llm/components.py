"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps only redirect edges to smaller
nodes and never increase the edge count. Each iteration halves the length of long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from ridgepole.sources.scratch import Scratch


def connected_components(
    edges: DataFrame, scratch: Scratch, left: str = "left", right: str = "right"
) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by the smallest reachable node.

    Nodes may be of any orderable type. Edges are undirected; duplicates, self-loops and edges with a null endpoint are
    ignored. Neighbours are never collected into lists, so there is no limit on node degree.
    """
    ordered_df = edges.select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    with Scratch(edges.sparkSession) as iteration_scratch:
        current_df = iteration_scratch.pin(ordered_df.filter("high <> low").distinct())
        while not _is_star_forest(current_df):
            current_df = iteration_scratch.pin(
                _small_star(_large_star(current_df)).distinct()
            )
        leaves_df = current_df.select(
            col("high").alias("node"), col("low").alias("component")
        )
        roots_df = leaves_df.select(
            col("component").alias("node"), "component"
        ).distinct()
        return scratch.pin(leaves_df.unionByName(roots_df))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Derive `node` from an aggregate, not the grouping key: joins need their own shuffle for Spark to split skewed keys.
    return (
        edges.groupBy("high")
        .agg(F.min("high").alias("node"), F.min("low").alias("least"))
        .drop("high")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(_min_neighbours(edges), col("low") == col("node"), "left")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = edges.join(_min_neighbours(edges), col("high") == col("node"))
    return joined_df.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    df = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        df.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1").alias("busy"))
        .filter("busy")
        .isEmpty()
    )
