"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of edges never grows, and
each iteration roughly halves the length of a chain. Both steps use a per-node min aggregation and a lookup join, so
a node's adjacency list is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from seatwise.operators.joins import lookup_join
from seatwise.scratch import materialize, materialize_and_measure, release


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, root) for every non-root node in `links`. A component's root is its smallest node."""
    edges = links.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    prev_dfs = ()
    while True:
        edges = materialize(edges.distinct())
        release(*prev_dfs)
        min_neighbours, metrics = materialize_and_measure(
            _find_min_neighbours(edges), unsettled=count_if(col("degree") > 1)
        )
        if not metrics["unsettled"]:
            release(edges)
            return min_neighbours.select("node", col("lowest").alias("root"))
        prev_dfs = (edges, min_neighbours)
        edges = _small_star(_large_star(edges, min_neighbours))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return (node, lowest, degree) for nodes that have a smaller neighbour.

    If all of them have degree 1, every component is a star and the algorithm has converged.
    """
    return (
        edges.select(explode(array("high", "low")).alias("node"), "low")
        .groupBy("node")
        .agg(F.min("low").alias("lowest"), count("*").alias("degree"))
        .filter(col("lowest") < col("node"))
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges, min_neighbours.select(col("node").alias("low"), "lowest"), "low", "left"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), "high"
    )
    other_endpoint = when(col("low") == col("lowest"), col("high")).otherwise(
        col("low")
    )
    return joined_df.select(other_endpoint.alias("high"), col("lowest").alias("low"))
