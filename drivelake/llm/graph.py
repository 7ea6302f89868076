"""Distributed connected components for graphs of any size, using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from drivelake.llm.joins import KeySummary
from drivelake.session import as_scratch_table


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots get no row of their own. Every edge is directed from its larger endpoint to its smaller one. In each
    iteration, a node keeps only its smallest neighbour and redirects its other targets to it (hooking); then each
    edge advances one hop (pointer jumping). Long chains halve in length on every iteration.
    """
    endpoint_cols = edges_df.columns
    edges = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).filter("node != root")
    while True:
        edges = as_scratch_table(edges.distinct())
        node_stats = (
            edges.selectExpr(
                "inline(array(struct(node, root), struct(root AS node, root)))"
            )
            .groupBy("node")
            .agg(F.min("root").alias("least"), count("*").alias("degree"))
        )
        # Converged once every component is a star, i.e. each non-root node has exactly one edge.
        min_neighbors = KeySummary(
            node_stats,
            "node",
            "degree",
            unfinished=expr("count_if(least != node AND degree > 1)"),
        )
        if not min_neighbors.measured["unfinished"]:
            return edges
        hooked_edges = min_neighbors.join(edges, "root").selectExpr(
            "IF(root = least, node, root) AS source", "least AS node"
        )
        edges = min_neighbors.join(hooked_edges, "source").selectExpr(
            "source AS node", "least AS root"
        )
