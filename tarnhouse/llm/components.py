"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.workspace import Workspace


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (``node``, ``other``) edge in both directions."""
    return edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )


def connected_components(workspace: Workspace, input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to an ``other`` with its ``component``, the smallest reachable node.

    Edges are rewired to smaller nodes until each component is a star, which takes a logarithmic number of iterations
    and never adds edges. Neighbours are only aggregated or joined, never collected, so high-degree nodes are safe.
    """
    edges = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        nodes, metrics = workspace.store_measured(
            symmetrize_edges(edges)
            .groupBy("node")
            .agg(
                F.expr("min(least(node, other)) AS component"),
                F.count("*").alias("degree"),
            ),
            n_unsettled=F.expr("count_if(component < node AND degree > 1)"),
        )
        if not metrics["n_unsettled"]:
            return nodes.select("node", "component")
        large_star_edges = edges.join(
            nodes.selectExpr("node AS other", "component"), "other"
        )
        edges = workspace.store(
            large_star_edges.selectExpr("node", "component AS other").distinct()
        )
        min_neighbours = workspace.store(
            edges.groupBy("node").agg(F.min("other").alias("smallest"))
        )
        small_star_cols = F.expr("if(other = smallest, node, other) AS node"), F.col(
            "smallest"
        ).alias("other")
        edges = workspace.store(
            edges.join(min_neighbours, "node").select(*small_star_cols).distinct()
        )
