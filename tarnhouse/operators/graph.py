"""Graph traversals implemented as iterative joins.

Each iteration is checkpointed to shared storage, so plans stay small and executor loss affects only the current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tarnhouse.storage.scratch import WorkingFolder, materialize


class _IterationStore(WorkingFolder):
    """Checkpoints of a traversal's iterations, which all share the schema of the first."""

    def __init__(self, initial_df: DataFrame):
        super().__init__(initial_df.sparkSession, "search")
        self._spark = initial_df.sparkSession
        self._schema = initial_df.schema

    def add(self, df: DataFrame, is_open: Column) -> tuple[DataFrame, int]:
        """Checkpoint an iteration. Return the rows that need another iteration, and their count."""
        observation = Observation()
        observed_df = df.observe(
            observation, F.count(F.when(is_open, 1)).alias("n_open")
        )
        stored_df = materialize(observed_df, self.new_path())
        return stored_df.filter(is_open), observation.get["n_open"]

    def all_rows(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            self.uri, recursiveFileLookup=True
        )


def shortest_path_lengths(
    edges: DataFrame, graph_col: str, start_node: str
) -> DataFrame:
    """Run a breadth-first search from one node in many directed graphs at once.

    ``edges`` has the columns ``source`` and ``target``, and ``graph_col`` identifies each edge's graph. The result has
    one row per graph and ``node``, with ``n_hops`` and ``previous``, the smallest predecessor on a shortest path.
    Both are null if the node is unreachable.
    """
    with WorkingFolder(edges.sparkSession, "edges") as folder:
        edges = materialize(
            edges.select(graph_col, "source", "target").distinct(), folder.uri
        )
        nodes = edges.select(
            graph_col, F.explode(F.array("source", "target")).alias("node")
        ).distinct()
        current_df = nodes.filter(F.col("node") == start_node).selectExpr(
            "*", "0L AS n_hops", "string(NULL) AS previous"
        )
        with _IterationStore(current_df) as iterations:
            while True:
                frontier, n_reached = iterations.add(current_df, is_open=F.lit(True))
                if not n_reached:
                    return materialize(
                        nodes.join(iterations.all_rows(), [graph_col, "node"], "left")
                    )
                current_df = (
                    edges.join(
                        frontier.withColumnRenamed("node", "source"),
                        [graph_col, "source"],
                    )
                    .groupBy(graph_col, F.col("target").alias("node"))
                    .agg(
                        (F.min("n_hops") + 1).alias("n_hops"),
                        F.min("source").alias("previous"),
                    )
                    .join(iterations.all_rows(), [graph_col, "node"], "left_anti")
                )


def find_components_by_parent(
    df: DataFrame, node_col: str, parent_col: str
) -> DataFrame:
    """Find the connected components of unique nodes with at most one parent each. Return ``<node_col>, anchor``.

    The anchor is the component's root, or the smallest node in its cycle if it has one. Null and nonexistent parents
    are ignored.

    This uses pointer jumping. Each unresolved node covers a segment of its ancestor chain, and doubles it in every
    iteration by appending the segment of the next node (``beyond``), so a chain of n nodes takes log2(n) iterations.
    A cycle is detected when two consecutive segments have the same ``smallest`` node. Both sides of the join are
    materialized, so AQE can split skewed partitions when many nodes point to the same one.
    """
    current_df = df.select(
        F.col(node_col).alias("node"),
        F.col(node_col).alias("smallest"),
        F.col(node_col).alias("last"),
        F.col(parent_col).alias("beyond"),
        F.when(F.isnull(parent_col), F.col(node_col)).alias("anchor"),
    )
    with _IterationStore(current_df) as iterations:
        while True:
            unresolved_df, n_unresolved = iterations.add(
                current_df, is_open=F.isnull("anchor")
            )
            resolved_df = iterations.all_rows().filter("anchor IS NOT NULL")
            if not n_unresolved:
                return materialize(
                    resolved_df.select(F.col("node").alias(node_col), "anchor")
                )
            ancestors_df = unresolved_df.union(resolved_df).selectExpr(
                "node AS beyond", "struct(* EXCEPT (node)) AS next"
            )
            current_df = unresolved_df.join(ancestors_df, "beyond", "left").selectExpr(
                "node",
                "least(smallest, next.smallest) AS smallest",
                "next.last",
                "next.beyond",
                """CASE WHEN next IS NULL THEN last
                        WHEN next.anchor IS NOT NULL THEN next.anchor
                        WHEN next.smallest = smallest THEN smallest END AS anchor""",
            )
