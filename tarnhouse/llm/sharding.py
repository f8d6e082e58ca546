"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Nodes with edges are first assigned round-robin. In each pass, a join finds the shard that holds most of each node's
neighbours, and the nodes with the highest gain move there, subject to a quota for each pair of shards. Isolated nodes
don't affect the edge cut, so they are assigned last and fill each shard to capacity. Everything runs on native Spark
operators, and only one count per shard is collected to the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.llm.components import symmetrize_edges
from tarnhouse.llm.documents import select_id_and_text
from tarnhouse.llm.ordering import with_row_index
from tarnhouse.llm.workspace import Workspace


def shard_documents(
    documents: DataFrame, n_shards: int, *extra_cols: Column, max_passes: int = 10
) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one, co-locating identical texts where they fit.

    Each document is linked to the first one with the same text. Returns one row per input row, including duplicates and
    rows with a null id: ``doc_id``, the ``extra_cols`` (expressions over id and text), ``shard``, and a zero-based
    ``slot`` within the shard. Null text is treated as empty, a group larger than a shard is split, and empty input
    returns no rows. The result is independent of input partitioning.
    """
    rows = select_id_and_text(documents).select(
        F.struct("doc_id", *extra_cols).alias("document"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    with Workspace(documents.sparkSession, "shards") as work:
        sort_keys = [F.asc_nulls_last("document.doc_id"), "digest", "row"]
        nodes = work.store(
            with_row_index(work, work.store(rows), [], sort_keys, "node")
        )
        groups = nodes.groupBy("digest").agg(
            F.min("node").alias("other"), F.count("*").alias("n_rows")
        )
        links = nodes.join(work.store(groups.filter("n_rows > 1")), "digest").select(
            "node", "other"
        )
        sharded = _assign_shards(
            work, nodes.select("node", "document"), links, n_shards, max_passes
        )
        return work.result(sharded.select("document.*", "shard", "slot"))


def shard_graph(
    nodes: DataFrame, links: DataFrame, n_shards: int, max_passes: int = 10
) -> DataFrame:
    """Partition a graph into shards whose node counts differ by at most one, keeping the edge cut small.

    ``nodes`` has ``node``, and ``links`` has ``node`` and ``other`` in either direction. Null and duplicate nodes,
    self-loops, duplicate links and links to unknown nodes are ignored. Returns ``node``, ``shard`` and ``slot``.
    """
    with Workspace(nodes.sparkSession, "shards") as work:
        nodes = work.store(nodes.select("node").dropna().distinct())
        links = (
            links.select("node", "other")
            .join(nodes, "node")
            .join(nodes.toDF("other"), "other")
        )
        return work.result(_assign_shards(work, nodes, links, n_shards, max_passes))


def _assign_shards(
    work: Workspace, nodes: DataFrame, links: DataFrame, n_shards: int, max_passes: int
) -> DataFrame:
    base_size, remainder = divmod(nodes.count(), n_shards)
    capacities = [base_size + (shard < remainder) for shard in range(n_shards)]
    edges = work.store(symmetrize_edges(links.filter("node != other")).distinct())
    linked = _propagate_labels(work, edges, capacities, max_passes).select(
        "node", "shard"
    )

    unassigned = with_row_index(
        work,
        work.store(nodes.join(linked, "node", "left_anti")),
        [],
        _hash_sort_keys(),
        "rank",
    )
    end_ranks = F.lit(list(accumulate(_remaining_capacity(linked, capacities)))).cast(
        "array<long>"
    )
    isolated = unassigned.withColumn(
        "shard", F.size(F.filter(end_ranks, lambda end: end <= F.col("rank")))
    ).drop("rank")
    return with_row_index(
        work,
        work.store(nodes.join(linked, "node").unionByName(isolated)),
        ["shard"],
        ["node"],
        "slot",
    )


def _propagate_labels(
    work: Workspace, edges: DataFrame, capacities: list[int], max_passes: int
) -> DataFrame:
    """Return the ``shard`` of each linked ``node``, from the pass with the smallest edge cut.

    Stops early when no edge is cut, or when two consecutive passes each improve the best cut by 1% or less.
    """
    degrees = work.store(edges.groupBy("node").agg(F.count("*").alias("degree")))
    ranked = with_row_index(work, degrees, [], _hash_sort_keys(), "rank")
    assignments = work.store(
        ranked.select(
            "node",
            "degree",
            (F.col("rank") % len(capacities)).cast("int").alias("shard"),
        )
    )
    best_assignments = assignments
    best_cut_size = float("inf")
    n_stalled = 0
    for pass_no in range(max_passes + 1):
        proposals, metrics = work.store_measured(
            _propose_moves(edges, assignments, pass_no), cut=F.sum("n_away")
        )
        cut_size = metrics["cut"] or 0
        n_stalled = 0 if cut_size < 0.99 * best_cut_size else n_stalled + 1
        if cut_size < best_cut_size:
            best_assignments = assignments
            best_cut_size = cut_size
        if not cut_size or n_stalled == 2 or pass_no == max_passes:
            break
        moves = _select_moves_within_quota(
            work,
            proposals.filter("gain > 0"),
            _remaining_capacity(assignments, capacities),
        )
        with_moves = assignments.join(moves, "node", "left")
        assignments = work.store(
            with_moves.select(
                "node", "degree", F.coalesce("target", "shard").alias("shard")
            )
        )
    return best_assignments


def _propose_moves(edges: DataFrame, assignments: DataFrame, pass_no: int) -> DataFrame:
    """Return each node's ``target`` shard, the ``gain`` in uncut edges from moving, and its cut edge count ``n_away``.

    Two neighbours that moved simultaneously would just swap shards, so a node moves only to a shard that holds a
    higher-priority neighbour. Priority (the ``strength`` column) is the degree in even passes, which co-locates leaves
    with their hub, and is pseudo-random in odd passes.
    """
    priority = (
        F.hash("node", F.lit(pass_no)) / 2**32 + (0 if pass_no % 2 else F.col("degree"))
    ).alias("strength")
    neighbours = assignments.select(
        F.col("node").alias("other"), F.col("shard").alias("target"), priority
    )
    votes = (
        edges.join(neighbours, "other")
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"), F.max("strength").alias("strongest"))
        .join(assignments.select("node", "degree", "shard", priority), "node")
    )
    is_eligible = F.expr("target != shard AND strongest > strength")
    candidate = F.struct("votes", "strongest", "target")
    return (
        votes.groupBy("node", "degree", "shard")
        .agg(
            F.expr("sum(if(target = shard, votes, 0)) AS n_here"),
            F.max(F.when(is_eligible, candidate)).alias("best"),
        )
        .selectExpr(
            "node",
            "shard",
            "best.target",
            "best.votes - n_here AS gain",
            "degree - n_here AS n_away",
        )
    )


def _select_moves_within_quota(
    work: Workspace, proposals: DataFrame, free_slots: list[int]
) -> DataFrame:
    """Return the highest-gain proposals within each shard pair's quota, as ``node`` and ``target``.

    Moves matched by proposals in the opposite direction are always allowed, since swaps don't change shard sizes.
    Beyond that, the target's remaining capacity is allocated to the source shards in turn.
    """
    pair_keys = ["shard", "target"]
    demand = proposals.groupBy(*pair_keys).agg(F.count("*").alias("n_wishes"))
    reverse_demand = demand.selectExpr(
        "target AS shard", "shard AS target", "n_wishes AS n_opposite"
    )
    preceding = (
        Window.partitionBy("target")
        .orderBy("n_unmet", "shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slots_left = F.get(F.lit(free_slots), "target") - F.zeroifnull(
        F.sum("n_unmet").over(preceding)
    )
    quotas = (
        demand.join(reverse_demand, pair_keys, "left")
        .withColumn("n_swaps", F.least("n_wishes", F.zeroifnull("n_opposite")))
        .withColumn("n_unmet", F.col("n_wishes") - F.col("n_swaps"))
        .select(
            *pair_keys,
            (
                F.col("n_swaps") + F.least("n_unmet", F.greatest(slots_left, F.lit(0)))
            ).alias("quota"),
        )
    )
    ranked = with_row_index(
        work, proposals, pair_keys, [F.desc("gain"), "node"], "rank"
    )
    return (
        ranked.join(work.store_for_join(quotas), pair_keys)
        .filter("rank < quota")
        .select("node", "target")
    )


def _remaining_capacity(assignments: DataFrame, capacities: list[int]) -> list[int]:
    shard_sizes = dict(assignments.groupBy("shard").count().collect())
    return [
        capacity - shard_sizes.get(shard, 0)
        for shard, capacity in enumerate(capacities)
    ]


def _hash_sort_keys() -> list[Column]:
    return [F.xxhash64("node"), F.col("node")]
