"""Exact top-k inner product search over a forest of M-trees (Ciaccia, Patella and Zezula, 1997).

Vectors are hash-partitioned into trees of bounded size, which are stored as a table of pages. Every query block is run
against every tree, and the per-tree results are merged. Each page entry holds a vector and its distance to the page's
routing vector. Non-leaf entries also hold a child page and the covering radius of that subtree.

The inner product is not a metric, so each vector is augmented with one coordinate that gives all vectors in a tree the
same norm, and each query is augmented with a zero. The nearest neighbor is then the vector with the largest inner
product. Distances are used only for pruning; ranking uses the exact integer inner products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.llm.words import positions_within_runs
from tarnhouse.llm.workspace import Workspace

_ENTRY_SCHEMA = "tree LONG, row LONG, vec_id LONG, vector ARRAY<LONG>, page LONG, child LONG, radius DOUBLE, parent_distance DOUBLE"
_RESULT_SCHEMA = "query_row LONG, query_id LONG, vec_id LONG, score LONG"
_NO_CHILD = -1
_MIN_SCORE = np.iinfo(np.int64).min + 1
# Pruning bounds are relaxed by this fraction of the vector norms, which far exceeds any rounding error in a distance.
_TOLERANCE = 1e-6


def quantize_embedding(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if a component is null or not finite, or if the norm is so large that inner products could overflow.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(squared_norm < 2.0**62, F.transform(scaled, lambda x: F.floor(x)))


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    tree_size: int = 8192,
    page_size: int = 32,
    block_size: int = 1024,
) -> DataFrame:
    """For each row matching ``is_query``, find up to ``k`` other rows with the largest inner product.

    ``vectors`` must have ``vec_id`` and an integer array ``vector``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Ties are broken by ascending id, nulls last. Null vectors are ignored, and shorter vectors
    are zero-padded. Rows with the same id are separate queries and can match each other. Empty input returns no
    rows.
    """
    valid_df = vectors.filter("vector IS NOT NULL").select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
        is_query.alias("is_query"),
    )
    with Workspace(vectors.sparkSession, "search") as workspace:
        rows, metrics = workspace.store_measured(
            valid_df.withColumn("row", F.monotonically_increasing_id()),
            n_rows=F.count(F.lit(1)),
            n_queries=F.count_if("is_query"),
        )
        n_trees = max(1, math.ceil(metrics["n_rows"] / tree_size))
        n_blocks = max(1, math.ceil(metrics["n_queries"] / block_size))
        trees = rows.select(
            _hash_partition_id(n_trees).alias("tree"), "row", "vec_id", "vector"
        ).groupBy("tree")
        entries = workspace.store(
            trees.applyInArrow(lambda tree: build_tree(tree, page_size), _ENTRY_SCHEMA)
        )

        queries = rows.filter("is_query").select(
            "*",
            _hash_partition_id(n_blocks).alias("block"),
            _explode_partition_ids(n_trees).alias("tree"),
        )
        candidates = (
            queries.groupBy("tree", "block")
            .cogroup(
                entries.withColumn("block", _explode_partition_ids(n_blocks)).groupBy(
                    "tree", "block"
                )
            )
            .applyInArrow(
                lambda block, tree: _search_tree(block, tree, k), _RESULT_SCHEMA
            )
        )
        rank_window = Window.partitionBy("query_row").orderBy(
            F.desc("score"), F.asc_nulls_last("vec_id")
        )
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
        return workspace.result(ranked.select("query_id", "rank", "vec_id", "score"))


def build_tree(rows: pa.Table, page_size: int) -> pa.Table:
    """Bulk-load an M-tree top-down from the ``vector`` column. Return one row per entry; the root is page 0."""
    vectors = _to_matrix(rows["vector"], _max_dimension(rows["vector"])).astype(float)
    squared_norms = (vectors**2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    entries, page_numbers = [], count()

    def add_page(members: np.ndarray, routing_index: int | None) -> int:
        page = next(page_numbers)
        if len(members) <= page_size:
            row_indices, children, radii = (
                members,
                [_NO_CHILD] * len(members),
                [0.0] * len(members),
            )
        else:
            clusters = list(
                _split_into_clusters(
                    points, members, min(page_size, math.ceil(len(members) / page_size))
                )
            )
            row_indices = [
                cluster[
                    _distances(points[cluster], points[cluster].mean(axis=0)).argmin()
                ]
                for cluster in clusters
            ]
            children = [
                add_page(cluster, center)
                for cluster, center in zip(clusters, row_indices)
            ]
            radii = [
                _distances(points[cluster], points[center]).max()
                for cluster, center in zip(clusters, row_indices)
            ]
        parent_distances = (
            np.zeros(len(row_indices))
            if routing_index is None
            else _distances(points[row_indices], points[routing_index])
        )
        entries.extend(
            zip(
                row_indices,
                [page] * len(row_indices),
                children,
                radii,
                parent_distances,
            )
        )
        return page

    add_page(np.arange(len(rows)), None)
    row_indices, *columns = map(np.array, zip(*entries))
    tree = rows.take(row_indices)
    for name, column in zip(("page", "child", "radius", "parent_distance"), columns):
        tree = tree.append_column(name, pa.array(column))
    return tree


class TreeSearch:
    """Best-first search of one tree for a block of queries.

    Each query has a priority queue of pages, ordered by a lower bound on the distance to any vector in the subtree.
    Each iteration expands the closest page for every active query. A query finishes when that page cannot improve on
    its k-th best result. ``n_products`` counts the inner products computed.
    """

    def __init__(self, queries: pa.Table, tree: pa.Table, k: int):
        self.entries = tree = tree.sort_by("vec_id")
        dimension = max(
            _max_dimension(queries["vector"]), _max_dimension(tree["vector"])
        )
        self._queries = _to_matrix(queries["vector"], dimension)
        self._vectors = _to_matrix(tree["vector"], dimension)
        self._query_rows = queries["row"].to_numpy()
        self._rows, pages, self._children, self._radii, self._parent_distances = (
            tree[name].to_numpy()
            for name in ("row", "page", "child", "radius", "parent_distance")
        )
        entry_counts = np.bincount(pages)
        page_order = np.argsort(pages)
        self._slots = np.full((len(entry_counts), entry_counts.max()), -1)
        self._slots[pages[page_order], positions_within_runs(entry_counts)] = page_order

        max_squared_norm = (self._vectors.astype(float) ** 2).sum(axis=1).max()
        self._squares = (self._queries.astype(float) ** 2).sum(
            axis=1
        ) + max_squared_norm
        self._queue = np.full((len(queries), len(entry_counts)), np.inf)
        self._queue[:, 0] = 0
        self._router_distances = np.zeros_like(self._queue)
        self._reach = np.full(len(queries), np.finfo(float).max)
        self.best = np.full((len(queries), k), len(tree))
        self.scores = np.full((len(queries), k), _MIN_SCORE)
        self.n_products = 0

    def run(self) -> TreeSearch:
        active = np.arange(len(self._queries))
        while len(active):
            pages = self._queue[active].argmin(axis=1)
            in_search_radius = self._queue[active, pages] <= self._reach[active]
            active = active[in_search_radius]
            pages = pages[in_search_radius]
            self._queue[active, pages] = np.inf
            self._open(active, pages)
        return self

    def _open(self, queries: np.ndarray, pages: np.ndarray) -> None:
        slots = self._slots[pages]
        lower_bounds = np.abs(
            self._router_distances[queries, pages][:, None]
            - self._parent_distances[slots]
        )
        query_idx, slot_idx = np.nonzero(
            (slots >= 0)
            & (lower_bounds - self._radii[slots] <= self._reach[queries, None])
        )
        queries = queries[query_idx]
        entries = slots[query_idx, slot_idx]
        products = np.einsum("ij,ij->i", self._queries[queries], self._vectors[entries])
        self.n_products += len(products)

        is_routing = self._children[entries] != _NO_CHILD
        queue_idx = queries[is_routing], self._children[entries[is_routing]]
        self._router_distances[queue_idx] = self._distance(
            queries[is_routing], products[is_routing]
        )
        self._queue[queue_idx] = (
            self._router_distances[queue_idx] - self._radii[entries[is_routing]]
        )

        is_candidate = (
            ~is_routing
            & (products >= self.scores[queries, -1])
            & (self._rows[entries] != self._query_rows[queries])
        )
        self._admit(
            queries[is_candidate],
            slot_idx[is_candidate],
            entries[is_candidate],
            products[is_candidate],
        )

    def _admit(
        self,
        queries: np.ndarray,
        slots: np.ndarray,
        entries: np.ndarray,
        products: np.ndarray,
    ) -> None:
        queries, query_idx = np.unique(queries, return_inverse=True)
        k = self.best.shape[1]
        pad_width = [(0, 0), (0, self._slots.shape[1])]
        best = np.pad(self.best[queries], pad_width, constant_values=len(self.entries))
        scores = np.pad(self.scores[queries], pad_width, constant_values=_MIN_SCORE)
        best[query_idx, k + slots], scores[query_idx, k + slots] = entries, products
        order = np.lexsort((best, -scores))[:, :k]
        self.best[queries] = np.take_along_axis(best, order, 1)
        self.scores[queries] = np.take_along_axis(scores, order, 1)
        full_queries = queries[self.scores[queries, -1] > _MIN_SCORE]
        self._reach[full_queries] = self._distance(
            full_queries, self.scores[full_queries, -1]
        ) + _TOLERANCE * np.sqrt(self._squares[full_queries])

    def _distance(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[queries] - 2.0 * products, 0))


def _search_tree(queries: pa.Table, tree: pa.Table, k: int) -> pa.Table:
    names = ["query_row", "query_id", "vec_id", "score"]
    if not len(queries) or not len(tree):
        return pa.table([pa.array([], pa.int64())] * len(names), names)
    search = TreeSearch(queries, tree, k).run()
    match_idx = np.nonzero(search.scores > _MIN_SCORE)
    query_keys = queries.select(["row", "vec_id"]).take(match_idx[0])
    return pa.table(
        [
            *query_keys.columns,
            search.entries["vec_id"].take(search.best[match_idx]),
            search.scores[match_idx],
        ],
        names,
    )


def _split_into_clusters(
    points: np.ndarray, members: np.ndarray, n_clusters: int
) -> Iterator[np.ndarray]:
    """Recursively split members into equal-sized clusters by projecting onto the line between two distant pivots."""
    if n_clusters == 1:
        yield members
        return
    member_points = points[members]
    pivot_a = member_points[_distances(member_points, member_points[0]).argmax()]
    pivot_b = member_points[_distances(member_points, pivot_a).argmax()]
    sorted_members = members[np.argsort(member_points @ (pivot_a - pivot_b))]
    n_left_clusters = n_clusters // 2
    split_idx = len(members) * n_left_clusters // n_clusters
    yield from _split_into_clusters(points, sorted_members[:split_idx], n_left_clusters)
    yield from _split_into_clusters(
        points, sorted_members[split_idx:], n_clusters - n_left_clusters
    )


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - point, axis=1)


def _max_dimension(vectors: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py()


def _to_matrix(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension), np.int64)
    has_value = np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).fill_null(0).to_numpy()
    return matrix


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("row"), n_partitions)


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_partitions - 1)))
