import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarnhouse.llm.metric_tree import (
    TreeSearch,
    build_tree,
    quantize_embedding,
    top_inner_products,
)
from tests.llm.support import CONFLICTING_COLUMNS, nulls_last
from tests.support.checks import to_multiset, rows


def search(spark, embeddings, **options):
    df = spark.createDataFrame(embeddings, "vec_id LONG, embedding ARRAY<DOUBLE>")
    vectors = df.withColumns(
        {
            "vector": quantize_embedding("embedding", 8),
            **{name: F.lit(name) for name in CONFLICTING_COLUMNS},
        }
    )
    return rows(top_inner_products(vectors, F.col("vec_id") % 10 == 0, **options))


def test_search_matches_brute_force_with_ties_and_edge_case_vectors(spark):
    rng = np.random.default_rng(0)
    valid_rows = [
        *enumerate(
            (rng.normal(size=(300, 3)) * rng.uniform(0.1, 3, size=(300, 1))).tolist()
        ),
        *((vec_id, [2.0, 2.0, -1.0]) for vec_id in range(300, 450)),
        *(
            (500, [0.0, 0.0, 0.0]),
            (510, []),
            (520, [9.0]),
            (520, [9.0]),
            (None, [2.0, 2.0, -1.0]),
            (530, [1e7] * 4),
        ),
    ]
    invalid_rows = [
        (600, None),
        (610, [1.0, None]),
        (620, [math.nan]),
        (630, [-math.inf]),
        (640, [1e30]),
    ]
    expected = []
    for query_index, (query_id, query) in enumerate(valid_rows):
        if query_id is not None and query_id % 10 == 0:
            scored = [
                (
                    vec_id,
                    sum(
                        math.floor(8 * x) * math.floor(8 * y)
                        for x, y in zip(query, vector)
                    ),
                )
                for vec_id, vector in valid_rows[:query_index]
                + valid_rows[query_index + 1 :]
            ]
            top_k = sorted(scored, key=lambda pair: (-pair[1], nulls_last(pair[0])))[:7]
            expected += [(query_id, rank, *pair) for rank, pair in enumerate(top_k, 1)]

    result = search(
        spark, valid_rows + invalid_rows, k=7, tree_size=150, page_size=4, block_size=20
    )

    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize(
    "embeddings, expected",
    [([], []), ([(0, [1.0])], []), ([(0, [1.0]), (1, [-0.3])], [(0, 1, 1, -24)])],
)
def test_search_handles_fewer_than_k_candidates(spark, embeddings, expected):
    assert search(spark, embeddings, k=10) == expected


def test_bounds_prune_most_inner_products_for_clustered_vectors():
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(40, 16))[rng.integers(40, size=6000)]
        + rng.normal(size=(6000, 16)) / 20
    )
    vectors = (1000 * points / np.linalg.norm(points, axis=1)[:, None]).astype(np.int64)
    table = pa.table(
        {"row": range(6000), "vec_id": range(6000), "vector": list(vectors)}
    )
    inner_products = vectors[:50] @ vectors.T
    np.fill_diagonal(inner_products, -(10**9))

    result = TreeSearch(table[:50], build_tree(table, page_size=16), k=5).run()

    assert (result.scores == -np.sort(-inner_products)[:, :5]).all()
    assert result.n_products < inner_products.size / 5
