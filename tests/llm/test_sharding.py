import random
from collections import Counter

from pyspark.sql import functions as F

from tarnhouse.llm.sharding import shard_documents, shard_graph
from tests.llm.support import make_corpus, make_edge_case_rows
from tests.support.checks import to_multiset, rows


def assert_balanced_and_contiguous(assignments, n_shards):
    sizes = Counter(row.shard for row in assignments)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in assignments) == expected_slots


def test_colocates_duplicate_texts_regardless_of_input_partitioning(spark):
    records = [
        (n, f"text {n // 3 if n < 90 else n}") for n in range(400)
    ] + make_edge_case_rows()

    assignments, repartitioned = (
        shard_documents(make_corpus(spark, records, n), 7, F.col("text")).collect()
        for n in (1, 4)
    )

    assert_balanced_and_contiguous(assignments, 7)
    assert to_multiset(row[:2] for row in assignments) == to_multiset(
        (doc_id, text or "") for doc_id, text in records
    )
    assert len({(row.text, row.shard) for row in assignments}) == len(
        {row.text for row in assignments}
    )
    assert to_multiset(assignments) == to_multiset(repartitioned)


def test_oversized_group_fills_one_shard_and_overflows(spark):
    records = [(n, "the same" if n % 3 == 0 else str(n)) for n in range(300)]

    assignments = shard_documents(
        make_corpus(spark, records), 10, max_passes=1
    ).collect()

    assert_balanced_and_contiguous(assignments, 10)
    assert (
        max(Counter(row.shard for row in assignments if row.doc_id % 3 == 0).values())
        == 30
    )


def test_node_swaps_recover_communities_when_all_shards_are_full(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(160)
        for _ in range(6)
    ]
    nodes_df = spark.createDataFrame(
        [(node,) for node in [*range(160), 5, None]], "node LONG"
    )
    with_dangling_edges_df = spark.createDataFrame(
        [*edges, (1, 999), (None, 1)], "node LONG, other LONG"
    )

    assignments = shard_graph(
        nodes_df, with_dangling_edges_df, n_shards=4, max_passes=5
    ).collect()

    assert_balanced_and_contiguous(assignments, 4)
    shard_by_node = {row.node: row.shard for row in assignments}
    assert sorted(shard_by_node) == list(range(160))
    # Random shard assignment would cut three quarters of the edges.
    assert (
        sum(shard_by_node[src] != shard_by_node[dst] for src, dst in edges)
        < len(edges) / 3
    )


def test_empty_input_produces_no_shards(spark):
    assert rows(shard_documents(make_corpus(spark, []), 4)) == []
