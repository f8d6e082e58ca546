import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarnhouse.llm.components import connected_components
from tarnhouse.llm.documents import limit_arrow_batch_size, replicate_rows
from tarnhouse.llm.ordering import with_exclusive_prefix_sums
from tarnhouse.llm.workspace import Workspace
from tests.llm.support import make_corpus
from tests.support.checks import get_physical_plan, rows


@pytest.fixture
def work(spark):
    with Workspace(spark, "test") as workspace:
        yield workspace


def test_workspace_cleans_up_and_preserves_result_and_caller_config(spark):
    original_conf = spark.conf.getAll
    with Workspace(spark, "test") as workspace:
        result = workspace.result(workspace.store(spark.range(3)))
        assert workspace.exists()
        assert workspace.spark.conf.get("spark.sql.shuffle.partitions") == "3"

    assert not workspace.exists()
    assert rows(result) == [(0,), (1,), (2,)]
    assert spark.conf.getAll == original_conf


def test_prefix_sums_span_range_partitions_including_null_group(spark, work):
    df = spark.range(300).selectExpr(
        "id", "CASE WHEN id % 10 = 0 THEN id % 30 END AS kind"
    )

    result = with_exclusive_prefix_sums(
        work, df, ["kind"], [F.desc("id")], total=F.col("id")
    ).collect()

    assert len(result) == 300
    for row in result:
        assert row.total == sum(
            other.id for other in result if other.kind == row.kind and other.id > row.id
        )


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark, work):
    chain = random.Random(1).sample(range(10, 50), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(60, 99)),
        (1, 2),
        (2, 1),
        (5, 5),
    ]

    result = connected_components(
        work, spark.createDataFrame(edges, "node LONG, other LONG")
    )

    assert dict(result.collect()) == {1: 1, 2: 1} | dict.fromkeys(
        chain, 10
    ) | dict.fromkeys(range(60, 100), 60)


def test_replicate_rows_sums_copy_counts_for_duplicate_keys(spark):
    documents = make_corpus(spark, [(1, "a"), (1, "a"), (1, "a"), (2, "b"), (3, "c")])
    copy_counts = spark.createDataFrame(
        [(1, 2), (1, 1), (1, 1), (2, 0), (3, 2)], "key LONG, copies INT"
    )

    replicated = replicate_rows(documents, F.col("doc_id"), copy_counts)

    assert replicated.dtypes == documents.dtypes
    assert Counter(row.doc_id for row in replicated.collect()) == {1: 4, 3: 2}


def test_limit_arrow_batch_size_preserves_rows_and_caller_session(spark):
    def get_batch_sizes(df):
        sizes = df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n LONG",
        )
        return [size for (size,) in rows(sizes)]

    texts = spark.range(1000, numPartitions=1).selectExpr("repeat('x', 1000) AS text")

    limited = limit_arrow_batch_size(texts, max_bytes=100_000)

    assert sum(sizes := get_batch_sizes(limited)) == 1000 and max(sizes) <= 101
    assert get_batch_sizes(texts) == [1000]
    assert "Union" not in get_physical_plan(limited)
