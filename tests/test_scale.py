"""Test query plans with inputs too large to broadcast and a skewed key that holds a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F

from tarnhouse.operators.timeline import as_of_join
from tarnhouse.plans.documents.claims import (
    group_claims_into_cases,
    search_claim_documents,
)
from tarnhouse.plans.documents.texts import extract_pdf_texts
from tarnhouse.plans.feed.conforming import conformed_events
from tarnhouse.plans.flights.marts import compute_rolling_delay
from tarnhouse.plans.lake.slices import BACKFILL_SLICES, build_slice_filter
from tarnhouse.sources.dataset import load
from tarnhouse.storage.scratch import broadcast_if_small, materialize
from tarnhouse.storage.tables import KeyedTable
from tests.support.checks import get_physical_plan, rows, session_settings


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast and lower the AQE thresholds so that Spark treats the test tables as large."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, thresholds):
        yield


@pytest.fixture(scope="module")
def claims(spark):
    """Return skewed claims, a third of which have the first claim as their parent."""
    return materialize(
        spark.range(0, 30_000, numPartitions=8).selectExpr(
            "concat('CL', id) AS claim_ref",
            "if(id % 3 = 1, 'CL0', NULL) AS parent_ref",
            "TIMESTAMP_NTZ'2020-01-01 00:00:00' AS filed_at",
            "1.00 AS amount",
            "'open' AS claim_status",
        )
    )


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_conformed_events_scans_parses_and_shuffles_once_with_partial_aggregation(
    spark, sample_data
):
    plan = get_physical_plan(conformed_events(load(spark, sample_data, "feed_lines")))

    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        1,
    )
    assert (plan.count("from_json("), plan.count("from_csv(")) == (1, 1)
    assert "partial_max" in plan and "Python" not in plan


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data):
    flights = load(spark, sample_data, "flights")

    assert re.search(
        r"PushedFilters: .*In\(year, .*In\(month, ",
        get_physical_plan(flights.filter(build_slice_filter(BACKFILL_SLICES))),
    )
    plan = get_physical_plan(compute_rolling_delay(flights))
    assert "EqualTo(cancelled,0)" in plan
    assert (
        "ReadSchema: struct<fl_date:date,origin:string,arr_delay:bigint,cancelled:bigint>"
        in plan
    )


def test_document_bytes_are_neither_sorted_nor_shuffled(
    spark, sample_data, as_if_large
):
    plan = get_physical_plan(extract_pdf_texts(load(spark, sample_data, "stage_files")))

    assert (
        count_plan_nodes(plan, "Sort"),
        count_plan_nodes(plan, "SortAggregate"),
        count_plan_nodes(plan, "Exchange"),
    ) == (0, 0, 0)


def test_small_key_lookup_shuffles_only_matching_rows(spark, house, as_if_large):
    table = KeyedTable(house, "conformed.items", ["id"])
    for batch_no, n_rows in enumerate((1000, 600, 3), 1):
        table.apply(
            batch_no,
            spark.range(n_rows),
            spark.range(700, 701) if batch_no == 3 else None,
        )

    result = table.rows_for(
        broadcast_if_small(spark.range(0, 1400, 350).union(spark.range(999, 1000)))
    )

    assert re.findall(
        r"^\(\d+\) (Exchange|\w+Join)", get_physical_plan(result), re.MULTILINE
    ) == ["BroadcastHashJoin", "Exchange"]
    assert rows(result) == [(0, 3), (350, 2), (999, 1)]


@pytest.mark.parametrize(
    ("max_bytes", "strategy"), [(1 << 20, "BroadcastHashJoin"), (1000, "skew=true")]
)
def test_uses_broadcast_join_within_size_limit_and_skew_join_above_it(
    claims, as_if_large, max_bytes, strategy
):
    cases = claims.select(
        F.coalesce("parent_ref", "claim_ref").alias("case_ref"), "claim_ref"
    )
    joined = cases.join(
        broadcast_if_small(cases.select("case_ref").distinct(), max_bytes=max_bytes),
        "case_ref",
    )

    assert len(joined.collect()) == 30_000
    assert strategy in get_physical_plan(joined)


def test_as_of_join_distributes_single_key_across_partitions(spark, as_if_large):
    events = spark.range(30_000).selectExpr(
        "'agency' AS key",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ'2021-01-01 00:00:00') AS at",
        "id",
    )
    states = events.filter("id % 7000 = 0").withColumnRenamed("id", "since")

    joined = as_of_join(events, states, ["key"], "at", "at")

    assert joined.filter("since = id - id % 7000").count() == 30_000
    assert (
        max(
            n_rows
            for _, n_rows in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 30_000 / 4
    )


def test_case_grouping_uses_skew_join_for_large_case(claims, as_if_large):
    cases = group_claims_into_cases(claims)

    assert max(row.case_size for row in cases.collect()) == 10_001
    assert "skew=true" in get_physical_plan(cases)


def test_document_search_uses_skew_join_for_claim_with_many_documents(
    claims, as_if_large
):
    texts = claims.select(
        F.coalesce("parent_ref", "claim_ref").alias("claim_ref"),
        F.col("claim_ref").alias("file_path"),
        F.lit("hotel").alias("doc_text"),
    )
    result = search_claim_documents(texts, claims, ["hotel"])

    assert len(result.collect()) == 30_000
    assert "skew=true" in get_physical_plan(result)
