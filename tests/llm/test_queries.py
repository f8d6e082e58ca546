"""Test the built-in corpus queries on sample data, using reference SQL or accuracy on held-out rows."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from tarnhouse.llm import queries, queries_sql
from tarnhouse.sources.dataset import load
from tests.support.checks import to_multiset


@pytest.fixture
def database(sample_data):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_data}/{table}.parquet'"
            )
        yield connection


def assert_matches_reference(actual_df, expected):
    assert to_multiset(actual_df.select(*expected.columns).collect()) == to_multiset(
        expected.fetchall()
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.near_duplicate_groups,
            queries_sql.NEAR_DUPLICATE_GROUPS,
            id="near duplicates",
        ),
        pytest.param(
            queries.licence_report, queries_sql.LICENCE_NAME_MENTIONS, id="licences"
        ),
        pytest.param(
            queries.exact_duplicate_groups,
            queries_sql.EXACT_DUPLICATE_GROUPS,
            id="exact duplicates",
        ),
        pytest.param(
            queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS, id="search"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_data, database, query, sql):
    assert_matches_reference(query(spark, sample_data), database.sql(sql))


def test_language_model_outperforms_baseline_on_held_out_texts(
    spark, sample_data, database
):
    ids = [
        n
        for (n,) in database.sql("SELECT doc_id FROM documents").fetchall()
        if zlib.crc32(b"%d" % n) % 10 == 0
    ]
    database.execute("CREATE TABLE held_out AS SELECT unnest(?) AS doc_id", [ids])

    scores_df = queries.language_model_scores(spark, sample_data)

    assert_matches_reference(scores_df, database.sql(queries_sql.UNIGRAM_BASELINE))
    held_out = scores_df.filter("held_out").collect()
    assert sorted(row.doc_id for row in held_out) == sorted(ids)
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(ids)


def test_quality_filter_matches_unseen_labels(spark, sample_data):
    labelled_df = queries.quality_scores(spark, sample_data).join(
        load(spark, sample_data, "labels"), "doc_id"
    )

    retention_rate = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )

    assert retention_rate[1] > 0.99 and retention_rate[0] < 0.05


def test_toxicity_predictions_match_held_out_labels(spark, sample_data):
    labelled_df = queries.toxicity_scores(spark, sample_data).join(
        load(spark, sample_data, "labels"), "doc_id"
    )

    positive_rate = dict(
        labelled_df.filter("held_out")
        .groupBy("toxic")
        .agg(F.avg("predicted"))
        .collect()
    )

    assert positive_rate[1] > 0.6 and positive_rate[0] < 0.05
