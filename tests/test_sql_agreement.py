"""Check that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

from importlib import import_module
from pathlib import Path

import duckdb
import pytest

from tarnhouse.queries import get_all_queries
from tests.support.checks import to_multiset, get_physical_plan, session_settings

QUERIES = get_all_queries()

# SQL that intentionally corrupts the sample tables. Files get edge-case paths, missing and reordered lines, and
# multiple modification times. A third of the resulting flight records share the same flight key.
_CORRUPTED_LINES_SQL = """
    SELECT CASE hash(file_path) % 8
               WHEN 0 THEN replace(file_path, '_0_', ' é+%41 [x]*#_')
               WHEN 1 THEN upper(file_path)
               WHEN 2 THEN replace(file_path, '/', '/_a b:c/')
               WHEN 3 THEN replace(file_path, 'quarter=Q1', 'quarter=')
               WHEN 4 THEN replace(file_path, 'quarter=Q1', 'quarter=Q''1 ${x}')
               ELSE file_path END AS file_path,
           line_no,
           modified_at + to_days(CAST(line_no % 3 AS INTEGER)) AS modified_at,
           CASE hash(file_path, line_no) % 30
               WHEN 1 THEN ' '
               WHEN 2 THEN upper(line_text)
               ELSE line_text END AS line_text
    FROM sample WHERE hash(file_path, line_no) % 5 > 0
    ORDER BY hash(line_text)"""
_CORRUPTION_SQL_BY_TABLE = {
    "lake_lines": _CORRUPTED_LINES_SQL,
    "feed_lines": _CORRUPTED_LINES_SQL,
    "travellers": "FROM sample UNION ALL FROM sample",
    "flights": """
        SELECT * REPLACE (
            CASE hash(sample) % 20 WHEN 0 THEN '' WHEN 1 THEN 'NULL' WHEN 2 THEN NULL ELSE op_carrier END AS op_carrier,
            CASE hash(sample) % 21 WHEN 0 THEN 13 WHEN 1 THEN NULL ELSE month END AS month)
        FROM sample
        UNION ALL
        SELECT * REPLACE (DATE '2019-02-03' AS fl_date, 'XA' AS op_carrier, 1 AS op_carrier_fl_num, 'SEA' AS origin)
        FROM sample WHERE hash(sample) % 2 = 0""",
}
_CORRUPTION_SENSITIVE_QUERIES = [
    "flight_lake_end_to_end",
    "flights_upsert",
    "stage_listing",
    "external_fine",
    "external_refresh",
    "layout_pruning_report",
    "csv_file_audit",
    "misfiled_rows_report",
    "lake_overlap_report",
    "feed_curation_end_to_end",
    "land_new_files_once",
    "conformed_merge",
]


def sql_of(name):
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)


def assert_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        expected = conn.sql(sql_of(name))

        assert sorted(result.columns) == sorted(expected.columns)
        actual = result.select(*expected.columns).collect()
        assert actual
        assert to_multiset(actual) == to_multiset(expected.fetchall())
    assert not any(
        join_node in get_physical_plan(result)
        for join_node in ("CartesianProduct", "NestedLoopJoin")
    )


@pytest.fixture(scope="module")
def damaged_data(sample_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("damaged")
    with duckdb.connect() as conn:
        for table, corruption_sql in _CORRUPTION_SQL_BY_TABLE.items():
            conn.execute(
                f"CREATE OR REPLACE VIEW sample AS FROM '{sample_data}/{table}.parquet'"
            )
            conn.execute(f"COPY ({corruption_sql}) TO '{output_dir}/{table}.parquet'")
    return str(output_dir)


@pytest.mark.parametrize("name", list(filter(sql_of, QUERIES)))
def test_matches_reference_sql_on_sample_data(spark, sample_data, name):
    assert_matches_reference_sql(spark, sample_data, name)


@pytest.mark.parametrize("name", _CORRUPTION_SENSITIVE_QUERIES)
def test_matches_reference_sql_on_corrupted_data_without_auto_broadcast(
    spark, damaged_data, name
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_reference_sql(spark, damaged_data, name)
