from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from tarnhouse.plans.lake import audit, upkeep
from tarnhouse.plans.lake.slices import BACKFILL_SLICES
from tarnhouse.queries.lake import layout_timing_comparison
from tests.support.checks import rows
from tests.support.tables import (
    LAKE_HEADER,
    make_flight_line,
    make_line_rows,
    lines,
    write_dataset,
)

FEBRUARY_DIR = "year=2019/quarter=Q1/month=2"
BACKFILL_FILES = {
    f"{slice_.directory}/a.csv": [
        LAKE_HEADER,
        make_flight_line(date(slice_.year, slice_.month, 1)),
    ]
    for slice_ in BACKFILL_SLICES
}
# Each of these files contains the same February flight.
IRREGULAR_PATHS = [
    f"{FEBRUARY_DIR}/a.csv",
    f"{FEBRUARY_DIR}/more é%20/b.csv.gz",
    "year=2019/quarter=Q1/month=02/c.csv",
    "year=2019/quarter=Q1/month=3/d.csv",
    "year=2019/quarter=Q1/month=jan/e.csv",
    "year=2020/month=2/f.csv",
    "year=FY20/quarter=Q1/month=2/g.csv",
    "z.csv",
]


def test_finer_partition_layouts_scan_fewer_files(spark, tmp_path):
    def count_bytes(prefix):
        return sum(
            len(text) + 1
            for path, _, _, text in make_line_rows(BACKFILL_FILES)
            if path.startswith(prefix)
        )

    data_dir = write_dataset(spark, tmp_path, lake_lines=make_line_rows(BACKFILL_FILES))
    runs = {
        (run.query_name, run.source): run
        for run in layout_timing_comparison(spark, data_dir).collect()
    }

    for query, month_dir in (
        ("detail", FEBRUARY_DIR),
        ("summary", "year=2019/quarter=Q1/month=1"),
    ):
        scan_metrics = [
            (runs[query, layout].n_files, runs[query, layout].bytes_read)
            for layout in ("flat", "coarse", "fine")
        ]
        assert scan_metrics == [
            (12, count_bytes("")),
            (3, count_bytes("year=2019")),
            (1, count_bytes(month_dir)),
        ]
    assert (
        runs["market_averages", "view"].n_files,
        runs["market_averages", "stored"].n_files,
    ) == (3, 1)
    assert all(run.n_rows == 1 and run.seconds > 0 for run in runs.values())


def test_compaction_deduplicates_and_quarantines_undated_records(spark, house):
    undated_line = make_flight_line(fl_date="2/3/2019")
    records = [
        LAKE_HEADER,
        make_flight_line(),
        make_flight_line(arr_delay="10.0"),
        undated_line,
    ]
    upkeep.compact_lake(house, lines(spark, BACKFILL_FILES))

    totals_df = upkeep.compact_lake(
        house, lines(spark, {"a.csv": records, "year=1999/b.csv": records})
    )

    assert rows(totals_df) == [(None, None, 1, 0, 10), (2019, 2, 2, 0, 20)]
    assert rows(house.table(upkeep.UNDATED_TABLE), "raw_text") == [(undated_line,)]


def test_file_audit_validates_lines_against_each_files_header(spark):
    files = {
        "a": ["x,y", "x,y", "p,q", '"1,2"', "1,2,", " "],
        "b": ["p,q"],
        "c": ["", "x,y"],
    }

    assert rows(audit.audit_files(lines(spark, files))) == [
        ("a", 2, 4, 1, 1, 1, 4, 1),
        ("b", 2, 0, 0, 0, 0, 0, 0),
        ("c", None, 1, 0, 0, 0, 1, 0),
    ]


def test_duplicate_lines_are_attributed_to_earliest_file(spark):
    older_df = lines(spark, {"b": ["h", "x", "x", "y"]})
    newer_df = lines(spark, {"a": ["h", "x", "X", "z", "z"]}, datetime(2021, 2, 1))

    overlaps_df = audit.find_overlapping_files(older_df.union(newer_df))

    assert rows(overlaps_df) == [
        ("a", "a", 1, 0.25),
        ("a", "b", 1, 0.25),
        ("b", "b", 1, 1 / 3),
    ]


def test_partition_path_check_reports_first_error_or_raises_in_strict_mode(spark):
    expected = {
        "quarter=Q1/month=x/f": ("bad_year", None),
        "year=2019/quarter=Q1/month=-1/f": ("bad_month", None),
        "year=2019/quarter=Q5/month=13/f": ("no_such_month", None),
        "year=2019/quarter=q1/month=2/f": ("bad_quarter", FEBRUARY_DIR),
        "year=2019/quarter=Q2/month=02/f": ("wrong_quarter", FEBRUARY_DIR),
        "year=02019/quarter=Q1/month=2/f": ("padded", FEBRUARY_DIR),
        f"{FEBRUARY_DIR}/f": ("ok", FEBRUARY_DIR),
    }
    lines_df = lines(spark, dict.fromkeys(expected, ["header"]))

    actual = audit.check_partition_paths(lines_df).collect()

    assert {
        row.file_path: (row.status, row.proper_directory) for row in actual
    } == expected
    with pytest.raises(SparkRuntimeException, match="in path"):
        audit.check_partition_paths(lines_df, strict=True).collect()
