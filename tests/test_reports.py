"""Check built-in queries against hand-computed results on a small dataset. Some values are intentionally invalid."""

from datetime import date, datetime

import pytest

from tarnhouse.queries import get_all_queries
from tests.support.checks import rows
from tests.support.pdfs import make_pdf
from tests.support.tables import (
    LAKE_HEADER,
    make_event_line,
    flight,
    make_flight_line,
    make_line_rows,
    write_dataset,
)

OLD = datetime(2019, 6, 1)
NEW = datetime(2020, 6, 1)
JANUARY, FIFTH, SIXTH = (date(2021, 1, day) for day in (1, 5, 6))
PROMOTED_AT = datetime(2021, 1, 6, 10)
SAMPLE_PDF = make_pdf(["Hello"])
FEBRUARY_PARTITION = "year=2019/quarter=Q1/month=2"

NOTICE_FILES = [
    (1, "a/CL1.PDF", OLD, SAMPLE_PDF),
    (2, "emptied.pdf", OLD, SAMPLE_PDF),
    (3, "removed.txt", OLD, b"123"),
    (4, "emptied.pdf", NEW, b""),
    (5, "removed.txt", NEW, None),
    (6, "_added.txt", NEW, b"12"),
    (7, "passing.txt", NEW, b"1"),
    (8, "passing.txt", NEW, None),
    (9, "a/CL1.PDF", datetime(2018, 1, 1), b"told late"),
]
LAKE_FILES = {
    f"{FEBRUARY_PARTITION}/a.csv": [
        LAKE_HEADER,
        make_flight_line(arr_delay="-5.00"),
        make_flight_line(cancelled=1, arr_delay="-5.00"),
    ],
    f"{FEBRUARY_PARTITION}/b.csv": [LAKE_HEADER],
    "year=2019/quarter=Q1/month=1/c.csv": [
        LAKE_HEADER,
        make_flight_line(),
        make_flight_line(month="", fl_date="2/3/2019"),
    ],
    "year=2020/quarter=Q1/month=1/d.csv": [
        LAKE_HEADER,
        make_flight_line(date(2019, 1, 3)),
    ],
}
LEGS_PROPS = {
    "legs": [{"origin": " sea", "dest": "SFO"}] * 2
    + [{"origin": "SFO", "dest": "HNL"}, {"origin": "SEA"}]
}
# Event 1 is redelivered unchanged, 2 is updated and then redelivered stale, and 3 gets a new version with the same value.
FEED_LINES = {
    5: [make_event_line(1, props=LEGS_PROPS), make_event_line(2, value=99), "junk"],
    6: [make_event_line(3, ts="2021-01-06T10:00:00", event_type="search", value=0)],
    8: [make_event_line(2, version=2, traveller_no="T2", value=-4)],
    20: [
        make_event_line(1, props=LEGS_PROPS),
        make_event_line(2, value=99),
        make_event_line(
            3,
            version=2,
            ts="2021-01-06T10:00:00",
            event_type="search",
            value=0,
            props=LEGS_PROPS,
        ),
    ],
}
FLIGHTS = [
    flight(arr_delay=14),
    flight(arr_delay=16),
    flight(arr_delay=90, cancelled=1),
    flight(arr_delay=None, diverted=1, dest="sfo"),
    flight(op_carrier="ZZ", dest=None, cancelled=1),
]

EXPECTED_ROWS = {
    "directory_table": [
        ("_added.txt", "_added.txt", 2, NEW, False),
        ("a/CL1.PDF", "CL1.PDF", len(SAMPLE_PDF), OLD, True),
        ("emptied.pdf", "emptied.pdf", 0, NEW, True),
    ],
    "stage_changes": [
        ("_added.txt", "added", None, None, 2, NEW),
        ("emptied.pdf", "modified", len(SAMPLE_PDF), OLD, 0, NEW),
        ("removed.txt", "removed", 3, OLD, None, None),
    ],
    "document_folder_sync": [
        (1, "a/CL1.PDF", len(SAMPLE_PDF), "readable", "Hello", "paid"),
        (1, "emptied.pdf", len(SAMPLE_PDF), "readable", "Hello", None),
        (1, "removed.txt", 3, "other", None, None),
        (2, "_added.txt", 2, "other", None, None),
        (2, "a/CL1.PDF", len(SAMPLE_PDF), "readable", "Hello", "paid"),
        (2, "emptied.pdf", 0, "unreadable", None, None),
    ],
    "layout_pruning_report": [
        ("detail", "coarse", 2, 3, 4, 2),
        ("detail", "fine", 1, 2, 2, 1),
        ("detail", "flat", 3, 4, 5, 2),
        ("summary", "coarse", 2, 3, 4, 0),
        ("summary", "fine", 1, 1, 2, 2),
        ("summary", "flat", 3, 4, 5, 1),
    ],
    "lenient_cast_report": [
        ("arr_delay", "-5.00", "-5", 2),
        ("fl_date", "2/3/2019", None, 1),
    ],
    "misfiled_rows_report": [
        ("year=2019/quarter=Q1/month=1", 2019, 1, 2, 1, 1),
        ("year=2020/quarter=Q1/month=1", 2019, 1, 1, 1, 1),
    ],
    "layer_reconciliation": [
        ("20.json", 3, 0, 1, 2, 10),
        ("5.json", 3, 1, 2, 0, 0),
        ("6.json", 1, 0, 1, 0, 0),
        ("8.json", 1, 0, 0, 1, -4),
    ],
    "event_kpi_view": [
        ("day", FIFTH, None, 2, 2, 6),
        ("day", SIXTH, None, 1, 1, 0),
        ("day_type", FIFTH, "booking", 2, 2, 6),
        ("day_type", SIXTH, "search", 1, 1, 0),
        ("total", None, None, 3, 2, 6),
        ("type", None, "booking", 2, 2, 6),
        ("type", None, "search", 1, 1, 0),
    ],
    "segment_kpis_as_of": [
        (JANUARY, "business", "search", 1, 0),
        (JANUARY, "leisure", "booking", 1, 10),
        (JANUARY, "unknown", "booking", 1, -4),
    ],
    "event_fact_table": [
        (1, datetime(2021, 1, 5, 10), "T1", "booking", 10, OLD, JANUARY),
        (2, datetime(2021, 1, 5, 10), "T2", "booking", -4, None, JANUARY),
        (3, PROMOTED_AT, "T1", "search", 0, PROMOTED_AT, JANUARY),
    ],
    "feed_arrival_lag": [
        ("booking", 0, 1, 1, 0.5),
        ("booking", 3, 1, 1, 1),
        ("search", 0, 1, 1, 1),
    ],
    "route_demand_and_delay": [
        ("SEA", "SFO", 2, 1, 4, 1, 15),
        ("SFO", "HNL", 1, 1, 0, 0, None),
    ],
    "unknown_key_report": [
        ("claims.parent_ref", "CL9", 1, False),
        ("flights.dest", "sfo", 1, True),
        ("flights.op_carrier", "ZZ", 1, False),
    ],
    "carrier_monthly_kpis": [
        (2019, 2, "XA", "Example Air", 4, 1, 1, 15, 0.5),
        (2019, 2, "ZZ", None, 1, 1, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_dataset(
        spark,
        tmp_path_factory.mktemp("tables"),
        stage_files=NOTICE_FILES,
        lake_lines=make_line_rows(LAKE_FILES),
        feed_lines=[
            row
            for day in FEED_LINES
            for row in make_line_rows(
                {f"{day}.json": FEED_LINES[day]}, datetime(2021, 1, day, 12)
            )
        ],
        flights=FLIGHTS,
        travellers=[
            ("T1", 1, OLD, "A", "leisure", None),
            ("T1", 2, PROMOTED_AT, "A", " Business", None),
        ],
        claims=[
            {
                "claim_ref": "CL1",
                "parent_ref": "CL9",
                "traveller_no": "T1",
                "claim_status": "paid",
            }
        ],
        airports=[{"airport_code": "SEA"}, {"airport_code": "SFO"}],
        carriers=[{"op_carrier": "XA", "carrier_name": "Example Air"}],
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, data, name):
    assert rows(get_all_queries()[name](spark, data)) == EXPECTED_ROWS[name]
