import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tarnhouse import Lakehouse
from tarnhouse.errors import LoadCheckError
from tarnhouse.functions.casts import lenient_or_us_time
from tarnhouse.operators.merge import with_last_outcome
from tarnhouse.plans.feed.conforming import (
    EVENTS,
    QUARANTINE,
    FIELD_CASTS,
    EventStore,
    conformed_events,
    replay_outcomes,
)
from tarnhouse.plans.feed.job import check_record_counts, run_feed_curation
from tarnhouse.plans.feed.landing import (
    RAW_CSV,
    RAW_JSON,
    RAW_RECORDS,
    IncrementalLanding,
    land_folder,
)
from tarnhouse.sources.line_archive import restore_files
from tarnhouse.storage.tables import AppendTable, KeyedTable
from tests.support.checks import get_physical_plan, reopen_lakehouse, rows, stopped_at
from tests.support.tables import FEED_HEADER, make_event_line, make_df, lines

# Some of these lines are intentionally invalid.
FEED_FILES = {
    "web/a.json": [
        make_event_line(1, version=2, value=20),
        make_event_line(1, value=99),
        make_event_line(1, version=3, ts="yesterday"),
        "",
        make_event_line(
            2, version=None, event_type=" ", value="n/a", traveller_no=" t2"
        ),
        make_event_line(3, traveller_no=""),
        '{"event_id": 4',
    ],
    "agency/b.csv": [
        FEED_HEADER,
        '5,1,2021-01-04T23:00:00-02:00,T1, BOOKING ,"1.005"',
        FEED_HEADER,
    ],
    "agency/header_only.csv": [FEED_HEADER],
}
PROFILE_REVISIONS = [
    ("T1", 1, datetime(2020, 1, 1), "A", "leisure", None),
    ("T1", 2, datetime(2020, 1, 1), "A", " Business", None),
    ("T1", 2, datetime(2020, 1, 1), "A", " Business", None),
]


def test_version_ties_are_broken_by_latest_mtime_then_path_then_line(spark):
    older_files = {
        "a": [make_event_line(2, value=1)],
        "b": [make_event_line(event_id, value=2) for event_id in (1, 2, 3)]
        + [make_event_line(3)],
    }
    newer_df = lines(
        spark, {"a2": [make_event_line(1, version=None, value=3)]}, datetime(2021, 2, 1)
    )

    events_df = conformed_events(lines(spark, older_files).union(newer_df))

    assert rows(events_df, "event_id", "value", "file_path") == [
        (1, 3, "a2"),
        (2, 2, "b"),
        (3, 10, "b"),
    ]


def test_curation_job_is_idempotent_after_failure(spark, house, stage):
    folder_uri = restore_files(lines(spark, FEED_FILES), stage).folder.uri
    revisions_df = make_df(spark, "travellers", PROFILE_REVISIONS)
    with stopped_at(Lakehouse, "save", call_no=2):
        run_feed_curation(house, folder_uri, revisions_df)

    for _ in range(2):
        assert rows(run_feed_curation(house, folder_uri, revisions_df)) == [
            (date(2021, 1, 5), "booking", "business", 2, 1, Decimal("21.01")),
            (date(2021, 1, 5), "unknown", "unknown", 1, 1, Decimal("0.00")),
        ]
    assert (house.table(RAW_JSON).count(), house.table(RAW_CSV).count()) == (6, 2)
    assert rows(house.table(QUARANTINE).drop("raw_text")) == [
        ("agency/b.csv", 3, "no_event_id", None),
        ("web/a.json", 3, "no_ts", 1),
        ("web/a.json", 6, "no_traveller", 3),
        ("web/a.json", 7, "malformed", None),
    ]
    with pytest.raises(LoadCheckError, match="don't balance"):
        check_record_counts(
            house.table(RAW_RECORDS),
            house.table(QUARANTINE),
            house.table(EVENTS).filter("event_id > 1"),
        )


def test_raw_view_prunes_partitions_by_file_format(spark, house, stage):
    land_folder(house, restore_files(lines(spark, FEED_FILES), stage))

    assert re.search(
        r"PartitionFilters: .*file_format#\d+ = csv",
        get_physical_plan(house.table(RAW_CSV)),
    )
    assert rows(house.table(RAW_CSV), "line_no", "event_id") == [
        (2, "5"),
        (3, "event_id"),
    ]


def test_each_file_is_ingested_exactly_once_after_failure(spark, house):
    assert (
        IncrementalLanding(house).run(
            lines(spark, {"web/a.json": FEED_FILES["web/a.json"]})
        )
        == 1
    )
    all_lines_df = lines(
        spark, {**FEED_FILES, "web/a_again.json": FEED_FILES["web/a.json"]}
    )
    with stopped_at(AppendTable, "append", call_no=2):
        IncrementalLanding(house).run(all_lines_df)

    job = IncrementalLanding(reopen_lakehouse(house))
    assert (job.run(all_lines_df), job.run(all_lines_df)) == (3, 0)
    assert job.records.read().count() == 14
    assert rows(job.history()) == [
        ("agency/b.csv", 2, "csv", 2, 0, None),
        ("agency/header_only.csv", 2, "csv", 0, 0, None),
        ("web/a.json", 1, "json", 6, 1, 7),
        ("web/a_again.json", 2, "json", 6, 1, 7),
    ]


def test_event_merge_is_idempotent_after_failure(spark, house):
    EventStore(house).merge(
        lines(
            spark,
            {
                "a": [
                    make_event_line(1),
                    make_event_line(2),
                    make_event_line(3, version=2),
                ]
            },
        ),
        1,
    )
    updates_df = lines(
        spark,
        {
            "b": [
                make_event_line(2, version=2, value=5),
                make_event_line(3, value=5),
                make_event_line(4),
                "junk",
            ]
        },
    )
    with stopped_at(KeyedTable, "apply"):
        EventStore(house).merge(updates_df, 2)

    store = EventStore(reopen_lakehouse(house))
    store.merge(updates_df, 2)
    merged = rows(with_last_outcome(store.events), "event_id", "value", "outcome")
    assert merged == [
        (1, 10, "kept"),
        (2, 5, "updated"),
        (3, 10, "stale"),
        (4, 10, "inserted"),
    ]
    assert rows(store.quarantine.read(), "raw_text") == [("junk",)]

    snapshot = rows(store.events.read()), rows(store.quarantine.read())
    store.merge(updates_df, 2)
    assert (rows(store.events.read()), rows(store.quarantine.read())) == snapshot
    with pytest.raises(ValueError, match="delivery 3 is due"):
        store.merge(updates_df, 4)


def test_quarantine_replay_is_idempotent_after_failure_and_consumes_no_delivery_number(
    spark, house
):
    us_format_lines = [
        make_event_line(event_id, version=2, ts=" 01/06/2021 08:30", value=5)
        for event_id in (1, 2, 3)
    ]
    event_lines = [
        *us_format_lines,
        make_event_line(4, ts="02/30/2021 08:30"),
        make_event_line(2),
        make_event_line(3, version=3),
    ]
    EventStore(house).merge(lines(spark, {"a": event_lines}), 1)
    relaxed_casts = {**FIELD_CASTS, "ts": lenient_or_us_time}
    with stopped_at(KeyedTable, "apply"):
        EventStore(house, relaxed_casts).replay_quarantine()

    store = EventStore(reopen_lakehouse(house), relaxed_casts)
    for _ in range(2):
        store.replay_quarantine()

    outcomes = rows(
        replay_outcomes(store, store.quarantine.batch(1)),
        "event_id",
        "outcome",
        "stored_value",
    )
    assert outcomes == [
        (1, "inserted", 5),
        (2, "updated", 5),
        (3, "superseded", 10),
        (4, "rejected", None),
    ]
    store.merge(lines(spark, {"b": ["junk"]}), 2)
    assert rows(store.events.read(), "event_id", "n_records") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert rows(store.quarantined(), "file_path", "reason") == [
        ("a", "no_ts"),
        ("b", "malformed"),
    ]
