"""Test that streaming jobs recover from mid-batch failures after an application restart."""

from datetime import date, datetime

import pytest
from tarnhouse.sources.line_archive import restore_files
from tarnhouse.sources.stage import Stage
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.tables import KeyedTable
from tarnhouse.streaming.documents import FirstUploadsTable
from tarnhouse.streaming.events import DailyKpis, EventStream
from tarnhouse.streaming.flights import LakeAppender
from tarnhouse.streaming.runner import catch_up, replay
from tests.support.checks import reopen_lakehouse, rows, stopped_at
from tests.support.tables import (
    FEED_HEADER,
    DEFAULT_MODIFIED_AT,
    make_event_line,
    flight,
    make_df,
    lines,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a source directory and returns a stream over all of its files."""

    def append_batch(batch):
        batch.coalesce(1).write.mode("append").parquet(str(tmp_path))
        return Stage(spark, str(tmp_path)).watch_parquet(batch.schema)

    return append_batch


def test_replay_delivers_every_row_once_and_in_order(spark, house):
    batches = {}

    def collect_batches(stream):
        catch_up(
            stream,
            house.checkpoint("test"),
            lambda batch, batch_no: batches.update({batch_no: rows(batch)}),
        )

    replay(spark.range(30), "id", collect_batches)

    assert list(batches) == [1, 2, 3] and all(batches.values())
    assert sum(batches.values(), []) == rows(spark.range(30))


def test_new_stream_into_existing_lake_does_not_skip_first_batch(spark, house, stage):
    for root in ("old", "new"):
        LakeAppender(Lakehouse(spark, house.root / root), stage).append(
            make_df(spark, "flights", [flight()]), batch_no=1
        )

    assert stage.list_files().count() == 2


def test_updated_event_adjusts_kpis_exactly_once(spark, house, deliver):
    first_batch = [
        make_event_line(1, event_type="search"),
        make_event_line(2, version=2),
    ]
    EventStream(house, DailyKpis(house)).catch_up(
        deliver(lines(spark, {"a": first_batch}))
    )
    second_batch = [
        make_event_line(1, version=2, ts="2021-01-06T00:00:00", value=-3),
        make_event_line(2, value=99),
        "junk",
    ]
    stream = deliver(lines(spark, {"b": second_batch}, datetime(2021, 2, 1)))
    with stopped_at(DailyKpis, "adjust"):
        EventStream(house, DailyKpis(house)).catch_up(stream)

    house = reopen_lakehouse(house)
    job = EventStream(house, DailyKpis(house))
    job.catch_up(stream)

    assert rows(job.kpis.table.read()) == [
        (date(2021, 1, 5), "booking", 1, 10),
        (date(2021, 1, 6), "booking", 1, -3),
    ]
    events = job.store.events.read()
    assert rows(events, "event_id", "n_records", "first_seen_at") == [
        (1, 2, DEFAULT_MODIFIED_AT),
        (2, 2, DEFAULT_MODIFIED_AT),
    ]
    assert rows(job.store.quarantine.read(), "raw_text") == [("junk",)]


def test_kpi_table_added_later_backfills_earlier_batches(spark, house, deliver):
    EventStream(house).catch_up(
        deliver(lines(spark, {"a": [make_event_line(1), make_event_line(2)]}))
    )

    EventStream(house, DailyKpis(house)).catch_up(
        deliver(lines(spark, {"b": [make_event_line(2, version=2, value=5)]}))
    )

    assert rows(house.table(DailyKpis.TABLE)) == [(date(2021, 1, 5), "booking", 2, 15)]


def test_only_new_staged_files_are_merged(spark, house, stage):
    restore_files(
        lines(
            spark,
            {"a.json": [make_event_line(1, value=1), make_event_line(1, value=2)]},
        ),
        stage,
    )
    EventStream(house).catch_up_with_files(stage)
    older_file = {
        "b.csv": [FEED_HEADER, "", "1,1,2021-01-05 10:00:00,T1,booking,3", "junk"]
    }
    restore_files(lines(spark, older_file, datetime(2019, 1, 1)), stage)
    with stopped_at(KeyedTable, "apply"):
        EventStream(house).catch_up_with_files(stage)

    job = EventStream(reopen_lakehouse(house))
    for _ in range(2):
        job.catch_up_with_files(stage)

    assert rows(
        job.store.events.read(), "value", "file_path", "line_no", "n_records"
    ) == [(2, "a.json", 2, 3)]
    assert rows(job.store.quarantine.read(), "file_path", "line_no") == [("b.csv", 4)]


def test_each_path_is_ingested_once(spark, house, deliver):
    def make_file_changes(*changes):
        return make_df(
            spark,
            "stage_files",
            [
                (change_id, path, DEFAULT_MODIFIED_AT, content)
                for change_id, path, content in changes
            ],
        )

    FirstUploadsTable(house).catch_up(
        deliver(make_file_changes((2, "a", b"second"), (1, "a", b""), (3, "b", None)))
    )
    stream = deliver(make_file_changes((4, "a", b"rewritten"), (5, "b", b"new")))
    with stopped_at(Lakehouse, "add_partitions", call_no=2):
        FirstUploadsTable(house).catch_up(stream)

    job = FirstUploadsTable(reopen_lakehouse(house))
    for _ in range(2):
        job.catch_up(stream)

    assert rows(job.table.read(), "file_path", "change_id", "size_bytes") == [
        ("a", 1, 0),
        ("b", 5, 3),
    ]
