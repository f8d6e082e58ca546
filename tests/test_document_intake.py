from datetime import datetime
from unittest import mock

import pytest

from tarnhouse.plans.documents.intake import DocumentIntake
from tarnhouse.storage.tables import KeyedTable, VersionedTable
from tarnhouse.streaming.documents import (
    stream_folder_notifications,
    run_document_intake,
    sync_folder,
)
from tests.support.checks import reopen_lakehouse, rows, stopped_at
from tests.support.pdfs import make_pdf
from tests.support.tables import make_df


def make_notifications(spark, day, **texts):
    """Build one day's change notifications for single-line PDFs. A text of None marks a deletion."""
    changes = [
        (f"{name}.pdf", datetime(2021, 1, day), text and make_pdf([text]))
        for name, text in texts.items()
    ]
    return make_df(
        spark,
        "stage_files",
        [(100 * day + index, *change) for index, change in enumerate(changes)],
    )


def test_extracts_only_changed_content(spark, house):
    DocumentIntake(house).run(
        make_notifications(spark, 2, same="a", edited="a", removed="a", untouched="a"),
        run_no=1,
    )

    intake = DocumentIntake(house, reader=lambda content: [["extracted again"]])
    intake.run(
        make_notifications(spark, 3, same="a", edited="b", removed=None).union(
            make_notifications(spark, 1, untouched="b")
        ),
        run_no=2,
    )

    assert rows(
        intake.published().selectExpr("file_path", "day(changed_at)", "doc_text")
    ) == [
        ("edited.pdf", 3, "extracted again"),
        ("same.pdf", 3, "a"),
        ("untouched.pdf", 2, "a"),
    ]


def test_failed_run_resumes_after_last_completed_task(spark, house):
    batch_df = make_notifications(spark, 1, letter="a")
    with stopped_at(DocumentIntake, "transform"):
        DocumentIntake(house).run(batch_df, run_no=1)
    with pytest.raises(ValueError, match="run 1 is unfinished"):
        DocumentIntake(house).run(make_notifications(spark, 2, other="b"), run_no=2)
    with stopped_at(DocumentIntake, "publish"):
        DocumentIntake(reopen_lakehouse(house)).run(batch_df, run_no=1)

    intake = DocumentIntake(reopen_lakehouse(house))
    intake.run(batch_df, run_no=1)
    intake.run(batch_df.limit(0), run_no=2)

    log = rows(intake.log.read())
    assert [entry[:5] for entry in log] == [
        (1, 1, "ingest", 1, 1),
        (1, 2, "transform", 1, 1),
        (1, 3, "publish", 1, 1),
    ]
    timestamps = [timestamp for entry in log for timestamp in entry[5:]]
    assert timestamps == sorted(timestamps)
    assert rows(intake.published(), "doc_text") == [("a",)]


def test_published_count_updates_incrementally_without_full_table_scan(spark, house):
    def make_intake():
        intake = DocumentIntake(house)
        intake.texts = KeyedTable(
            house, intake.texts.name, intake.texts.keys, compact_after=3
        )
        return intake

    make_intake().run(
        make_notifications(spark, 1, same="a", broken="a", removed="a", untouched="a"),
        run_no=1,
    )
    # This PDF is intentionally corrupt.
    corrupt_df = make_df(
        spark, "stage_files", [(299, "broken.pdf", datetime(2021, 1, 2), b"%PDF-")]
    )
    third_batch_df = make_notifications(
        spark, 3, broken="b", removed="b", never_there=None
    )
    with mock.patch.object(
        KeyedTable, "read", side_effect=AssertionError("the whole table was read")
    ):
        make_intake().run(
            make_notifications(spark, 2, same="a", removed=None, new="a").union(
                corrupt_df
            ),
            run_no=2,
        )
        with stopped_at(DocumentIntake, "publish"):
            make_intake().run(third_batch_df, run_no=3)
        make_intake().run(third_batch_df, run_no=3)
    compacting_intake = make_intake()
    compacting_intake.run(make_notifications(spark, 4, same=None, new="b"), run_no=4)

    publish_log_df = compacting_intake.log.read().filter("task_name = 'publish'")
    assert rows(publish_log_df, "run_no", "rows_in", "rows_out") == [
        (1, 4, 4),
        (2, 2, 3),
        (3, 2, 5),
        (4, 1, 4),
    ]
    assert compacting_intake.published().filter("readable").count() == 4


def test_stage_without_notifications_publishes_empty_view(spark, house):
    intake = DocumentIntake(house)
    intake.run(make_notifications(spark, 1), run_no=1)

    assert intake.published().isEmpty() and intake.log.read().isEmpty()


def test_folder_stream_tracks_overwrites_and_deletions(house, tmp_path):
    def run_intake():
        intake = run_document_intake(
            reopen_lakehouse(house), stream_folder_notifications(house, str(tmp_path))
        )
        return (
            rows(intake.published(), "file_path", "doc_text"),
            intake.log.read().count(),
        )

    for name in ("kept é", "edited", "removed"):
        (tmp_path / f"{name}.pdf").write_bytes(make_pdf(["first"]))
    assert run_intake() == (
        [("edited.pdf", "first"), ("kept é.pdf", "first"), ("removed.pdf", "first")],
        3,
    )

    (tmp_path / "edited.pdf").write_bytes(make_pdf(["second"]))
    (tmp_path / "removed.pdf").rename(tmp_path / "renamed.pdf")
    with stopped_at(VersionedTable, "replace"):
        run_intake()
    for _ in range(2):
        assert run_intake() == (
            [
                ("edited.pdf", "second"),
                ("kept é.pdf", "first"),
                ("renamed.pdf", "first"),
            ],
            6,
        )


def test_sync_includes_hidden_and_empty_files_and_reads_only_changed_files(
    spark, house, tmp_path
):
    names = [".CL1.pdf", "CL2.pdf", "CL4@@-a%20.pdf", "_in/_CL3.pdf"]
    (tmp_path / "_in").mkdir()
    for name in names:
        (tmp_path / name).write_bytes(make_pdf(["text"]))
    assert rows(sync_folder(house, str(tmp_path)), "file_path", "readable") == [
        (name, True) for name in names
    ]

    (tmp_path / "CL2.pdf").write_bytes(b"")

    assert rows(sync_folder(house, str(tmp_path)), "file_path", "readable") == [
        (n, n != "CL2.pdf") for n in names
    ]
    assert (
        spark.read.parquet(house.location("raw.stage_notices")).count()
        == len(names) + 1
    )


def test_missing_folder_raises_file_not_found(house, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_folder_notifications(house, str(tmp_path / "misspelt"))
