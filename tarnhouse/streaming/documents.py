"""Streaming ingestion of change notifications from a document stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarnhouse.functions.pdf import read_pages
from tarnhouse.operators.newest import get_earliest_per_key
from tarnhouse.operators.text_extraction import PageReader
from tarnhouse.plans.documents.intake import DocumentIntake
from tarnhouse.plans.documents.notices import (
    DirectoryTable,
    replace_content_with_digest,
)
from tarnhouse.sources.dataset import SCHEMAS
from tarnhouse.sources.stage import Stage
from tarnhouse.storage.filesystem import Folder
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.scratch import WorkingFolder, broadcast_if_small, materialize
from tarnhouse.storage.tables import AppendTable
from tarnhouse.streaming.runner import catch_up


class FirstUploadsTable:
    """Append-only table of the first upload of each file path. Updates and deletes are ignored.

    Uploads are deduplicated against the table itself, which avoids a second copy of the paths in streaming state.
    """

    TABLE = "raw.first_uploads"

    def __init__(self, lakehouse: Lakehouse):
        self.table = AppendTable(lakehouse, self.TABLE)
        self._checkpoint = lakehouse.checkpoint("first_uploads")

    def catch_up(self, notifications: DataFrame) -> None:
        """Append paths first seen since the last checkpoint. Notifications must arrive in ``change_id`` order."""
        catch_up(
            replace_content_with_digest(notifications.filter("file_bytes IS NOT NULL")),
            self._checkpoint,
            self._append,
        )

    def _append(self, uploads: DataFrame, batch_no: int) -> None:
        if batch_no in self.table.batches:
            return
        first_uploads = get_earliest_per_key(uploads, ["file_path"], ["change_id"])
        with WorkingFolder(uploads.sparkSession, "uploads") as temp_dir:
            if self.table.batches:
                first_uploads = materialize(first_uploads, temp_dir / "uploads")
                # Pre-filter the table with a semi join on this batch's paths so that only matching rows are shuffled.
                batch_paths = broadcast_if_small(
                    first_uploads.select("file_path"), temp_dir / "paths"
                )
                existing = self.table.read().join(batch_paths, "file_path", "left_semi")
                first_uploads = first_uploads.join(existing, "file_path", "left_anti")
            self.table.append(batch_no, first_uploads)


def run_document_intake(
    lakehouse: Lakehouse,
    notifications: DataFrame,
    claims: str | None = None,
    reader: PageReader = read_pages,
) -> DocumentIntake:
    """Ingest, transform and publish the document changes received since the last checkpoint.

    All state needed to resume is read from the lakehouse, so this is safe to call after a failed run or from a
    different Spark application.
    """
    intake = DocumentIntake(lakehouse, claims, reader)
    catch_up(notifications, lakehouse.checkpoint("document_intake"), intake.run)
    return intake


def sync_folder(
    lakehouse: Lakehouse,
    folder: str,
    claims: str | None = None,
    reader: PageReader = read_pages,
) -> DataFrame:
    """Incrementally ingest a document folder and return the published view. The source folder is not modified."""
    return run_document_intake(
        lakehouse, stream_folder_notifications(lakehouse, folder), claims, reader
    ).published()


def stream_folder_notifications(lakehouse: Lakehouse, folder: str) -> DataFrame:
    """Capture changes in a document folder and return a stream of all notifications captured so far.

    The folder cannot be streamed directly because Spark's file source does not detect modified or deleted files.
    """
    source_dir = Folder(lakehouse.spark, folder)
    notifications_path = lakehouse.location("raw.stage_notices")
    if not source_dir.exists():
        raise FileNotFoundError(
            f"{folder} doesn't exist, and would read as if every document had been removed"
        )
    DirectoryTable(lakehouse).capture(source_dir, notifications_path)
    return Stage(lakehouse.spark, notifications_path).watch_parquet(
        SCHEMAS["stage_files"]
    )
