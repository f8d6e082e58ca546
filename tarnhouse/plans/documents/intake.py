"""Incremental document pipeline: ingest change notices, extract text from changed files, and publish the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tarnhouse.functions.paths import file_name_of
from tarnhouse.functions.pdf import read_pages
from tarnhouse.operators.merge import upsert_latest
from tarnhouse.operators.newest import get_latest_per_key
from tarnhouse.operators.text_extraction import PageReader, extract_text
from tarnhouse.plans.documents.notices import (
    CHANGE_ORDER,
    IS_PDF,
    replace_content_with_digest,
)
from tarnhouse.plans.documents.texts import with_claim_ref
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.scratch import WorkingFolder, broadcast_if_small
from tarnhouse.storage.tables import KeyedTable
from tarnhouse.storage.task_log import RowCounts, TaskLog

PUBLISHED_DOCUMENTS = "modeled.claim_documents"

_INGEST, _TRANSFORM, _PUBLISH = 1, 2, 3


class DocumentIntake:
    """Three-task pipeline that processes only the paths in each batch of change notices.

    1. ``ingest`` upserts file metadata into ``raw.stage_files``. A deleted file leaves a tombstone (null ``sha256``),
       so a late-arriving notice for an older upload cannot restore it.
    2. ``transform`` extracts new or modified PDFs into ``conformed.document_text`` and deletes removed ones.
    3. ``publish`` creates the ``modeled.claim_documents`` view, joined to the table named by ``claims`` if given.

    ``raw.document_task_log`` records every completed task. File contents are read from the notices and never stored.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        claims: str | None = None,
        reader: PageReader = read_pages,
    ):
        self.house = lakehouse
        self.claims = claims
        self.reader = reader
        self.files = KeyedTable(lakehouse, "raw.stage_files", ["file_path"])
        self.texts = KeyedTable(lakehouse, "conformed.document_text", ["file_path"])
        self.log = TaskLog(lakehouse, "raw.document_task_log")
        self._last_tally: dict[int, Row] = {}
        if self.texts.exists:
            self._define_view()

    def published(self) -> DataFrame:
        """Return one row per staged PDF, including unreadable ones."""
        return self.house.table(PUBLISHED_DOCUMENTS)

    def run(self, notices: DataFrame, run_no: int) -> None:
        """Process a batch of notices. Run numbers must increase; retry a failed run with the same arguments."""
        if self.files.last_batch not in (self.texts.last_batch, run_no):
            raise ValueError(
                f"run {self.files.last_batch} is unfinished and must be repeated before run {run_no}"
            )
        if not notices.isEmpty():
            self.log.run_once(
                run_no, _INGEST, "ingest", lambda: self.ingest(notices, run_no)
            )
            row_counts = self.log.run_once(
                run_no, _TRANSFORM, "transform", lambda: self.transform(notices, run_no)
            )
            self.log.run_once(
                run_no,
                _PUBLISH,
                "publish",
                lambda: self.publish(run_no, row_counts.rows_out),
            )
        elif not self.texts.exists:
            # There is no task to run or log, but create empty tables so that downstream consumers can query them.
            self.merge(notices, run_no)
            self._define_view()

    def merge(self, notices: DataFrame, run_no: int) -> None:
        """Update the metadata and text tables without collecting row counts, logging or publishing."""
        self._merge_metadata(notices, run_no)
        self._merge_texts(notices, run_no)

    def ingest(self, notices: DataFrame, run_no: int) -> RowCounts:
        """Upsert file metadata and return the counts of notices and of distinct PDF paths among them."""
        self._merge_metadata(notices, run_no)
        upserted_files = self.files.changes(run_no)
        return RowCounts(
            *upserted_files.agg(F.sum("n_notices"), F.count_if(F.expr(IS_PDF))).first()
        )

    def transform(self, notices: DataFrame, run_no: int) -> RowCounts:
        """Extract changed PDFs and return how many ingested PDFs are staged, and how many of those are readable."""
        self._merge_texts(notices, run_no)
        counts = self._tally(run_no)
        return RowCounts(counts.n_present, counts.n_readable)

    def publish(self, run_no: int, n_readable: int) -> RowCounts:
        """Create the view and return the counts of readable PDFs in this run and in the whole view.

        The total is updated incrementally from the previous run. A full table count is needed only if that run logged
        no total, or if the table has just been fully rewritten anyway.
        """
        self._define_view()
        if previous_counts := self.log.counts(
            self.texts.batch_before(run_no), _PUBLISH
        ):
            return RowCounts(
                n_readable,
                previous_counts.rows_out
                - self._tally(run_no).n_readable_before
                + n_readable,
            )
        return RowCounts(n_readable, self.texts.read().filter("readable").count())

    def _tally(self, run_no: int) -> Row:
        """Count the text rows for the paths in a run, caching the result for ``transform`` and ``publish``."""
        if run_no not in self._last_tally:
            with WorkingFolder(self.house.spark, "paths") as scratch_dir:
                paths = broadcast_if_small(
                    self.files.changes(run_no).select("file_path"), scratch_dir.uri
                )
                counts = self.texts.values_around(run_no, paths, "readable").agg(
                    F.count("after").alias("n_present"),
                    F.count_if("after").alias("n_readable"),
                    F.count_if("before").alias("n_readable_before"),
                )
                self._last_tally = {run_no: counts.first()}
        return self._last_tally[run_no]

    def _merge_metadata(self, notices: DataFrame, run_no: int) -> None:
        if run_no == self.files.last_batch:
            return
        latest = get_latest_per_key(
            replace_content_with_digest(notices),
            ["file_path"],
            CHANGE_ORDER,
            n_notices=F.count("*"),
        )
        updates = latest.withColumn("file_name", file_name_of("file_path"))
        upsert_latest(
            self.files,
            run_no,
            updates,
            CHANGE_ORDER,
            combine={"n_notices": lambda incoming, _: incoming},
        )

    def _merge_texts(self, notices: DataFrame, run_no: int) -> None:
        if run_no == self.texts.last_batch:
            return
        changed_pdfs = (
            self.files.changes(run_no)
            .filter(IS_PDF)
            .filter("sha256 IS DISTINCT FROM previous.sha256")
        )
        uploads = (
            notices.filter("file_bytes IS NOT NULL")
            .join(
                changed_pdfs.select("file_path", "change_id", "sha256"),
                ["file_path", "change_id"],
            )
            # Spread extraction across all cores regardless of input partitioning. It costs far more than the shuffle.
            .repartition("file_path", "change_id")
            .select("file_path", "sha256", "file_bytes")
        )
        extracted = with_claim_ref(extract_text(uploads, self.reader))
        self.texts.apply(
            run_no, extracted, deletions=changed_pdfs.filter("sha256 IS NULL")
        )

    def _define_view(self) -> None:
        query = f"""
            SELECT file_path, changed_at, readable, n_pages, doc_text, claim_ref
            FROM {self.house.sql_name(self.texts.name)} JOIN {self.house.sql_name(self.files.name)} USING (file_path)"""
        if self.claims:
            query = f"""
                SELECT document.*, claim_status, amount, op_carrier
                FROM ({query}) AS document
                LEFT JOIN {self.house.sql_name(self.claims)} AS claim ON claim.claim_ref = document.claim_ref"""
        self.house.create_view(PUBLISHED_DOCUMENTS, query)


def diff_text_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the text table, returning each file's change type and text length before and after."""
    n_chars = F.length("doc_text").cast("bigint")
    old = before.select(
        "file_path", F.col("sha256").alias("old_digest"), n_chars.alias("chars_before")
    )
    new = after.select(
        "file_path", F.col("sha256").alias("new_digest"), n_chars.alias("chars_after")
    )
    outcome = (
        F.when(F.isnull("old_digest"), "inserted")
        .when(F.isnull("new_digest"), "deleted")
        .when(F.col("old_digest") == F.col("new_digest"), "kept")
        .otherwise("replaced")
    )
    joined = old.join(new, "file_path", "full")
    return joined.select(
        "file_path", outcome.alias("outcome"), "chars_before", "chars_after"
    )
