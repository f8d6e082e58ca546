"""Change data capture (CDC) for a document stage, whose state is derived from change notices.

A notice is a row of ``change_id, file_path, changed_at, file_bytes``; null ``file_bytes`` marks a deletion. Changes may
be reported late or more than once, so a path's state is determined by change order, not arrival order. ``change_id``
is unique within a path.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import to_utc_ntz
from tarnhouse.functions.paths import file_name_of
from tarnhouse.operators.newest import get_latest_per_key
from tarnhouse.sources.folder_files import list_folder, with_file_bytes
from tarnhouse.storage.filesystem import Folder
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.scratch import WorkingFolder, broadcast_if_small, materialize
from tarnhouse.storage.tables import VersionedTable

CHANGE_ORDER = ("changed_at", "change_id")
IS_PDF = r"file_path RLIKE r'(?i)\.pdf\z'"


def replace_content_with_digest(notices: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``size_bytes`` and ``sha256`` so that the notices are cheap to shuffle."""
    size = F.length("file_bytes").cast("bigint")
    return notices.select(
        "file_path",
        "change_id",
        "changed_at",
        size.alias("size_bytes"),
        F.sha2("file_bytes", 256).alias("sha256"),
    )


def current_files(notices: DataFrame) -> DataFrame:
    """Return the latest notice, including file contents, for each currently staged file.

    Superseded notices are identified from the three metadata columns alone. If they are small enough to broadcast, file
    contents are not shuffled; otherwise a shuffle hash join avoids sorting them.
    """
    join_keys = ["file_path", "change_id"]
    changes = notices.select("file_path", *CHANGE_ORDER)
    with WorkingFolder(notices.sparkSession, "latest") as scratch_dir:
        latest = get_latest_per_key(
            changes, ["file_path"], CHANGE_ORDER, n_notices=F.count("*")
        ).filter("n_notices > 1")
        latest_ids = materialize(
            latest.selectExpr("file_path", "change_id AS latest_id"), scratch_dir.uri
        )
        superseded = changes.join(latest_ids, "file_path").filter(
            "change_id <> latest_id"
        )
        superseded_keys = broadcast_if_small(
            superseded.select(*join_keys), otherwise="shuffle_hash"
        )
    return notices.filter("file_bytes IS NOT NULL").join(
        superseded_keys, join_keys, "left_anti"
    )


def directory_listing(notices: DataFrame, before: date | None = None) -> DataFrame:
    """List the name, size and modification time of each staged file, optionally as of ``before`` (exclusive)."""
    if before:
        notices = notices.filter(F.col("changed_at") < before)
    latest = get_latest_per_key(
        replace_content_with_digest(notices).drop("sha256"), ["file_path"], CHANGE_ORDER
    )
    return _as_listing(latest.filter("size_bytes IS NOT NULL"), "changed_at")


def _as_listing(files: DataFrame, time_col: str) -> DataFrame:
    return files.select(
        "file_path",
        file_name_of("file_path").alias("file_name"),
        "size_bytes",
        F.col(time_col).alias("last_modified"),
        F.expr(IS_PDF).alias("is_pdf"),
    )


def diff_listings(old_listing: DataFrame, new_listing: DataFrame) -> DataFrame:
    """Return the files that were ``added``, ``removed`` or ``modified`` (in size or timestamp) between two listings."""
    old = old_listing.selectExpr(
        "file_path", "size_bytes AS old_size", "last_modified AS old_modified"
    )
    new = new_listing.selectExpr(
        "file_path", "size_bytes AS new_size", "last_modified AS new_modified"
    )
    change_kind = (
        F.when(F.isnull("old_size"), "added")
        .when(F.isnull("new_size"), "removed")
        .otherwise("modified")
    )
    return (
        old.join(new, "file_path", "full")
        .filter(
            "old_size IS DISTINCT FROM new_size OR old_modified IS DISTINCT FROM new_modified"
        )
        .select(
            "file_path",
            change_kind.alias("change_kind"),
            "old_size",
            "old_modified",
            "new_size",
            "new_modified",
        )
    )


class DirectoryTable:
    """A stage's file listing, persisted in ``raw.stage_directory`` without file contents."""

    def __init__(self, lakehouse: Lakehouse):
        self._spark = lakehouse.spark
        self._table = VersionedTable(lakehouse, "raw.stage_directory")

    def read(self) -> DataFrame:
        return self._table.read()

    def refresh(self, listing: DataFrame) -> DataFrame:
        """Replace the stored listing and return the diff, which must be consumed before the next refresh."""
        old_listing = self._stored_or_empty(listing)
        self._table.replace(listing)
        return diff_listings(old_listing, self.read())

    def capture(self, source_dir: Folder, notices_path: str) -> None:
        """Append a notice for each file in ``source_dir`` that was added, modified or removed since the last listing.

        Every file is tracked by its exact name, including empty and hidden files, and only changed files are opened.
        Notices use the capture time, because a copied file may retain an old modification time. They are written before
        the listing, which gives at-least-once delivery if the job fails between the two writes.
        """
        with WorkingFolder(self._spark, "listing") as scratch_dir:
            listing = _as_listing(
                list_folder(self._spark, source_dir.uri, scratch_dir), "modified_at"
            )
            changes = materialize(
                diff_listings(self._stored_or_empty(listing), listing),
                scratch_dir.new_path(),
            )
            if self._table.exists and changes.isEmpty():
                return
            # Path rows are tiny but their files may be large, so spread the work by path count rather than data size.
            paths = changes.select("file_path").repartition(
                self._spark.sparkContext.defaultParallelism, "file_path"
            )
            notices = with_file_bytes(paths, source_dir.uri).withColumns(
                {"change_id": F.unix_micros(F.now()), "changed_at": to_utc_ntz(F.now())}
            )
            notices.write.mode("append").parquet(notices_path)
            self._table.replace(listing)

    def _stored_or_empty(self, listing: DataFrame) -> DataFrame:
        return self.read() if self._table.exists else listing.limit(0)
