"""List, read and write a folder's files on the executors.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, so they are unsuitable for user-uploaded
documents. These functions use PyArrow instead, so the folder must be mounted or on a filesystem PyArrow can access.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import lru_cache, partial, reduce
from posixpath import dirname, join
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarnhouse.session import register_modules_by_value
from tarnhouse.storage.scratch import WorkingFolder, materialize

register_modules_by_value(__name__)

_LISTING_SCHEMA = (
    "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ, is_file BOOLEAN"
)
_BYTES_PER_BATCH = 4 << 20


class ScratchFiles(WorkingFolder):
    """A working folder for many small files. Cleanup runs on the executors, as one process would take minutes.

    The folder is always newly created, and only entries found by listing it are deleted.
    """

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, label)
        self._spark = spark

    def keep_only(self, files_df: DataFrame) -> None:
        """Delete files whose ``file_path`` is not in ``files_df``, and directories whose path is."""
        keep_df = files_df.selectExpr("file_path", "true AS is_wanted")
        with WorkingFolder(self._spark, "listing") as work_dir:
            entries_df = _list_entries_recursive(self._spark, self.uri, work_dir).join(
                keep_df, "file_path", "left"
            )
            stale_df = materialize(
                entries_df.filter("is_file = isnull(is_wanted)"), work_dir.new_path()
            )
            _foreach_partition(
                stale_df.filter("is_file"), partial(_delete_entry_batches, self.uri)
            )
            if not stale_df.filter("NOT is_file").isEmpty():
                _foreach_partition(
                    stale_df.filter("NOT is_file"),
                    partial(_delete_entry_batches, self.uri),
                )

    def __enter__(self) -> Self:
        self.create()
        return self

    def __exit__(self, *exc_info: object) -> None:
        try:
            if exc_info[0] is None:
                with WorkingFolder(self._spark, "listing") as work_dir:
                    _foreach_partition(
                        _list_entries_recursive(self._spark, self.uri, work_dir).filter(
                            "is_file"
                        ),
                        partial(_delete_entry_batches, self.uri),
                    )
        finally:
            super().__exit__(*exc_info)


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``Folder`` URI to a PyArrow filesystem and a path within it."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", root))


def list_folder(spark: SparkSession, root: str, work_dir: WorkingFolder) -> DataFrame:
    """List all files under ``root`` breadth-first, returning ``file_path, size_bytes, modified_at``."""
    return (
        _list_entries_recursive(spark, root, work_dir).filter("is_file").drop("is_file")
    )


def with_file_bytes(files_df: DataFrame, root: str) -> DataFrame:
    """Add a ``file_bytes`` column with the contents of each ``file_path``, or null if the file doesn't exist."""
    return files_df.mapInArrow(
        partial(_read_file_batches, root),
        f"{files_df.schema.toDDL()}, file_bytes BINARY",
    )


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``file_bytes`` to its ``file_path`` under ``root``. Fail if a path would escape ``root``."""
    _foreach_partition(
        files_df.select("file_path", "file_bytes"), partial(_write_file_batches, root)
    )


def _foreach_partition(
    files_df: DataFrame,
    action: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> None:
    # Range-partition by path to reduce contention: tasks that modify the same directory block each other.
    partitioned_df = files_df.repartitionByRange(
        files_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    partitioned_df.mapInArrow(action, "file_path STRING").write.format("noop").mode(
        "append"
    ).save()


def _list_entries_recursive(
    spark: SparkSession, root: str, work_dir: WorkingFolder
) -> DataFrame:
    directories_df = spark.sql("SELECT '' AS file_path")
    level_dfs = []
    while True:
        observation = Observation()
        entries_df = directories_df.mapInArrow(
            partial(_list_directory_batches, root), _LISTING_SCHEMA
        )
        level_dfs.append(
            materialize(
                entries_df.observe(observation, F.expr("count_if(NOT is_file) AS n")),
                work_dir.new_path(),
            )
        )
        if not observation.get["n"]:
            return reduce(DataFrame.union, level_dfs)
        num_partitions = min(
            observation.get["n"], spark.sparkContext.defaultParallelism
        )
        directories_df = level_dfs[-1].filter("NOT is_file").repartition(num_partitions)


def _list_directory_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    for directory in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        file_infos = filesystem.get_file_info(
            fs.FileSelector(join(base_path, directory))
        )
        if entries := [
            entry
            for entry in file_infos
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        ]:
            yield pa.record_batch(
                {
                    "file_path": [
                        join(directory, entry.base_name) for entry in entries
                    ],
                    "size_bytes": pa.array(
                        [entry.size for entry in entries], pa.int64()
                    ),
                    "modified_at": pa.array(
                        [(entry.mtime_ns or 0) // 1000 for entry in entries],
                        pa.timestamp("us"),
                    ),
                    "is_file": [entry.is_file for entry in entries],
                }
            )


def _read_file_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["file_path"].to_pylist(), 1):
            contents.append(_read_file_bytes(filesystem, f"{base_path}/{path}"))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "file_bytes", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _read_file_bytes(filesystem: fs.FileSystem, path: str) -> bytes | None:
    if not filesystem.get_file_info(path).is_file:
        return None
    with filesystem.open_input_file(path) as file:
        return file.read()


def _write_file_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    create_dir = lru_cache(1024)(filesystem.create_dir)
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            if {"", ".", ".."} & {*path.split("/")}:
                raise ValueError(f"{path!r} isn't a path below a folder")
            create_dir(dirname(f"{base_path}/{path}"))
            with filesystem.open_output_stream(
                f"{base_path}/{path}", compression=None
            ) as file:
                file.write(content.as_buffer())
        yield batch.select(["file_path"])


def _delete_entry_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        for path, is_file in zip(
            batch["file_path"].to_pylist(), batch["is_file"].to_pylist()
        ):
            # On a task retry, some entries may already have been deleted.
            with suppress(FileNotFoundError):
                (filesystem.delete_file if is_file else filesystem.delete_dir)(
                    f"{base_path}/{path}"
                )
        yield batch.select(["file_path"])
