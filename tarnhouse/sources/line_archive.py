"""Utilities for text files archived as a lines table, including restoring them to a stage.

A lines table has the columns ``file_path, line_no, modified_at, line_text``. :func:`numbered_lines` produces the
same schema from a stage, so any job that consumes lines can run on either source.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import chain, groupby, pairwise
from posixpath import dirname

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.session import register_modules_by_value
from tarnhouse.sources import file_parts
from tarnhouse.sources.file_parts import CONTINUATION_HEADER, stored_path
from tarnhouse.sources.folder_files import resolve_filesystem
from tarnhouse.sources.stage import MANIFEST, MANIFEST_COLUMNS, Stage
from tarnhouse.storage.scratch import broadcast_if_small

register_modules_by_value(__name__, file_parts.__name__)


def split_by_file_time(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split a lines table into lines from files last modified before the cutoff and lines from all other files."""
    recent_files_df = broadcast_if_small(
        df.filter(F.col("modified_at") >= cutoff).select("file_path").distinct()
    )
    return df.join(recent_files_df, "file_path", "left_anti"), df.join(
        recent_files_df, "file_path", "left_semi"
    )


def restore_files(
    lines_df: DataFrame, stage: Stage, lines_per_part: int = 250_000
) -> Stage:
    """Restore a lines table to a stage as UTF-8 files, gzip-compressed if the path ends in ``.gz``.

    Executors write the files, splitting large ones into parts (see :mod:`tarnhouse.sources.file_parts`). Each is
    written to a hidden temporary path and then renamed, so failed or retried tasks never expose partial files. Line
    timestamps are recorded in the stage's manifest.
    """
    # Write a blank first line as its own part, or a CSV reader would treat the next line as the header.
    needs_own_part = "line_no < 1 OR line_no = 1 AND trim(line_text) = ''"
    part_no = F.expr(
        f"if({needs_own_part}, line_no - 2, (line_no - 1) DIV {lines_per_part})"
    )
    part_id = F.xxhash64("file_path", part_no)
    text = F.concat("line_text", F.lit("\n"))
    manifest_df = (
        lines_df.select(
            part_id.alias("part_id"),
            "file_path",
            "line_no",
            "modified_at",
            text.alias("text"),
        )
        .repartition("part_id")
        .sortWithinPartitions("part_id", "line_no")
        .mapInArrow(partial(_write_parts, stage.folder.uri), MANIFEST_COLUMNS)
    )
    manifest_df.write.mode("append").parquet(stage.folder / MANIFEST)
    return stage


def _write_parts(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    chunks = chain.from_iterable(map(_cut_between_parts, batches))
    for _, part_chunks in groupby(
        chunks, key=lambda chunk: chunk["part_id"][0].as_py()
    ):
        yield _write_part(filesystem, base_path, part_chunks)


def _cut_between_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    end_offsets = pc.run_end_encode(batch["part_id"]).run_ends.to_pylist()
    return (
        batch.slice(start, end - start) for start, end in pairwise([0, *end_offsets])
    )


def _write_part(
    filesystem: fs.FileSystem, base_path: str, chunks: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Write one part file and return its manifest rows."""
    first_chunk = next(chunks)
    first_line_no = first_chunk["line_no"][0].as_py()
    relative_path = stored_path(first_chunk["file_path"][0].as_py(), first_line_no)
    path = f"{base_path}/{relative_path}"
    temp_path = f"{dirname(path)}/_draft_{uuid.uuid4().hex}"
    encode = partial(gzip.compress, compresslevel=1) if path.endswith(".gz") else bytes
    chunk_timestamps = []
    filesystem.create_dir(dirname(path))
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        if first_line_no != 1:
            stream.write(encode(CONTINUATION_HEADER))
        for chunk in chain([first_chunk], chunks):
            stream.write(
                encode(
                    b"".join(
                        chunk["text"]
                        .cast(pa.large_binary())
                        .to_numpy(zero_copy_only=False)
                    )
                )
            )
            chunk_timestamps.append(chunk["modified_at"].to_numpy())
    filesystem.move(temp_path, path)
    line_timestamps = np.concatenate(chunk_timestamps)
    older_indices = np.flatnonzero(line_timestamps < line_timestamps.max())
    return pa.record_batch(
        {
            "stored_path": pa.repeat(relative_path, 1 + len(older_indices)),
            "line_no": pa.array(
                [None, *(first_line_no + older_indices).tolist()], pa.int64()
            ),
            "modified_at": np.append(
                line_timestamps.max(), line_timestamps[older_indices]
            ),
        }
    )
