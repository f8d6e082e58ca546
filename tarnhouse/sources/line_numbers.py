"""Assign line numbers to text files, which Spark reads in splits without numbering the lines.

Row IDs are consecutive within a split, and each split's offset comes from the line counts of the file's preceding
splits. This avoids sorting the lines or shuffling them by file. Lines are materialized before counting, because a
second scan could produce different splits if executors have been added or removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.sources.stage import Stage
from tarnhouse.storage.scratch import WorkingFolder, broadcast_if_small, materialize

NUMBERED_LINES_SQL = """
    SELECT * EXCEPT (stored_path, part_start, split_start, row_id, offset, file_time, part_time, line_time),
           coalesce(line_time, part_time, file_time) AS modified_at
    FROM (SELECT *, row_id + offset AS line_no FROM {lines} JOIN {splits} USING (stored_path, split_start))
    LEFT JOIN {times} USING (stored_path, line_no)
    WHERE part_start IS NULL OR line_no >= part_start"""
"""Adds ``line_no`` and ``modified_at`` to materialized ``lines`` by joining ``splits`` and per-line ``times``."""


def with_row_ids(scan_df: DataFrame) -> DataFrame:
    """Add ``row_id`` to the output of :meth:`Stage.scan_text` before it is materialized."""
    return scan_df.withColumn("row_id", F.monotonically_increasing_id())


def compute_split_offsets(lines_df: DataFrame, stage: Stage) -> DataFrame:
    """Compute each split's offset from row ID to line number. A continuation header maps to ``part_start - 1``."""
    prior_splits = (
        Window.partitionBy("stored_path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line_no = F.coalesce(F.col("part_start") - 1, F.lit(1)) + F.zeroifnull(
        F.sum("n_lines").over(prior_splits)
    )
    return (
        lines_df.groupBy("stored_path", "part_start", "split_start")
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("n_lines"))
        .select(
            "stored_path",
            "split_start",
            (first_line_no - F.col("first_id")).alias("offset"),
        )
        .join(stage.part_times(), "stored_path", "left")
    )


@contextmanager
def numbered_lines(stage: Stage, batch: DataFrame | None = None) -> Iterator[DataFrame]:
    """Yield ``file_path, line_no, modified_at, line_text`` for a stage or micro-batch, valid until the block exits."""
    scan_df = stage.scan_text() if batch is None else batch
    with WorkingFolder(stage.spark, "lines") as folder:
        lines_df = materialize(with_row_ids(scan_df), folder / "lines")
        splits_df = broadcast_if_small(
            compute_split_offsets(lines_df, stage), folder / "splits"
        )
        times_df = Stage(scan_df.sparkSession, stage.folder.uri).line_times()
        numbered_df = scan_df.sparkSession.sql(
            NUMBERED_LINES_SQL, lines=lines_df, splits=splits_df, times=times_df
        )
        yield numbered_df.select("file_path", "line_no", "modified_at", "line_text")
