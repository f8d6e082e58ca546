"""Scratch storage for intermediate results, in a directory shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarnhouse.storage.filesystem import Folder


def new_shared_folder_path(spark: SparkSession, label: str) -> str:
    """Name a new folder that every executor can reach, below ``spark.checkpoint.dir``.

    Without that setting, a session on a single machine gets a temporary folder, and a cluster gets an error.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_temp_dir().name
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tarnhouse-", ignore_cleanup_errors=True)


class WorkingFolder(Folder):
    """A temporary shared directory for intermediate files, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, new_shared_folder_path(spark, label))
        self._steps = count()

    def new_path(self) -> str:
        """Return an unused subdirectory path."""
        return self / f"step-{next(self._steps)}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._path(""), True)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new shared directory as Parquet and read it back.

    The result has no lineage, survives executor loss, and gives Spark accurate size statistics for join planning.
    """
    path = path or new_shared_folder_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(
    df: DataFrame,
    path: str | None = None,
    max_bytes: int = 128 << 20,
    otherwise: str | None = None,
) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if its size as JSON is at most ``max_bytes``.

    Larger inputs use a shuffle join, with the ``otherwise`` hint if given. Materializing them lets adaptive query
    execution split skewed partitions, which it won't do when a join input ends in an aggregation.
    """
    observation = Observation()
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    materialized_df = materialize(
        df.observe(observation, F.sum(row_bytes).alias("n_bytes")), path
    )
    if (observation.get["n_bytes"] or 0) <= max_bytes:
        return F.broadcast(materialized_df)
    return materialized_df.hint(otherwise) if otherwise else materialized_df
