"""Scratch storage for the intermediate results of multi-step jobs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarnhouse.session import clone_session
from tarnhouse.storage.scratch import WorkingFolder, new_shared_folder_path

MAX_BROADCAST_BYTES = 48 << 20

# Every step is materialized as a table, so its shuffle files are never read again.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Some steps have multi-megabyte rows, so the writer must check the page size starting from the first row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.page.size.row.check.min": "1",
}


class Workspace(WorkingFolder):
    """A context manager that provides a shared folder and a session for a job's steps. The folder is deleted on exit.

    Each step is written as a table and read back. This truncates lineage, limits recomputation after executor loss to
    the current step's tasks, and gives joins the plain table scans that AQE needs to split skewed keys.
    """

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, label)
        self._caller, self._label = spark, label
        self.spark = clone_session(spark, _SPARK_CONF)

    def store(
        self,
        df: DataFrame,
        path: str | None = None,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Write a DataFrame to the workspace, or to ``path`` if it should be kept, and read it back."""
        return _write_and_read(df, path or self.new_path(), self.spark, partition_by)

    def store_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize a DataFrame and collect aggregate metrics during the write."""
        observation = Observation()
        stored_df = self.store(
            df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return stored_df, observation.get

    def store_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        stored_df, metrics = self.store_measured(df, n_rows=F.count(F.lit(1)))
        return stored_df, metrics["n_rows"]

    def store_for_join(self, df: DataFrame) -> DataFrame:
        """Materialize the smaller side of a join. It is broadcast if it fits in 48 MB as text, otherwise shuffled."""
        stored_df, metrics = self.store_measured(
            df, n_bytes=F.sum(F.octet_length(F.struct("*").cast("string")))
        )
        return (
            F.broadcast(stored_df)
            if (metrics["n_bytes"] or 0) <= MAX_BROADCAST_BYTES
            else stored_df
        )

    def result(self, df: DataFrame) -> DataFrame:
        """Write the result to a shared folder that outlives the workspace, and read it in the caller's session."""
        return _write_and_read(
            df,
            new_shared_folder_path(self._caller, f"{self._label}-result"),
            self._caller,
        )


def _write_and_read(
    df: DataFrame,
    path: str,
    read_session: SparkSession,
    partition_by: list[str] | None = None,
) -> DataFrame:
    df.write.options(**_WRITE_OPTIONS).parquet(path, partitionBy=partition_by)
    return read_session.read.schema(df.schema).parquet(path)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan as a literal. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(list(rows))), f"ARRAY<STRUCT<{schema}>>"))
    )
