"""Helpers for running a stream with the ``availableNow`` trigger and replaying a table as a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.sources.stage import Stage
from tarnhouse.storage.scratch import WorkingFolder

BatchHandler = Callable[[DataFrame, int], None]


def catch_up(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each available micro-batch and its 1-based batch number, then stop the query.

    After a failure, Spark retries the same batch with the same number, so ``handler`` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, batch_id + 1)
    )
    query = writer.trigger(availableNow=True).start(
        outputMode=output_mode, checkpointLocation=checkpoint
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    df: DataFrame,
    arrival_col: str,
    job: Callable[[DataFrame], object],
    n_batches: int = 3,
) -> None:
    """Backfill a streaming job from historical rows, in ``arrival_col`` order.

    The rows are split into batches of roughly equal size. Each batch is moved into the stream's source directory in
    turn, and the job is restarted from its checkpoint. A batch is read as a single micro-batch because its files are
    unordered. Empty input produces one empty batch.
    """
    with WorkingFolder(df.sparkSession, "replay") as temp_dir:
        batched_df = df.withColumn(
            "delivery", _assign_batch_number(df, arrival_col, n_batches)
        )
        batched_df.write.partitionBy("delivery").parquet(temp_dir / "waiting")
        if not temp_dir.exists("waiting/delivery=0"):
            df.limit(0).write.parquet(temp_dir / "waiting/delivery=0")
        for batch_index in range(n_batches):
            if temp_dir.exists(f"waiting/delivery={batch_index}"):
                temp_dir.move(
                    {
                        f"waiting/delivery={batch_index}": f"arrived/delivery-{batch_index}"
                    }
                )
                job(
                    Stage(
                        df.sparkSession, temp_dir / "arrived", gb_per_batch=None
                    ).watch_parquet(df.schema)
                )


def _assign_batch_number(df: DataFrame, arrival_col: str, n_batches: int) -> Column:
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    (upper_bounds,) = df.agg(
        F.percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
    ).first()
    exceeds_bounds = (
        F.col(arrival_col) > F.lit(bound).cast(df.schema[arrival_col].dataType)
        for bound in (upper_bounds or [])[:-1]
    )
    return sum((exceeds.cast("int") for exceeds in exceeds_bounds), F.lit(0))
