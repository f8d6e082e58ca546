"""Streaming jobs that write to and read from the flight data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.plans.lake.export import WRITE_OPTIONS
from tarnhouse.plans.lake.market import HUB_MARKET, MARKET_KEYS, Market
from tarnhouse.plans.lake.slices import EXPORT_MARKER, HAS_VALID_SLICE, Slice
from tarnhouse.sources.stage import Stage
from tarnhouse.storage.filesystem import Folder
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.tables import VersionedTable
from tarnhouse.streaming.runner import catch_up

QUARANTINE_DIR = "quarantine"
_NO_SLICE_SENTINEL = 0


class LakeAppender:
    """Appends flights, however late, to their monthly partition. Rows with no valid partition go to ``quarantine``.

    Spark's file sink leaves orphan files from failed attempts, hidden only from readers that use its metadata log.
    External tables list directories instead, so each batch is fully written to a hidden staging directory before
    its files are moved into the lake. A restart moves any remaining staged files.
    """

    def __init__(self, lakehouse: Lakehouse, lake: Stage):
        self.lake = lake
        self._checkpoint = Folder(
            lakehouse.spark, lakehouse.checkpoint("flights_to_lake")
        )
        self._pending = Folder(
            lakehouse.spark, lake.folder / f"_pending_{lakehouse.name}"
        )

    def catch_up(self, flights: DataFrame) -> None:
        """Append the flights received since the last checkpoint."""
        catch_up(flights, self._checkpoint.uri, self.append)

    def append(self, flights: DataFrame, batch_no: int) -> None:
        """Append one batch to the lake. Retrying the last batch adds only the files that have not been moved yet."""
        if not self._checkpoint.exists(marker := f"written/{batch_no}"):
            partition_cols = {
                f"slice_{field}": F.expr(
                    f"if({HAS_VALID_SLICE}, {field}, {_NO_SLICE_SENTINEL})"
                )
                for field in ("month", "year")
            }
            writer = (
                flights.withColumns(partition_cols)
                .write.partitionBy(*partition_cols)
                .mode("overwrite")
            )
            writer.options(**WRITE_OPTIONS, partitionOverwriteMode="static").csv(
                self._pending.uri
            )
            self._checkpoint.touch(marker)
        staged_paths = self._pending.glob(
            f"slice_month=*/slice_year=*/{EXPORT_MARKER}-*"
        )
        self._pending.move(
            {path: _resolve_lake_path(path) for path in staged_paths},
            to=self.lake.folder,
        )


def _resolve_lake_path(staged_path: str) -> str:
    *partition_dirs, file_name = staged_path.split("/")
    month, year = (int(dir_name.partition("=")[2]) for dir_name in partition_dirs)
    return (
        f"{QUARANTINE_DIR}/{file_name}"
        if month == _NO_SLICE_SENTINEL
        else Slice.of_month(year, month).path_for(file_name)
    )


class LiveMarketAverages:
    """Maintains a table of a market's average arrival delays as new files land in the lake.

    Running aggregates are kept in Spark's state store. There is no watermark because files can be arbitrarily late,
    and state is already bounded at one row per destination and carrier. Every shuffle partition writes state files
    in every micro-batch, so read the stream in a session with few shuffle partitions (see ``clone_session``).
    """

    TABLE = "modeled.live_market_averages"

    def __init__(self, lakehouse: Lakehouse, market: Market = HUB_MARKET):
        self.market = market
        self.table = VersionedTable(lakehouse, self.TABLE)
        self._checkpoint = lakehouse.checkpoint("live_market_averages")

    def catch_up(self, flights: DataFrame) -> None:
        """Update the averages from a stream in the coarse layout (``COARSE.watch`` or ``COARSE.read_lines``)."""
        averages = (
            flights.filter(self.market.condition)
            .groupBy(*MARKET_KEYS)
            .agg(
                F.count("*").alias("n_flights"),
                F.avg("arr_delay").alias("avg_arr_delay"),
                F.max("modified_at").alias("last_modified_at"),
            )
        )
        catch_up(
            averages,
            self._checkpoint,
            lambda batch_df, _: self.table.replace(batch_df),
            "complete",
        )
