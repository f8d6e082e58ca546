"""CSV lake query optimizations: per-file min/max statistics for data skipping and a deduplicated columnar copy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.sql_text import format_literals
from tarnhouse.plans.lake.audit import line_hash
from tarnhouse.plans.lake.layouts import FLAT, LAKE_DIALECT
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.external import ExternalTables
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.scratch import WorkingFolder, materialize
from tarnhouse.storage.tables import VersionedTable

FILE_STATISTICS_TABLE = "conformed.flight_file_statistics"
COLUMNAR_TABLE = "conformed.flights_columnar"
UNDATED_TABLE = "conformed.flights_undated"


def store_file_statistics(lakehouse: Lakehouse, records: DataFrame) -> DataFrame:
    """Save each file's row count and min/max date and delay. Accepts records from any layout."""
    return lakehouse.save(FILE_STATISTICS_TABLE, _compute_file_statistics(records))


def _compute_file_statistics(records: DataFrame) -> DataFrame:
    return records.groupBy("file_path").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("arr_delay")).alias("n_null_delays"),
        F.min("fl_date").alias("min_date"),
        F.max("fl_date").alias("max_date"),
        F.min("arr_delay").alias("min_delay"),
        F.max("arr_delay").alias("max_delay"),
    )


def mark_files_to_read(
    statistics: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Flag files that overlap the date range. Unlike path-based pruning, this finds records in the wrong partition."""
    overlaps = (F.col("min_date") <= end_date) & (F.col("max_date") >= start_date)
    return statistics.withColumn("must_read", F.coalesce(overlaps, F.lit(False)))


class FileRangesTable:
    """``conformed.flight_file_ranges``: incrementally maintained file statistics for a lake's external tables.

    Each row records its file's size and modification time. Files that have since changed or have no statistics yet
    are always read, so stale statistics affect performance but not correctness. The paths of the files to read are
    collected to the driver, as they are when Spark plans any scan.
    """

    _VERSION = ["file_path", "directory", "size_bytes", "stored_at"]

    def __init__(self, tables: ExternalTables):
        self.tables = tables
        self.table = VersionedTable(tables.house, "conformed.flight_file_ranges")

    def update(self) -> None:
        """Scan new or modified files and drop statistics for deleted ones, as of the external tables' last refresh."""
        if not self.table.exists:
            self.table.replace(
                self._files().join(
                    _compute_file_statistics(self.tables.table(FLAT)),
                    "file_path",
                    "left",
                )
            )
            return
        valid_statistics = self.table.read().join(
            self._files(), self._VERSION, "left_semi"
        )
        files_to_scan = self._files().join(
            self.table.read(), self._VERSION, "left_anti"
        )
        self.table.replace(
            valid_statistics.unionByName(
                files_to_scan.join(
                    _compute_file_statistics(self._rows_of(files_to_scan)),
                    "file_path",
                    "left",
                )
            )
        )

    def flights_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return flights in the inclusive date range from any partition, using min/max statistics to skip files."""
        files_to_scan = self._files()
        if self.table.exists:
            skipped_files = mark_files_to_read(
                self.table.read(), start_date, end_date
            ).filter("NOT must_read")
            files_to_scan = files_to_scan.join(
                skipped_files, self._VERSION, "left_anti"
            )
        return self._rows_of(files_to_scan).filter(
            F.col("fl_date").between(start_date, end_date)
        )

    def _files(self) -> DataFrame:
        parts_by_file = self.tables.files(FLAT).groupBy("file_path", "directory")
        return parts_by_file.agg(
            F.sum("size_bytes").alias("size_bytes"),
            F.max("stored_at").alias("stored_at"),
        )

    def _rows_of(self, files: DataFrame) -> DataFrame:
        directory_by_path = dict(files.select("file_path", "directory").collect())
        file_filter = f"directory IN ({format_literals(set(directory_by_path.values()))}) AND file_path IN ({format_literals(directory_by_path)})"
        return self.tables.table(FLAT).filter(
            file_filter if directory_by_path else "false"
        )


def compact_lake(lakehouse: Lakehouse, lines: DataFrame) -> DataFrame:
    """Parse and deduplicate records, save them partitioned by ``fl_date`` year and month, and return monthly totals.

    Records with a null date are quarantined with their raw text and reported under a null year and month. For dated
    records, only the typed columns and a hash are shuffled, not the much wider raw lines.
    """
    partition_columns = {
        "flight_year": F.year("fl_date").cast("bigint"),
        "flight_month": F.month("fl_date").cast("bigint"),
    }
    raw_text = F.when(F.isnull("fl_date"), F.col("line_text"))
    records = FLAT.read_lines(lines, LAKE_DIALECT).select(
        *FLAT.column_names, line_hash().alias("digest"), raw_text.alias("raw_text")
    )
    with WorkingFolder(lakehouse.spark, "records") as folder:
        deduplicated = materialize(records.distinct().drop("digest"), folder.uri)
        dated = (
            deduplicated.filter("fl_date IS NOT NULL")
            .drop("raw_text")
            .withColumns(partition_columns)
        )
        compacted, quarantined = run_in_parallel(
            lakehouse.spark,
            # Rebalance so small partitions get a single file and large ones are split into evenly sized files.
            lambda: lakehouse.save(
                COLUMNAR_TABLE,
                dated.hint("rebalance", *partition_columns),
                partition_by=list(partition_columns),
            ),
            lambda: lakehouse.save(
                UNDATED_TABLE, deduplicated.filter("fl_date IS NULL")
            ),
        )
    return (
        compacted.unionByName(quarantined, allowMissingColumns=True)
        .groupBy(*partition_columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
            F.sum("arr_delay").alias("delay_sum"),
        )
    )
