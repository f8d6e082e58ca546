"""External tables, the market mart and audits over the CSV files stored in the ``lake_lines`` table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.compare import union_with_label
from tarnhouse.plans.flights.marts import compute_year_over_year
from tarnhouse.plans.lake import audit, layouts, upkeep
from tarnhouse.plans.lake.export import export_slices
from tarnhouse.plans.lake.job import benchmark_workload
from tarnhouse.plans.lake.layouts import (
    COARSE,
    DETAIL,
    FINE,
    FLAT,
    LAKE_DIALECT,
    LAYOUTS,
    SUMMARY,
    open_lake,
)
from tarnhouse.plans.lake.market import MarketMart, sort_for_report
from tarnhouse.plans.lake.slices import Slice
from tarnhouse.session import clone_session
from tarnhouse.sources.dataset import load
from tarnhouse.sources.external import ExternalTables
from tarnhouse.sources.layout import Layout
from tarnhouse.sources.line_archive import restore_files, split_by_file_time
from tarnhouse.sources.stage import Stage
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.scratch import materialize
from tarnhouse.streaming.flights import LiveMarketAverages
from tarnhouse.streaming.runner import replay

LATE_FILES_CUTOFF = date(2021, 5, 1)
FEBRUARY_2019 = (date(2019, 2, 1), date(2019, 2, 28))


def _load_lake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "lake_lines")


def _restore_stage(spark: SparkSession, data_dir: str) -> Stage:
    return restore_files(load(spark, data_dir, "lake_lines"), Stage.scratch(spark))


def _tables(
    spark: SparkSession, data_dir: str, *table_layouts: Layout
) -> ExternalTables:
    return open_lake(
        Lakehouse.scratch(spark),
        _restore_stage(spark, data_dir),
        table_layouts or LAYOUTS,
    )


def _read_external_table(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    return (
        _tables(spark, data_dir, layout)
        .table(layout)
        .select("file_path", *layout.column_names)
    )


def _create_tables_before_cutoff(
    spark: SparkSession, data_dir: str, *table_layouts: Layout
) -> tuple[ExternalTables, DataFrame]:
    """Create external tables over pre-cutoff files and return them with the lines of the late-arriving files."""
    early_lines, late_lines = split_by_file_time(
        load(spark, data_dir, "lake_lines"), LATE_FILES_CUTOFF
    )
    return (
        open_lake(
            Lakehouse.scratch(spark),
            restore_files(early_lines, Stage.scratch(spark)),
            table_layouts or LAYOUTS,
        ),
        late_lines,
    )


def _add_files_and_refresh(lines: DataFrame, tables: ExternalTables) -> None:
    restore_files(lines, tables.stage)
    tables.refresh()


def stage_listing(
    spark: SparkSession, data_dir: str, prefix: str = "otp/"
) -> DataFrame:
    """List the staged files under a prefix with their modification times and, for uncompressed files, their sizes."""
    is_compressed = F.col("file_path").endswith(".gz")
    truncated_modified_at = F.substring_index(
        F.col("modified_at").cast("string"), ".", 1
    ).cast("timestamp_ntz")
    files = _restore_stage(spark, data_dir).list_files(prefix)
    return files.select(
        "file_path",
        "directory",
        "file_name",
        truncated_modified_at.alias("modified_at"),
        is_compressed.alias("compressed"),
        F.when(~is_compressed, F.col("size_bytes")).alias("plain_bytes"),
    )


def csv_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain and gzip files as untyped records, padded or truncated to the 48 fields the tables require."""
    return _restore_stage(spark, data_dir).read_records(LAKE_DIALECT, FLAT.width)


def external_tables_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three external tables over the same files and count files, rejections and rows per table."""
    return layouts.load_check(_tables(spark, data_dir))


def external_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake as an unpartitioned table, including each row's source file path."""
    return _read_external_table(spark, data_dir, FLAT)


def external_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake with year and quarter as partition columns parsed from the path."""
    return _read_external_table(spark, data_dir, COARSE)


def external_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake with year, quarter and month as partition columns parsed from the path."""
    return _read_external_table(spark, data_dir, FINE)


def external_refresh(
    spark: SparkSession, data_dir: str, archive_year: str = "2018"
) -> DataFrame:
    """Return the three tables' monthly totals initially, after late files arrive and after a year is archived."""
    tables, late_lines = _create_tables_before_cutoff(spark, data_dir)
    initial_totals = materialize(layouts.monthly_totals(tables))
    _add_files_and_refresh(late_lines, tables)
    refreshed_totals = materialize(layouts.monthly_totals(tables))
    tables.stage.retire("year", archive_year, archive=Stage.scratch(spark))
    tables.refresh()
    snapshots = union_with_label(
        "state_no",
        {1: initial_totals, 2: refreshed_totals, 3: layouts.monthly_totals(tables)},
    )
    return snapshots.withColumn("state_no", F.col("state_no").cast("bigint"))


def existing_lake_takeover(
    spark: SparkSession,
    data_dir: str,
    folder: str = "otp",
    partition: Slice = Slice(2019, 1, 2),
) -> DataFrame:
    """Count files and rows per directory of an externally written lake, before and after exporting one month."""
    tables = _tables(spark, data_dir)
    initial_counts = materialize(layouts.directory_check(tables))
    export_stage = Stage(spark, tables.stage.folder / folder)
    export_slices(
        tables.house, load(spark, data_dir, "flights"), export_stage, [partition]
    )
    tables.refresh()
    counts_by_phase = union_with_label(
        "phase",
        {"opened": initial_counts, "refreshed": layouts.directory_check(tables)},
    )
    # Null out the exported partition's file count because it depends on the cluster.
    is_exported = (F.col("phase") == "refreshed") & (
        F.col("directory") == f"{folder}/{partition.directory}"
    )
    return counts_by_phase.withColumn("n_files", F.when(~is_exported, F.col("n_files")))


def layout_detail_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each of the three layouts for the flights flown in February 2019."""
    return layouts.on_each_layout(_tables(spark, data_dir), layouts.month_detail)


def layout_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each of the three layouts for the flight count and mean arrival delay in January 2019."""
    return layouts.on_each_layout(_tables(spark, data_dir), layouts.month_summary)


def layout_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the directories, files and rows each layout scans for the detail and summary queries."""
    return layouts.pruning_report(
        _tables(spark, data_dir), {"detail": DETAIL, "summary": SUMMARY}
    )


def layout_timing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark runtime, files and bytes scanned across layouts and for live versus materialized queries."""
    tables = _tables(spark, data_dir)
    return benchmark_workload(tables, MarketMart(tables).build())


def market_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market view, snapshot and materialized averages, and return the averages in report order."""
    return MarketMart(_tables(spark, data_dir, COARSE)).build().report()


def market_live_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market's mean delays in report order, computed from the view without materializing them."""
    mart = MarketMart(_tables(spark, data_dir, COARSE))
    mart.define_view()
    return sort_for_report(mart.live_averages())


def market_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the market view, add the late-arriving files and return the view, which includes their rows."""
    tables, late_lines = _create_tables_before_cutoff(spark, data_dir, COARSE)
    MarketMart(tables).define_view()
    _add_files_and_refresh(late_lines, tables)
    return tables.house.table(MarketMart.VIEW)


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the market snapshot, add the late-arriving files and return the snapshot, which excludes their rows."""
    tables, late_lines = _create_tables_before_cutoff(spark, data_dir, COARSE)
    mart = MarketMart(tables)
    mart.define_view()
    mart.take_snapshot()
    _add_files_and_refresh(late_lines, tables)
    return tables.house.table(MarketMart.SNAPSHOT)


def view_vs_materialized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live and materialized averages after late files arrive (``stale``) and after a rebuild (``rebuilt``)."""
    tables, late_lines = _create_tables_before_cutoff(spark, data_dir, COARSE)
    mart = MarketMart(tables).build()
    _add_files_and_refresh(late_lines, tables)
    stale_comparison = materialize(mart.compare())
    return union_with_label(
        "phase", {"stale": stale_comparison, "rebuilt": mart.build().compare()}
    ).drop("n_flights")


def stream_market_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake's files with restarts and return the market averages table."""
    spark = clone_session(spark, {"spark.sql.shuffle.partitions": "4"})
    lakehouse = Lakehouse.scratch(spark)

    def start_job(lines: DataFrame) -> None:
        LiveMarketAverages(lakehouse).catch_up(COARSE.read_lines(lines, LAKE_DIALECT))

    replay(_load_lake_lines(spark, data_dir), "modified_at", start_job)
    return lakehouse.table(LiveMarketAverages.TABLE)


def market_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's quarterly mean arrival delay year over year, using the coarse layout."""
    return compute_year_over_year(
        COARSE.read_lines(_load_lake_lines(spark, data_dir), LAKE_DIALECT)
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for ragged rows, blank lines and repeated headers that the CSV dialect accepts."""
    return audit.audit_files(_load_lake_lines(spark, data_dir))


def lenient_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each raw value that the integer and date casts coerce or set to null."""
    return audit.audit_casts(_load_lake_lines(spark, data_dir))


def partition_path_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each file's partition path and report its expected directory and prefix."""
    return audit.check_partition_paths(load(spark, data_dir, "lake_lines"), strict)


def misfiled_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records whose year, quarter or month does not match their partition directory."""
    return audit.find_misfiled_rows(_load_lake_lines(spark, data_dir))


def lake_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file pairs that share duplicate records, including duplicates within a single file."""
    return audit.find_overlapping_files(_load_lake_lines(spark, data_dir))


def lake_to_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the lake into partitioned Parquet, and return totals for the written data."""
    return upkeep.compact_lake(
        Lakehouse.scratch(spark), _load_lake_lines(spark, data_dir)
    )


def lake_file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save per-file min/max statistics for date and delay, and flag the files a February 2019 query must scan."""
    records = FLAT.read_lines(_load_lake_lines(spark, data_dir), LAKE_DIALECT)
    statistics = upkeep.store_file_statistics(Lakehouse.scratch(spark), records)
    return upkeep.mark_files_to_read(statistics, *FEBRUARY_2019)


def lake_date_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read February 2019 flights using min/max file skipping, including rows stored in the wrong partition."""
    tables, late_lines = _create_tables_before_cutoff(spark, data_dir, FLAT)
    file_ranges = upkeep.FileRangesTable(tables)
    file_ranges.update()
    _add_files_and_refresh(late_lines, tables)
    file_ranges.update()
    return file_ranges.flights_between(*FEBRUARY_2019).drop("directory")
