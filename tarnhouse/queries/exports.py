"""Queries that export the flights table to a CSV lake. All results are computed from the exported files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.paths import file_name_of
from tarnhouse.plans.lake.export import (
    IncrementalExport,
    control_totals,
    export_slices,
    export_table,
    read_export,
    reconcile_export,
    slice_files,
    slice_manifest,
)
from tarnhouse.plans.lake.job import publish_period, run_flight_lake
from tarnhouse.plans.lake.market import HUB_MARKET, Market
from tarnhouse.plans.lake.slices import (
    BACKFILL_SLICES,
    Slice,
    build_slice_filter,
    create_slices_df,
)
from tarnhouse.sources.dataset import load
from tarnhouse.sources.stage import Stage
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.scratch import WorkingFolder, materialize, new_shared_folder_path
from tarnhouse.streaming.flights import LakeAppender
from tarnhouse.streaming.runner import replay

FEBRUARY_2019 = Slice(2019, 1, 2)
ADDITIONAL_MARKETS = (
    replace(HUB_MARKET, years=(2019, 2020), quarter="Q2"),
    replace(HUB_MARKET, origin="SFO", years=(2020,), quarter="Q3"),
)


def flight_lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export twelve months, open and validate the external tables, build the mart, and return its average delays."""
    return run_flight_lake(
        Lakehouse.scratch(spark),
        load(spark, data_dir, "flights"),
        new_shared_folder_path(spark, "lake"),
    )


def market_marts_by_period(
    spark: SparkSession, data_dir: str, markets: Sequence[Market] = ADDITIONAL_MARKETS
) -> DataFrame:
    """Publish a mart for each hub and period, then read the averages tables by name after the lake is deleted."""
    lakehouse = Lakehouse.scratch(spark)
    flights = load(spark, data_dir, "flights")
    with WorkingFolder(spark, "lake") as lake:
        table_names = [
            publish_period(lakehouse, flights, lake.uri, market).AVERAGES
            for market in markets
        ]
    reopened = Lakehouse(spark, lakehouse.root.uri, f"{lakehouse.name}_reopened")
    return reduce(DataFrame.union, map(reopened.table, table_names))


def export_month_slice(
    spark: SparkSession, data_dir: str, month: Slice = FEBRUARY_2019
) -> DataFrame:
    """Export one month and read it back, with each record's directory and file name prefix."""
    flights = load(spark, data_dir, "flights")
    lake = Stage.scratch(spark)
    export_slices(Lakehouse.scratch(spark), flights, lake, [month])
    prefix = F.regexp_extract(file_name_of("file_path"), "^.*_", 0)
    flight_columns = [
        "year",
        "quarter",
        "month",
        "fl_date",
        "op_carrier",
        "op_carrier_fl_num",
        "origin",
        "dest",
    ]
    exported = read_export(lake, flights.schema)
    return exported.select(
        "directory",
        prefix.alias("file_prefix"),
        *flight_columns,
        "arr_delay",
        "cancelled",
    )


def export_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export January to March of 2018 to 2021 in one pass, and return a manifest of the twelve slices."""
    flights = load(spark, data_dir, "flights")
    lake = Stage.scratch(spark)
    export_slices(Lakehouse.scratch(spark), flights, lake, BACKFILL_SLICES)
    return slice_manifest(lake, flights.schema, BACKFILL_SLICES)


def export_slice_overwrite(
    spark: SparkSession, data_dir: str, month: Slice = FEBRUARY_2019
) -> DataFrame:
    """Export rows loaded before the 5th of the next month, then overwrite one month twice, including late arrivals."""
    flights = load(spark, data_dir, "flights")
    lakehouse = Lakehouse.scratch(spark)
    lake = Stage.scratch(spark)
    export_date = F.when(
        build_slice_filter(BACKFILL_SLICES),
        F.add_months(F.make_date("year", "month", F.lit(5)), 1),
    )
    export_slices(
        lakehouse,
        flights.filter(F.col("loaded_at") < export_date),
        lake,
        BACKFILL_SLICES,
    )
    first_manifest = slice_manifest(lake, flights.schema, BACKFILL_SLICES)
    counts_before = materialize(
        first_manifest.selectExpr("directory", "n_rows AS rows_before")
    )
    for _ in range(2):
        export_slices(lakehouse, flights, lake, [month])
    return (
        slice_manifest(lake, flights.schema, BACKFILL_SLICES)
        .join(counts_before, "directory")
        .selectExpr(
            "year",
            "month",
            "rows_before",
            "n_rows AS rows_after",
            "delay_sum AS delay_sum_after",
        )
    )


def export_changed_slices(
    spark: SparkSession, data_dir: str, first_run_date: date = date(2021, 1, 1)
) -> DataFrame:
    """Run the incremental export twice and report which slices the second run added, replaced or left untouched."""
    flights = load(spark, data_dir, "flights")
    lake = Stage.scratch(spark)
    job = IncrementalExport(Lakehouse.scratch(spark), lake)
    first_run_slices = job.run(flights.filter(F.col("loaded_at") < first_run_date))
    first_run_totals = control_totals(read_export(lake, flights.schema))
    counts_before = materialize(
        first_run_totals.selectExpr("directory", "n_rows AS rows_before")
    )
    files_before = {slice_: slice_files(lake, slice_) for slice_ in first_run_slices}
    second_run_slices = job.run(flights)
    # Reuse the first run's counts for slices whose files are unchanged to avoid rescanning them.
    unchanged_slices = [
        slice_
        for slice_ in first_run_slices
        if slice_files(lake, slice_) == files_before[slice_]
    ]
    outcome = (
        F.when(F.isnull("rows_before"), "added")
        .when(
            F.col("directory").isin([slice_.directory for slice_ in second_run_slices]),
            "replaced",
        )
        .otherwise("untouched")
    )
    return (
        slice_manifest(
            lake,
            flights.schema,
            sorted({*first_run_slices, *second_run_slices} - {*unchanged_slices}),
        )
        .unionByName(
            create_slices_df(spark, unchanged_slices), allowMissingColumns=True
        )
        .join(counts_before, "directory", "left")
        .withColumn("rows_after", F.coalesce("n_rows", "rows_before"))
        .select(
            "year",
            "quarter",
            "month",
            "rows_before",
            "rows_after",
            outcome.alias("outcome"),
        )
        .fillna(0, ["rows_before", "rows_after"])
    )


def export_reconciliation(
    spark: SparkSession, data_dir: str, export_date: date = date(2021, 3, 1)
) -> DataFrame:
    """Backfill the lake as of ``export_date`` and use checksums to find slices that no longer match the source."""
    flights = load(spark, data_dir, "flights")
    lake = Stage.scratch(spark)
    export_slices(
        Lakehouse.scratch(spark),
        flights.filter(F.col("loaded_at") < export_date),
        lake,
        BACKFILL_SLICES,
    )
    return reconcile_export(flights, lake, BACKFILL_SLICES)


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all flights through CSV. Values are preserved, except strings matching a null token become null."""
    flights = load(spark, data_dir, "flights")
    files = export_table(flights, new_shared_folder_path(spark, "export"))
    return read_export(files, flights.schema).select(
        "fl_date",
        "op_carrier",
        "op_carrier_fl_num",
        "origin_city_name",
        "dest",
        "arr_delay",
        "remarks",
        "loaded_at",
    )


def stream_flights_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flights into the lake in ``loaded_at`` order, with restarts, and return control totals per directory."""
    flights = load(spark, data_dir, "flights")
    lakehouse = Lakehouse.scratch(spark)
    lake = Stage.scratch(spark)
    replay(
        flights,
        "loaded_at",
        lambda stream: LakeAppender(lakehouse, lake).catch_up(stream),
    )
    return control_totals(read_export(lake, flights.schema)).drop("n_delays")
