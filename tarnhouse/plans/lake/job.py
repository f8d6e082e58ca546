"""End-to-end flight lake job: export, external tables, load validation and the market mart."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.errors import LoadCheckError
from tarnhouse.operators.compare import union_with_label
from tarnhouse.operators.scan_metrics import measure_warm_query
from tarnhouse.plans.lake.export import export_slices
from tarnhouse.plans.lake.layouts import (
    COARSE,
    DETAIL,
    FLAT,
    SUMMARY,
    month_detail,
    month_summary,
    open_lake,
)
from tarnhouse.plans.lake.market import (
    HUB_MARKET,
    PERIOD_KEYS,
    Market,
    MarketMart,
    sort_for_report,
)
from tarnhouse.plans.lake.slices import (
    BACKFILL_SLICES,
    Slice,
    build_slice_filter,
    get_quarter_slices,
)
from tarnhouse.sources.external import ExternalTables
from tarnhouse.sources.stage import Stage
from tarnhouse.storage.lakehouse import Lakehouse


def run_flight_lake(
    lakehouse: Lakehouse,
    flights: DataFrame,
    lake_folder: str,
    slices: Sequence[Slice] = BACKFILL_SLICES,
    market: Market = HUB_MARKET,
) -> DataFrame:
    """Export slices, open and validate the external tables, build the mart, and return live and stored averages.

    The job is idempotent: every step overwrites its own output, so it can be rerun after a failure at any point.
    """
    lake = Stage(lakehouse.spark, lake_folder)
    export_slices(lakehouse, flights, lake, slices)
    tables = open_lake(lakehouse, lake)
    validate_export(tables, flights, slices)
    mart = MarketMart(tables, market).build()
    return sort_for_report(mart.compare().drop("agrees"))


def publish_period(
    lakehouse: Lakehouse, flights: DataFrame, lake_folder: str, market: Market
) -> MarketMart:
    """Export a market's months and build a mart named after it, without affecting other months or marts."""
    lake = Stage(lakehouse.spark, lake_folder)
    slices = get_quarter_slices(market.years, int(market.quarter.removeprefix("Q")))
    export_slices(lakehouse, flights, lake, slices)
    return MarketMart(
        open_lake(lakehouse, lake), market, market.name, PERIOD_KEYS
    ).build()


def validate_export(
    tables: ExternalTables, flights: DataFrame, slices: Sequence[Slice]
) -> None:
    """Raise unless every slice has files and each layout's total row count for the slices matches the source."""
    directories = sorted({slice_.directory for slice_ in slices})
    is_exported = F.col("directory").isin(directories)
    dfs_by_name = {
        "directories": tables.files(FLAT)
        .filter(is_exported)
        .select("directory")
        .distinct(),
        "source": flights.filter(build_slice_filter(slices)),
        **{
            layout.name: tables.table(layout).filter(is_exported)
            for layout in tables.layouts
        },
    }
    counts_df = (
        union_with_label(
            "part", {name: df.select() for name, df in dfs_by_name.items()}
        )
        .groupBy("part")
        .count()
    )
    counts = dict.fromkeys(dfs_by_name, 0) | dict(counts_df.collect())
    if (n_listed := counts.pop("directories")) != len(directories):
        raise LoadCheckError(
            f"only {n_listed} of the {len(directories)} exported directories have files"
        )
    if len(set(counts.values())) > 1:
        raise LoadCheckError(f"row counts differ after the export: {counts}")


def benchmark_workload(tables: ExternalTables, mart: MarketMart) -> DataFrame:
    """Return scan metrics and timings for the same queries on each layout, and for live versus stored averages.

    Queries run sequentially so they don't compete for executors, and nothing is cached between runs. Timings are
    medians of warm runs. Partition and byte counts reflect what the scans opened. A multipart lake file counts
    once in ``n_files``.
    """
    results = []
    for name, build_query, month in (
        ("detail", month_detail, DETAIL),
        ("summary", month_summary, SUMMARY),
    ):
        for layout in tables.layouts:
            files = tables.files(layout).filter(f"accepted AND {month.on_path(layout)}")
            results.append(
                _benchmark_query(name, layout.name, build_query(tables, layout), files)
            )
    results.append(
        _benchmark_query(
            "market_averages",
            "view",
            mart.live_averages(),
            tables.files(COARSE).filter(mart.market.period),
        )
    )
    results.append(
        _benchmark_query("market_averages", "stored", mart.stored_averages())
    )
    return tables.house.spark.createDataFrame(pa.Table.from_pylist(results))


def _benchmark_query(
    name: str, source: str, query: DataFrame, file_parts: DataFrame | None = None
) -> dict[str, object]:
    metrics = asdict(measure_warm_query(query))
    if file_parts is not None:
        metrics["n_files"] -= file_parts.selectExpr(
            "count(*) - count(DISTINCT file_path)"
        ).first()[0]
    return {"query_name": name, "source": source, **metrics}
