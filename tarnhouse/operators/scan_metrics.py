"""Measurement of the data a query actually reads, using Spark's scan metrics."""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import median

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ScanMetrics:
    """A query's output row count, the partitions, files and bytes it scanned, and its elapsed time."""

    n_rows: int
    n_partitions: int
    n_files: int
    bytes_read: int
    seconds: float


def measure_query(query: DataFrame) -> ScanMetrics:
    """Execute a query from scratch, evaluating every column without collecting its rows, and return its scan metrics.

    ``DataFrame.inputFiles`` can't be used here because it ignores partition filters.
    """
    checksum_df = query.selectExpr(
        "count(*) AS n_rows", "bit_xor(xxhash64(*)) AS checksum"
    )
    start_time = time.perf_counter()
    (result,) = checksum_df.collect()
    seconds = time.perf_counter() - start_time
    scan_metrics = [
        scan.metrics()
        for scan in _iter_file_scans(checksum_df._jdf.queryExecution().executedPlan())
    ]

    def sum_metric(name: str) -> int:
        return sum(
            metrics.apply(name).value()
            for metrics in scan_metrics
            if metrics.contains(name)
        )

    return ScanMetrics(
        result.n_rows,
        sum_metric("numPartitions"),
        sum_metric("numFiles"),
        sum_metric("filesSize"),
        seconds,
    )


def measure_warm_query(query: DataFrame, n_runs: int = 3) -> ScanMetrics:
    """Like :func:`measure_query`, but with the median time of ``n_runs`` runs after a warm-up compiles the query."""
    return replace(
        measure_query(query),
        seconds=median(measure_query(query).seconds for _ in range(n_runs)),
    )


def _iter_file_scans(plan) -> Iterator:
    leaves = plan.collectLeaves()
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        node_type = leaf.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            yield leaf
        elif node_type == "AdaptiveSparkPlanExec":
            yield from _iter_file_scans(leaf.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from _iter_file_scans(leaf.plan())
