"""Ranks and running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.llm.workspace import Workspace


def with_exclusive_prefix_sums(
    workspace: Workspace,
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **value_cols: Column,
) -> DataFrame:
    """Add a column for each of ``value_cols`` with its sum over the preceding rows in the same group.

    Rows are range-partitioned evenly, so a large group spans many partitions. Running sums are computed within each
    partition and offset by the group's total from earlier partitions. Only a partition's first group can start in an
    earlier one, so the broadcast offsets have at most one row per partition. ``order`` should have no ties.
    """
    group_key = F.struct(F.lit(0).alias("all"), *group_cols)
    partitioned = workspace.store(
        rows.repartitionByRange(*group_cols, *order).withColumns(
            {"_range": F.spark_partition_id(), "_group": group_key}
        )
    )
    preceding_partitions = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*(F.sum(column).alias(name) for name, column in value_cols.items()))
        .select(
            "_group",
            "_range",
            F.struct(
                *(
                    F.sum(name).over(preceding_partitions).alias(name)
                    for name in value_cols
                )
            ).alias("_carry"),
            F.count("_range").over(preceding_partitions).alias("_n_earlier"),
        )
        .filter("_n_earlier > 0")
    )
    preceding_rows = (
        Window.partitionBy("_range", "_group")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = [
        (
            F.zeroifnull(F.sum(column).over(preceding_rows))
            + F.zeroifnull(f"_carry.{name}")
        ).alias(name)
        for name, column in value_cols.items()
    ]
    return partitioned.join(F.broadcast(offsets), ["_group", "_range"], "left").select(
        *rows.columns, *prefix_sums
    )


def with_row_index(
    workspace: Workspace,
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    index_col: str,
) -> DataFrame:
    """Add a consecutive, 0-based row index within each group."""
    return with_exclusive_prefix_sums(
        workspace, rows, group_cols, order, **{index_col: F.lit(1)}
    )
