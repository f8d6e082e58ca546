"""Approximate aggregations that shuffle small mergeable sketches instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.sql_text import identifier

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_HLL_PRECISION = 15


def rolling_distinct_counts(
    df: DataFrame, date_col: str, item_col: str, window_sizes: Sequence[int]
) -> DataFrame:
    """Return ``n_rows`` and ``distinct_<n>d``, the approximate trailing n-day distinct count, for each day with data.

    Each day's sketch is computed once and reused for every later day whose window includes it.
    """

    def estimate_distinct(window_days: int) -> Column:
        sketches = F.when(F.col("age") < window_days, F.col("sketch"))
        return F.hll_sketch_estimate(F.hll_union_agg(sketches)).alias(
            f"distinct_{window_days}d"
        )

    return (
        df.groupBy(date_col)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(item_col, _HLL_PRECISION).alias("sketch"),
        )
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .groupBy(F.date_add(date_col, "age").alias(date_col))
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("n_rows"))).alias("n_rows"),
            *map(estimate_distinct, window_sizes),
        )
        .filter("n_rows IS NOT NULL")
    )


def frequent_items(
    df: DataFrame,
    item_col: str,
    min_share: float,
    max_error: float,
    n_groups: int = 256,
) -> DataFrame:
    """Return non-null items whose estimated count ``n_estimate`` is at least ``min_share`` of the exact ``n_total``.

    The estimation error is at most ``max_error`` times the total. Each task sketches its own rows, and the sketches
    are merged in groups first, so that the final merge doesn't grow with the number of tasks.
    """
    # A frequent-items sketch that tracks k items has an error below 3.5 / k of the total.
    max_items_tracked = int(4 / max_error)
    sketch = F.expr(
        f"approx_top_k_accumulate({identifier(item_col)}, {max_items_tracked})"
    )
    return (
        df.groupBy((F.spark_partition_id() % n_groups).alias("group_no"))
        .agg(sketch.alias("sketch"), F.count(item_col).alias("n_rows"))
        # Group by a constant so that empty input returns no rows; Spark's ungrouped merge would fail on it.
        .groupBy(F.col("n_rows") >= 0)
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("n_rows").alias("n_total"),
        )
        .select(
            F.inline(
                F.expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")
            ).alias(item_col, "n_estimate"),
            "n_total",
        )
        .filter(
            F.isnotnull(item_col)
            & (F.col("n_estimate") >= min_share * F.col("n_total"))
        )
    )
