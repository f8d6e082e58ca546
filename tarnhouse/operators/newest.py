"""Deduplication to one row per key.

These operators use aggregations instead of windows, so each task reduces a hot key to one row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key. Nulls sort lowest; the other columns break ties.

    ``aggregates`` adds columns computed over all of the key's rows.
    """
    return _deduplicate_by_key(F.max, df, keys, order_cols, aggregates)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`get_latest_per_key`, but return the row with the smallest ``order_cols``."""
    return _deduplicate_by_key(F.min, df, keys, order_cols, aggregates)


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_cols = [
        column
        for column in df.columns
        if column not in keys and column not in order_cols
    ]
    selected_row = agg_func(F.struct(*order_cols, *other_cols)).alias("picked")
    grouped_df = df.groupBy(*keys).agg(
        selected_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped_df.select(*keys, "picked.*", *aggregates).select(
        *df.columns, *aggregates
    )
