"""Union and join helpers for comparing results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column that identifies each row's source."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def null_safe_outer_join(
    keys: Sequence[str], left: DataFrame, right: DataFrame
) -> DataFrame:
    """Full outer join with null-safe key matching. The inputs must have one row per key and share no other columns."""
    union_df = left.unionByName(right, allowMissingColumns=True)
    return union_df.groupBy(*keys).agg(
        *(
            F.max(column).alias(column)
            for column in union_df.columns
            if column not in keys
        )
    )
