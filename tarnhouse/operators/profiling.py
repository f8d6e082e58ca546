"""Exact profiling of columns, candidate partition keys, referential integrity and row-level rules."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.operators.compare import union_with_label


def _with_placeholders(counts: DataFrame, index_col: str, n_indices: int) -> DataFrame:
    """Add a row of nulls for each index, so that every index is reported even if the table is empty."""
    placeholders = counts.sparkSession.range(n_indices, numPartitions=1).toDF(index_col)
    return counts.unionByName(placeholders, allowMissingColumns=True)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count, distinct count, min and max in its native type's order, and mode.

    Values are returned as strings. Ties for the mode resolve to the smallest value. Columns of the same type are
    aggregated together, so each is read once and keeps its type until the final cast.
    """
    columns_by_type = defaultdict(list)
    for column in columns:
        columns_by_type[df.schema[column].dataType].append(column)
    return reduce(
        DataFrame.union,
        (_profile_same_type_columns(df, group) for group in columns_by_type.values()),
    )


def _profile_same_type_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    counts = (
        df.select(F.posexplode(F.array(*columns)).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    mode_sort_key = F.when(F.isnotnull("value"), F.struct(F.negative("count"), "value"))
    return (
        _with_placeholders(counts, "place", len(columns))
        .groupBy(F.get(F.lit(columns), F.col("place").cast("int")).alias("column_name"))
        .agg(
            F.zeroifnull(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
                "n_nulls"
            ),
            F.count("value").alias("n_distinct"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
            F.min(mode_sort_key)["value"].cast("string").alias("top_value"),
            F.zeroifnull(F.max(F.when(F.isnotnull("value"), F.col("count")))).alias(
                "top_count"
            ),
        )
    )


def compare_partition_keys(
    df: DataFrame, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """Report the partition count and row-count skew for each candidate list of partition columns.

    Rows are counted once, grouped by all of the columns, and the counts are rolled up per candidate. The median (the
    lower of two middle values) is exact. It is computed from a histogram of partition sizes, which stays small because
    N rows produce at most about sqrt(2N) distinct sizes.
    """
    columns = list(
        dict.fromkeys(column for candidate in candidates for column in candidate)
    )
    masked_cols = (
        F.when(
            F.col("place").isin(
                [i for i, keys in enumerate(candidates) if column in keys]
            ),
            F.col(column),
        )
        for column in columns
    )
    histogram = (
        df.groupBy(*columns)
        .count()
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(len(candidates) - 1)))
        )
        .groupBy("place", *masked_cols)
        .agg(F.sum("count").alias("n_rows"))
        .groupBy("place", "n_rows")
        .agg(F.count("*").alias("n_alike"))
    )
    window = Window.partitionBy("place")
    reaches_median = 2 * F.sum("n_alike").over(window.orderBy("n_rows")) >= F.sum(
        "n_alike"
    ).over(window)
    candidate_names = F.lit([",".join(keys) for keys in candidates])
    return (
        _with_placeholders(histogram, "place", len(candidates))
        .withColumn("past_middle", reaches_median)
        .groupBy("place")
        .agg(
            F.get(candidate_names, F.col("place").cast("int")).alias("partition_keys"),
            F.zeroifnull(F.sum("n_alike")).alias("n_partitions"),
            F.min("n_rows").alias("min_rows"),
            F.min(F.when(F.col("past_middle"), F.col("n_rows"))).alias("median_rows"),
            F.max("n_rows").alias("max_rows"),
            (F.max("n_rows") / F.sum(F.col("n_rows") * F.col("n_alike"))).alias(
                "largest_share"
            ),
        )
        .drop("place")
    )


@dataclass(frozen=True)
class ForeignKeyCheck:
    """A column whose values should all occur in a column of another table."""

    name: str
    source: DataFrame
    column: str
    target: DataFrame
    target_column: str


def find_orphan_keys(checks: Sequence[ForeignKeyCheck]) -> DataFrame:
    """Return each key missing from its target, its row count, and whether trimming and upper-casing repairs it.

    Both sides are deduplicated before joining, so frequent values don't skew the joins.
    """
    join_keys = ["source_column", "key_value"]
    source_keys = union_with_label(
        "source_column",
        {
            check.name: check.source.select(check.column).toDF("key_value")
            for check in checks
        },
    )
    target_keys = union_with_label(
        "source_column",
        {
            check.name: check.target.select(check.target_column).toDF("key_value")
            for check in checks
        },
    ).distinct()
    repair_lookup = target_keys.withColumnRenamed("key_value", "repaired").withColumn(
        "found", F.lit(True)
    )
    return (
        source_keys.filter("key_value IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_rows"))
        .join(target_keys, join_keys, "left_anti")
        .withColumn("repaired", F.upper(F.trim("key_value")))
        .join(repair_lookup, ["source_column", "repaired"], "left")
        .select(*join_keys, "n_rows", F.isnotnull("found").alias("repairable"))
    )


def count_rule_violations(
    df: DataFrame, rules: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Count the checked and violating rows for each group and named SQL condition.

    As with a ``CHECK`` constraint, rows where the condition is null are skipped. All rules are evaluated in one scan.
    """
    rule_counts = (
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count(F.expr(condition)).alias("n_checked"),
            F.count_if(~F.expr(condition)).alias("n_violations"),
        )
        for name, condition in rules.items()
    )
    return (
        df.groupBy(*by)
        .agg(F.array(*rule_counts).alias("tallies"))
        .select(*by, F.inline("tallies"))
    )
