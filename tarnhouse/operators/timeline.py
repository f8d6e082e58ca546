"""Skew-resistant as-of joins and validity periods.

A window partitioned by key and ordered by time sends all rows of a key to one task. To avoid this, each key's rows are
split into hourly buckets. A seed row per key and bucket carries in the value from the preceding buckets, so each bucket
can be processed independently. Timestamps must be non-null ``timestamp_ntz`` values.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.columns import timestamp_ntz_literal
from tarnhouse.storage.scratch import WorkingFolder, materialize

# Row roles within a bucket (seed row, source row, lookup row), in tie-break order for equal timestamps.
_OPENING, _GIVER, _READER = range(3)


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    later: bool = False,
    readers: DataFrame | None = None,
) -> DataFrame:
    """Add ``neighbour``: the ``value`` of the key's previous row by time (lag), or its next row (lead) if ``later``.

    ``df`` must have at most one row per key and timestamp, and ``value`` must not be null. If ``readers`` is given, the
    value is looked up for its rows and those are returned instead. It must have the same key and time columns, and an
    exact timestamp match counts as adjacent.
    """
    sort_order = F.desc_nulls_first if later else F.asc_nulls_first
    hour_bucket = F.timestamp_diff(
        "HOUR", timestamp_ntz_literal(datetime.min), time_col
    )

    def get_previous_value(
        partition_cols: Sequence[str], *order_by: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last("passed_on", ignorenulls=True).over(window)

    bucketed = df.withColumns(
        {"hour_no": hour_bucket, "passed_on": value, "role": F.lit(_GIVER)}
    )
    if readers is not None:
        lookup_rows = readers.withColumns(
            {"hour_no": hour_bucket, "role": F.lit(_READER)}
        )
        bucketed = bucketed.unionByName(lookup_rows, allowMissingColumns=True)
    boundary_value = (F.min_by if later else F.max_by)(
        "passed_on", F.when(F.col("role") == _GIVER, F.col(time_col))
    )
    seed_rows = (
        bucketed.groupBy(*keys, "hour_no")
        .agg(boundary_value.alias("passed_on"))
        .withColumns(
            {
                "passed_on": get_previous_value(keys, sort_order("hour_no")),
                "role": F.lit(_OPENING),
            }
        )
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            "neighbour",
            get_previous_value([*keys, "hour_no"], sort_order(time_col), "role"),
        )
        .filter(F.col("role") == (_GIVER if readers is None else _READER))
        .select(*(df if readers is None else readers).columns, "neighbour")
    )


def as_of_join(
    facts: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    state_time: str,
) -> DataFrame:
    """Left-join each fact to the latest state for its key at or before the fact's timestamp.

    ``states`` must have at most one row per key and timestamp. The join never fans out. ``facts`` is scanned twice, so
    materialize it first if it is expensive to compute.
    """
    attributes = [
        column for column in states.columns if column not in (*keys, state_time)
    ]
    timeline = states.select(
        *keys, F.col(state_time).alias(fact_time), F.struct(*attributes).alias("state")
    )
    matched = with_adjacent_value(
        timeline, keys, fact_time, F.col("state"), readers=facts
    )
    return matched.select(*facts.columns, "neighbour.*")


def build_validity_periods(
    states: DataFrame, keys: Sequence[str], time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse consecutive states with identical attributes into SCD Type 2 validity periods.

    ``states`` must have at most one row per key and timestamp. Each period has ``valid_from``, ``valid_to`` (null for
    the current period) and ``is_current``.
    """
    state = F.struct(*attributes)
    timeline = states.select(*keys, F.col(time_col).alias("valid_from"), *attributes)
    changes = with_adjacent_value(timeline, keys, "valid_from", state).filter(
        ~state.eqNullSafe(F.col("neighbour"))
    )
    with WorkingFolder(states.sparkSession, "starts") as scratch_dir:
        period_starts = materialize(changes.drop("neighbour"), scratch_dir.uri)
        periods = with_adjacent_value(
            period_starts, keys, "valid_from", F.col("valid_from"), later=True
        )
        valid_to = F.col("neighbour").alias("valid_to")
        is_current = F.isnull("neighbour").alias("is_current")
        return materialize(
            periods.select(*keys, "valid_from", valid_to, *attributes, is_current)
        )
