"""Incremental merges of a delivery into a stored table, without reprocessing the table's source rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.storage.scratch import WorkingFolder, broadcast_if_small, materialize
from tarnhouse.storage.tables import KeyedTable, VersionedTable

Combiner = Callable[[Column, Column], Column]

_MAX_LISTED_KEYS = 200


def is_next_delivery(delivery_no: int, last_delivery_no: int) -> bool:
    """Return False if already merged. Raise on a gap, since a skipped delivery would later be mistaken for a replay."""
    if not 1 <= delivery_no <= last_delivery_no + 1:
        raise ValueError(f"delivery {last_delivery_no + 1} is due, not {delivery_no}")
    return delivery_no > last_delivery_no


def upsert_latest(
    table: KeyedTable,
    batch_no: int,
    source_df: DataFrame,
    order_cols: Sequence[str],
    combine: Mapping[str, Combiner] | None = None,
) -> None:
    """Upsert a delivery with one row per key. A source row replaces the target row if its ``order_cols`` are greater.

    ``combine`` names the columns that are instead computed from the source and target values, such as a running
    count. Each written row gets an ``outcome`` (``inserted``, ``updated``, or ``stale`` if the target row was retained)
    and a ``previous`` struct with its pre-merge values.
    """
    keys = table.keys
    value_cols = [column for column in source_df.columns if column not in keys]
    if not table.exists:
        null_struct = F.lit(None).cast(
            source_df.select(*value_cols).schema.toNullable()
        )
        initial_df = source_df.select(
            *keys,
            *value_cols,
            null_struct.alias("previous"),
            F.lit("inserted").alias("outcome"),
        )
        table.apply(batch_no, initial_df.sortWithinPartitions(*keys))
        return

    with WorkingFolder(source_df.sparkSession, "merge") as folder:
        source_df = materialize(source_df, folder / "delivery")
        source_keys = broadcast_if_small(source_df.select(*keys), folder / "keys")
        target_df = table.rows_for(source_keys, _build_key_filter(source_df, keys[0]))
        joined_df = source_df.select(
            *keys, F.struct(*value_cols).alias("delivered")
        ).join(
            target_df.select(*keys, F.struct(*value_cols).alias("previous")),
            keys,
            "left",
        )
        merged_df = _resolve_merge(joined_df, order_cols, combine or {}).select(
            *keys, *value_cols, "previous", "outcome"
        )
        table.apply(batch_no, merged_df.sortWithinPartitions(*keys))


def _build_key_filter(source_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate matching all source values of a key, so Parquet can skip pages of the sorted target.

    Low-cardinality keys, such as dates, use an IN list so that one late-arriving row doesn't force a wide range scan.
    """
    key_type = source_df.schema[key].dataType
    values = (
        source_df.select(F.col(key).cast("string"))
        .distinct()
        .take(_MAX_LISTED_KEYS + 1)
    )
    if len(values) <= _MAX_LISTED_KEYS:
        return F.col(key).isin([F.lit(value).cast(key_type) for (value,) in values])
    bounds = source_df.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    return F.col(key).between(*(F.lit(bound).cast(key_type) for bound in bounds))


def _resolve_merge(
    joined_df: DataFrame, order_cols: Sequence[str], combine: Mapping[str, Combiner]
) -> DataFrame:
    """Add the merged values and the ``outcome`` to rows with the structs ``delivered`` and ``previous``."""

    def sort_key(side: str) -> Column:
        return F.struct(*(f"{side}.{column}" for column in order_cols))

    def combine_column(column: str) -> Column:
        source_value = F.col(f"delivered.{column}")
        target_value = F.col(f"previous.{column}")
        return F.when(F.isnull("previous"), source_value).otherwise(
            combine[column](source_value, target_value)
        )

    outcome = F.when(F.isnull("previous"), "inserted").when(
        sort_key("delivered") > sort_key("previous"), "updated"
    )
    return (
        joined_df.withColumn("outcome", outcome.otherwise("stale"))
        .withColumn("winner", F.expr("if(outcome = 'stale', previous, delivered)"))
        .select("*", "winner.*")
        .withColumns({column: combine_column(column) for column in combine})
    )


def with_last_outcome(table: KeyedTable) -> DataFrame:
    """Read a table with each row's outcome from the latest merge, or ``kept`` if its key wasn't in that batch."""
    outcome = F.when(
        F.col("changed_in") == table.last_batch, F.col("outcome")
    ).otherwise("kept")
    return table.read().withColumn("outcome", outcome).drop("previous", "changed_in")


def merge_aggregates(
    table: VersionedTable,
    increments: DataFrame,
    keys: Sequence[str],
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Return the stored aggregates combined with new increments.

    ``increments`` has the keys and one column per aggregate. ``agg_funcs`` maps each of these columns to the function
    that combines it, such as ``F.sum`` or ``F.max``. A negative increment retracts an earlier contribution.
    """
    df = increments.select(*keys, *agg_funcs)
    if table.exists:
        df = df.unionByName(table.read().select(*keys, *agg_funcs))
    return df.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
