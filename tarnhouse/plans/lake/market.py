"""Market mart: live and materialized arrival delays from a hub to its main destinations."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.sql_text import format_identifiers, literal, format_literals
from tarnhouse.operators.compare import null_safe_outer_join
from tarnhouse.plans.lake.layouts import COARSE
from tarnhouse.sources.external import ExternalTables

MARKET_COLUMNS = ("year", "quarter", "op_carrier", "dest", "origin", "arr_delay")
MARKET_KEYS = ("dest", "op_carrier")
PERIOD_KEYS = ("origin", "year", "quarter", *MARKET_KEYS)


@dataclass(frozen=True)
class Market:
    """A filter on origin, destinations, years and quarter for non-cancelled flights with a non-null arrival delay.

    Airport codes must match exactly.
    """

    origin: str
    destinations: tuple[str, ...]
    years: tuple[int, ...]
    quarter: str

    @property
    def name(self) -> str:
        """The mart name for this hub and period, such as ``market_sea_2019_2020_q2``."""
        parts = ("market", self.origin, *map(str, sorted(self.years)), self.quarter)
        return re.sub(r"\W", "_", "_".join(parts).lower())

    @property
    def period(self) -> str:
        """The partition filter, which the coarse layout evaluates from file paths."""
        return f"year IN ({format_literals(self.years)}) AND quarter = {literal(self.quarter)}"

    @property
    def condition(self) -> str:
        """The SQL predicate that selects this market from the coarse layout."""
        return (
            f"{self.period} AND origin = {literal(self.origin)} AND dest IN ({format_literals(self.destinations)}) "
            "AND cancelled = 0 AND arr_delay IS NOT NULL"
        )


# Default market: the hub, its ten main destinations, and the quarter covered by the mart.
HUB_MARKET = Market(
    "SEA",
    ("SFO", "LAX", "ORD", "JFK", "SLC", "HNL", "DEN", "BOS", "IAH", "ATL"),
    (2019,),
    "Q1",
)


def get_mart_object_names(mart_name: str) -> tuple[str, str, str]:
    """Return the names of a mart's view, snapshot table and averages table."""
    return (
        f"modeled.{mart_name}",
        f"modeled.{mart_name}_snapshot",
        f"modeled.{mart_name}_averages",
    )


def sort_for_report(df: DataFrame) -> DataFrame:
    """Sort by destination and carrier, nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, MARKET_KEYS))


class MarketMart:
    """A view and two tables built on the coarse external table, pruned to one quarter's partitions.

    * ``modeled.market`` is a live view over the lake.
    * ``modeled.market_snapshot`` is a point-in-time copy of the view.
    * ``modeled.market_averages`` stores the snapshot's average delay by destination and carrier.

    To let several marts coexist, give each a ``name`` to replace ``market``. Use ``keys`` to group by more columns.
    """

    VIEW, SNAPSHOT, AVERAGES = get_mart_object_names("market")

    def __init__(
        self,
        tables: ExternalTables,
        market: Market = HUB_MARKET,
        name: str = "market",
        keys: Sequence[str] = MARKET_KEYS,
    ):
        self.VIEW, self.SNAPSHOT, self.AVERAGES = get_mart_object_names(name)
        self.keys = list(keys)
        self.house = tables.house
        self.market = market
        self._source = tables.table_name(COARSE)

    def build(self) -> MarketMart:
        """Create or replace all three objects."""
        self.define_view()
        self.take_snapshot()
        self.store_averages()
        return self

    def define_view(self) -> None:
        """Create or replace the view without materializing any rows."""
        select_sql = f"SELECT {format_identifiers(MARKET_COLUMNS)} FROM {self.house.sql_name(self._source)}"
        self.house.create_view(
            self.VIEW, f"{select_sql} WHERE {self.market.condition}", MARKET_COLUMNS
        )

    def take_snapshot(self) -> None:
        """Overwrite the snapshot with the view's current contents."""
        # The filter leaves few rows per task, so rebalance to avoid writing many small files.
        self.house.save(self.SNAPSHOT, self.house.table(self.VIEW).hint("rebalance"))

    def store_averages(self) -> None:
        """Recompute the averages from the snapshot and overwrite the averages table."""
        self.house.save(self.AVERAGES, self._averages(self.house.table(self.SNAPSHOT)))

    def live_averages(self) -> DataFrame:
        """Compute ``n_flights`` and ``avg_arr_delay`` by destination and carrier directly from the lake."""
        return self._averages(self.house.table(self.VIEW))

    def stored_averages(self) -> DataFrame:
        """Return the averages as of the last build, without scanning the lake."""
        return self.house.table(self.AVERAGES)

    def report(self) -> DataFrame:
        """Return the stored averages in report order, with a ``sort_position`` column.

        The position is the row number within a destination, offset by the total row count of preceding destinations.
        """
        stored = self.stored_averages()
        dest_counts = stored.groupBy("dest").count()
        offsets = dest_counts.select(
            "dest",
            (F.sum("count").over(Window.orderBy("dest")) - F.col("count")).alias(
                "shift"
            ),
        )
        dest_window = Window.partitionBy("dest").orderBy(
            F.asc_nulls_last("op_carrier"), *self.keys
        )
        position = (F.col("shift") + F.row_number().over(dest_window)).alias(
            "sort_position"
        )
        numbered = stored.join(offsets, "dest").select(
            *self.keys, "avg_arr_delay", position
        )
        return sort_for_report(numbered)

    def compare(self, tolerance: float = 1e-9) -> DataFrame:
        """Compare live and stored averages. A group is stale if either is null or they differ beyond ``tolerance``."""
        live = self.live_averages().withColumnRenamed("avg_arr_delay", "live_avg_delay")
        stored = self.stored_averages().select(
            *self.keys, F.col("avg_arr_delay").alias("stored_avg_delay")
        )
        is_close = (
            F.abs(F.col("live_avg_delay") - F.col("stored_avg_delay")) <= tolerance
        )
        return null_safe_outer_join(self.keys, live, stored).withColumn(
            "agrees", F.coalesce(is_close, F.lit(False))
        )

    def _averages(self, market_df: DataFrame) -> DataFrame:
        return market_df.groupBy(*self.keys).agg(
            F.count("*").alias("n_flights"), F.avg("arr_delay").alias("avg_arr_delay")
        )
