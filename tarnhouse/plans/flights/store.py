"""Flight tables that are updated incrementally as late and corrected reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.merge import (
    merge_aggregates,
    is_next_delivery,
    upsert_latest,
    with_last_outcome,
)
from tarnhouse.plans.flights.reports import (
    HAS_ARRIVED,
    FLIGHT_KEY_COLUMNS,
    HAS_FLIGHT_KEY,
    REPORT_ORDER_COLUMNS,
    get_latest_reports,
)
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.tables import AppendTable, KeyedTable, VersionedTable


class FlightStatusTable:
    """Maintains ``conformed.flight_status``, which holds the latest report for each flight.

    Reports with an incomplete key go to ``conformed.flight_status_quarantine``, tagged with their delivery number.
    """

    def __init__(self, lakehouse: Lakehouse):
        self.table = KeyedTable(
            lakehouse, "conformed.flight_status", FLIGHT_KEY_COLUMNS
        )
        self.quarantine = AppendTable(lakehouse, "conformed.flight_status_quarantine")

    def merge(self, reports: DataFrame, delivery_no: int) -> None:
        """Upsert a delivery, which may include late reports. Deliveries are numbered from 1; replays are no-ops."""
        if is_next_delivery(delivery_no, self.table.last_batch):
            self.quarantine.append(
                delivery_no,
                reports.filter(f"{HAS_FLIGHT_KEY} IS NOT TRUE").hint("rebalance"),
            )
            upsert_latest(
                self.table,
                delivery_no,
                get_latest_reports(reports),
                REPORT_ORDER_COLUMNS,
            )

    def read(self) -> DataFrame:
        """Return the flights, with each row's outcome in the last merge."""
        return with_last_outcome(self.table)


class RouteAveragesTable:
    """Incrementally maintains ``modeled.route_averages``, the mean arrival delay by route and carrier.

    It stores sums and counts because means are not additive. The table version is the last delivery number, so the
    checkpoint is committed in the same write as the aggregates.
    """

    _KEYS = ("origin", "dest", "op_carrier")

    def __init__(self, lakehouse: Lakehouse):
        self.table = VersionedTable(lakehouse, "modeled.route_averages")

    def refresh(self, flights: DataFrame, delivery_no: int) -> None:
        """Add a delivery, which may include late reports. Deliveries are numbered from 1; replays are no-ops."""
        if not is_next_delivery(delivery_no, self.table.version):
            return
        arrivals = flights.filter(HAS_ARRIVED)
        version = F.lit(delivery_no)
        increments = arrivals.withColumns(
            {
                "n_flights": F.lit(1),
                "delay_sum": F.col("arr_delay"),
                "first_version": version,
                "last_version": version,
            }
        )
        totals = merge_aggregates(
            self.table,
            increments,
            self._KEYS,
            n_flights=F.sum,
            delay_sum=F.sum,
            first_version=F.min,
            last_version=F.max,
        )
        self.table.replace(
            totals.withColumn("avg_arr_delay", F.col("delay_sum") / F.col("n_flights"))
        )

    def read(self) -> DataFrame:
        """Return the stored averages, with each row's outcome in the last refresh."""
        outcome = (
            F.when(F.col("first_version") == self.table.version, "inserted")
            .when(F.col("last_version") == self.table.version, "updated")
            .otherwise("kept")
        )
        return self.table.read().select(
            *self._KEYS, "n_flights", "avg_arr_delay", outcome.alias("outcome")
        )
