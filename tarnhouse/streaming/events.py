"""Streaming event ingestion. Events can be arbitrarily late, so they are merged into tables, not kept in state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import total_amount
from tarnhouse.operators.merge import merge_aggregates
from tarnhouse.plans.feed.conforming import EventStore
from tarnhouse.sources.line_numbers import numbered_lines
from tarnhouse.sources.stage import Stage
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.tables import VersionedTable
from tarnhouse.streaming.runner import catch_up

# Emit two delta rows per changed event: one adds its current values, the other retracts its previous values.
_KPI_DELTAS_SQL = """
    stack(2, date(ts), event_type, 1, value,
             date(previous.ts), previous.event_type, -1, -previous.value)
    AS (event_date, event_type, n_events, total_value)"""


class DailyKpis:
    """Event count and total value by date and event type, updated incrementally from each batch's changed events."""

    TABLE = "modeled.daily_kpis"

    def __init__(self, lakehouse: Lakehouse):
        self.table = VersionedTable(lakehouse, self.TABLE)

    def adjust(self, changed_events: DataFrame, batch_no: int) -> None:
        """Apply a batch's KPI deltas idempotently, dropping groups that have no events left."""
        if batch_no <= self.table.version:
            return
        deltas = changed_events.selectExpr(_KPI_DELTAS_SQL).filter(
            "event_date IS NOT NULL"
        )
        group_keys = ["event_date", "event_type"]
        totals = merge_aggregates(
            self.table, deltas, group_keys, n_events=F.sum, total_value=total_amount
        )
        self.table.replace(totals.filter("n_events > 0"), batch_no)


class EventStream:
    """Merges incoming feed lines into an :class:`EventStore` and optionally propagates the changes to daily KPIs."""

    def __init__(self, lakehouse: Lakehouse, kpis: DailyKpis | None = None):
        self.store = EventStore(lakehouse)
        self.kpis = kpis
        self._checkpoint = lakehouse.checkpoint("events")

    def catch_up(self, lines: DataFrame) -> None:
        """Merge the feed lines received since the last checkpoint."""
        catch_up(lines, self._checkpoint, self._handle)

    def catch_up_with_files(self, feed: Stage) -> None:
        """Merge new feed files without rereading processed ones. A lakehouse supports only one event source."""

        def process_file_batch(batch_df: DataFrame, batch_no: int) -> None:
            with numbered_lines(feed, batch_df) as lines:
                self._handle(lines, batch_no)

        catch_up(feed.watch_text(), self._checkpoint, process_file_batch)

    def _handle(self, lines: DataFrame, batch_no: int) -> None:
        self.store.merge(lines, batch_no)
        if self.kpis:
            # Usually only this batch is pending, but batches can be replayed and a new KPI table needs a backfill.
            for pending_batch_no in range(
                self.kpis.table.version + 1, self.store.events.last_batch + 1
            ):
                self.kpis.adjust(
                    self.store.events.changes(pending_batch_no), pending_batch_no
                )
