"""KPIs and reports over conformed events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.columns import total_amount
from tarnhouse.operators.sketches import frequent_items, rolling_distinct_counts
from tarnhouse.operators.timeline import as_of_join
from tarnhouse.plans.feed.conforming import RECORD_ORDER, accepted
from tarnhouse.plans.feed.details import explode_legs
from tarnhouse.plans.feed.travellers import UNKNOWN_SEGMENT, get_profile_states
from tarnhouse.plans.flights.marts import compute_route_performance
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.scratch import WorkingFolder, materialize

EVENT_KPIS = "modeled.event_kpis"
SEGMENT_KPIS = "modeled.segment_kpis"
EVENT_FACTS = "modeled.event_facts"

# Pre-aggregate to one row per traveller, day and type so that high-volume accounts don't skew the join or cube.
_TRAVELLER_DAYS_SQL = """
    SELECT date(ts) AS event_date, event_type, traveller_no, count(*) AS n_events, sum(value) AS value
    FROM {events}
    GROUP BY event_date, event_type, traveller_no"""


def publish_event_kpis(lakehouse: Lakehouse, events_table: str) -> DataFrame:
    """Create the view of event count, traveller count and total value by day and type, with all subtotals."""
    lakehouse.create_view(
        EVENT_KPIS,
        f"""
        SELECT array('day_type', 'day', 'type', 'total')[grouping_id()] AS kpi_level, event_date, event_type,
               sum(n_events) AS n_events,
               count(DISTINCT traveller_no) AS n_travellers,
               CAST(sum(value) AS DECIMAL(18, 2)) AS total_value
        FROM ({_TRAVELLER_DAYS_SQL.format(events=lakehouse.sql_name(events_table))})
        GROUP BY CUBE (event_date, event_type)
        """,
    )
    return lakehouse.table(EVENT_KPIS)


def publish_segment_kpis(
    lakehouse: Lakehouse, events_table: str, travellers_table: str
) -> DataFrame:
    """Create the view of event count, traveller count and total value by day, type and current traveller segment."""
    lakehouse.create_view(
        SEGMENT_KPIS,
        f"""
        SELECT event_date, event_type, segment,
               sum(n_events) AS n_events,
               count(*) AS n_travellers,
               CAST(sum(value) AS DECIMAL(18, 2)) AS total_value
        FROM ({_TRAVELLER_DAYS_SQL.format(events=lakehouse.sql_name(events_table))})
        JOIN {lakehouse.sql_name(travellers_table)} USING (traveller_no)
        GROUP BY event_date, event_type, segment
        """,
    )
    return lakehouse.table(SEGMENT_KPIS)


def monthly_kpis_as_of(events: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute monthly event count and total value by type and by the traveller's segment as of the event time."""
    segments = get_profile_states(revisions).drop("home_airport")
    with WorkingFolder(events.sparkSession, "facts") as folder:
        facts = materialize(
            events.select("traveller_no", "ts", "event_type", "value"), folder.uri
        )
        return materialize(
            as_of_join(facts, segments, ["traveller_no"], "ts", "updated_at")
            .fillna({"segment": UNKNOWN_SEGMENT})
            .groupBy(_event_month().alias("month_start"), "segment", "event_type")
            .agg(
                F.count("*").alias("n_events"),
                total_amount("value").alias("total_value"),
            )
        )


def build_event_facts(
    lakehouse: Lakehouse, events: DataFrame, history: DataFrame
) -> DataFrame:
    """Write the star schema's fact table, partitioned by month, from stored events and the traveller history.

    ``traveller_no`` and ``profile_from`` reference the history row valid at the event time, so point-in-time reports
    can use an equi-join instead of repeating the as-of join. ``profile_from`` is null before the first validity period.
    """
    periods = history.select(
        "traveller_no", "valid_from", F.col("valid_from").alias("profile_from")
    )
    measures = events.select("event_id", "ts", "traveller_no", "event_type", "value")
    facts = as_of_join(
        measures, periods, ["traveller_no"], "ts", "valid_from"
    ).withColumn("month_start", _event_month())
    return lakehouse.save(
        EVENT_FACTS,
        facts.hint("rebalance", "month_start"),
        partition_by=["month_start"],
    )


def arrival_lag(records: DataFrame) -> DataFrame:
    """Count events by type and by the lag in days between the event and the arrival of its final values.

    The arrival day is the last day on which validated records left the event with different values than the day before.
    Duplicates, no-op revisions and late-arriving stale versions don't affect it. ``settled_share`` is the cumulative
    share, which shows how many days it takes for a day's KPIs to become reliable. Records are pre-aggregated to one
    row per event and day before windowing.
    """
    values = F.struct("ts", "traveller_no", "event_type", "value").alias("values")
    event_window = Window.partitionBy("event_id").orderBy("day")
    type_window = Window.partitionBy("event_type")
    last_change = F.max(F.when(F.col("changed"), F.struct("day", "held")))
    cumulative_share = F.sum("n_events").over(type_window.orderBy("lag_days")) / F.sum(
        "n_events"
    ).over(type_window)
    return (
        accepted(records)
        .groupBy("event_id", F.to_date("modified_at").alias("day"))
        .agg(
            F.max(F.struct(*RECORD_ORDER, values)).alias("newest"),
            F.count("*").alias("n_records"),
        )
        .withColumn("held", F.max("newest").over(event_window)["values"])
        .withColumn(
            "changed", ~F.col("held").eqNullSafe(F.lag("held").over(event_window))
        )
        .groupBy("event_id")
        .agg(last_change.alias("last"), F.sum("n_records").alias("n_records"))
        .groupBy(
            "last.held.event_type",
            F.date_diff("last.day", "last.held.ts").cast("bigint").alias("lag_days"),
        )
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("n_records") > 1).alias("n_sent_again"),
        )
        .withColumn("settled_share", cumulative_share)
    )


def booked_routes(events_with_props: DataFrame, flights: DataFrame) -> DataFrame:
    """Count the legs and bookings on each booked route, and join the route's flight performance."""
    route_keys = ["origin", "dest"]
    bookings = events_with_props.filter("event_type = 'booking'").select(
        "event_id", "props"
    )
    return (
        explode_legs(bookings)
        .dropna(subset=route_keys)
        .groupBy(*route_keys)
        .agg(
            F.count("*").alias("n_legs"),
            F.count_distinct("event_id").alias("n_bookings"),
        )
        .join(compute_route_performance(flights), route_keys, "left")
        .fillna(0, ["n_flights", "n_cancelled"])
    )


def active_travellers(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return each day's event count and approximate distinct travellers over trailing windows ending on that day."""
    activity = events.select(F.to_date("ts").alias("event_date"), "traveller_no")
    counts = rolling_distinct_counts(
        activity, "event_date", "traveller_no", window_days
    )
    return counts.toDF(
        "event_date", "n_events", *(f"active_{days}d" for days in window_days)
    )


def find_skewed_accounts(
    records: DataFrame, min_share: float = 0.004, max_error: float = 0.0005
) -> DataFrame:
    """Find travellers whose share of the typed records is large enough to skew a join on ``traveller_no``."""
    return frequent_items(records, "traveller_no", min_share, max_error)


def _event_month() -> Column:
    return F.trunc(F.to_date("ts"), "month")
