"""Queries that ingest, conform and model the booking-site events in the ``feed_lines`` table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.casts import lenient_or_us_time
from tarnhouse.operators.merge import with_last_outcome
from tarnhouse.plans.feed import conforming, details, landing, marts, travellers
from tarnhouse.plans.feed.conforming import (
    EVENT_COLUMNS,
    EVENTS,
    QUARANTINE,
    SCREENED,
    EventStore,
    conformed_events,
)
from tarnhouse.plans.feed.job import run_feed_curation
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.dataset import load
from tarnhouse.sources.line_archive import restore_files, split_by_file_time
from tarnhouse.sources.stage import Stage
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.streaming.events import DailyKpis, EventStream
from tarnhouse.streaming.runner import replay

SECOND_BATCH_CUTOFF = date(2021, 2, 15)


def _load_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feed_lines")


def _load_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.raw_records(_load_feed_lines(spark, data_dir))


def feed_curation_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a folder of JSON and CSV files through all three layers and return the daily KPIs by segment."""
    feed_stage = restore_files(
        load(spark, data_dir, "feed_lines"), Stage.scratch(spark)
    )
    return run_feed_curation(
        Lakehouse.scratch(spark),
        feed_stage.folder.uri,
        load(spark, data_dir, "travellers"),
    )


def land_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON files and return each raw line with its source metadata and a malformed flag."""
    lakehouse = Lakehouse.scratch(spark)
    landing.land_feed(
        lakehouse, _load_feed_lines(spark, data_dir).filter(landing.IS_JSON)
    )
    return lakehouse.table(landing.RAW_JSON)


def land_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files and return their records as string columns with source metadata."""
    lakehouse = Lakehouse.scratch(spark)
    landing.land_feed(
        lakehouse, _load_feed_lines(spark, data_dir).filter(landing.IS_CSV)
    )
    return lakehouse.table(landing.RAW_CSV)


def land_new_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load history after three incremental runs: early files, all files, then all files again."""
    lines = _load_feed_lines(spark, data_dir)
    job = landing.IncrementalLanding(Lakehouse.scratch(spark))
    early_lines, _ = split_by_file_time(lines, SECOND_BATCH_CUTOFF)
    for batch in (early_lines, lines, lines):
        job.run(batch)
    return job.history()


def json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed values from the nested fields of each JSON record."""
    return details.event_properties(
        details.json_records(_load_feed_lines(spark, data_dir))
    )


def json_flatten_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each JSON record into one row per itinerary leg."""
    return details.itinerary_legs(
        details.json_records(_load_feed_lines(spark, data_dir))
    )


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every JSON path and value type with its first-seen and last-seen timestamps."""
    return details.schema_drift(details.json_records(_load_feed_lines(spark, data_dir)))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all JSON and CSV records to a common schema, setting unparseable values to null."""
    return conforming.cast_fields(_load_raw_records(spark, data_dir)).select(
        "file_path", "line_no", *EVENT_COLUMNS
    )


def conform_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records missing a required field and return them with the rejection reason and raw text."""
    lakehouse = Lakehouse.scratch(spark)
    records = lakehouse.save(
        SCREENED, conforming.validate_records(_load_raw_records(spark, data_dir))
    )
    return lakehouse.save(QUARANTINE, conforming.rejected(records))


def conform_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the latest valid record for each event, with defaults applied."""
    events = Lakehouse.scratch(spark).save(
        EVENTS, conformed_events(_load_feed_lines(spark, data_dir))
    )
    return events.select(*EVENT_COLUMNS, "file_path")


def conformed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an initial batch of events, upsert a second batch and return each event with its merge outcome."""
    lines = _load_feed_lines(spark, data_dir)
    store = EventStore(Lakehouse.scratch(spark))
    store.merge(lines.filter(F.col("modified_at") < SECOND_BATCH_CUTOFF), delivery_no=1)
    store.merge(
        lines.filter(F.col("modified_at") >= SECOND_BATCH_CUTOFF), delivery_no=2
    )
    return with_last_outcome(store.events).select(*EVENT_COLUMNS, "outcome")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the feed, replay only quarantined records with US timestamps allowed, and return their outcomes."""
    lakehouse = Lakehouse.scratch(spark)
    EventStore(lakehouse).merge(_load_feed_lines(spark, data_dir), delivery_no=1)
    lenient_store = EventStore(
        lakehouse, {**conforming.FIELD_CASTS, "ts": lenient_or_us_time}
    )
    lenient_store.replay_quarantine()
    return conforming.replay_outcomes(lenient_store, lenient_store.quarantine.batch(1))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, superseded and retained records in each file."""
    records = Lakehouse.scratch(spark).save(
        SCREENED, conforming.validate_records(_load_raw_records(spark, data_dir))
    )
    return conforming.reconcile_files(records, conforming.current_events(records))


def stream_conformed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed with restarts and return the conformed events with their source record counts."""
    lakehouse = Lakehouse.scratch(spark)
    replay(
        _load_feed_lines(spark, data_dir),
        "modified_at",
        EventStream(lakehouse).catch_up,
    )
    return lakehouse.table(EventStore.TABLE).select(
        *EVENT_COLUMNS, "n_records", "first_seen_at"
    )


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed with restarts and return the daily KPI table, counting updated events in their latest group."""
    lakehouse = Lakehouse.scratch(spark)
    replay(
        _load_feed_lines(spark, data_dir),
        "modified_at",
        EventStream(lakehouse, DailyKpis(lakehouse)).catch_up,
    )
    return lakehouse.table(DailyKpis.TABLE)


def event_kpi_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of events, travellers and value by day and type, with subtotals and a grand total."""
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.save(EVENTS, conformed_events(_load_feed_lines(spark, data_dir)))
    return marts.publish_event_kpis(lakehouse, EVENTS)


def traveller_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension table of all travellers with events, using their latest profile or a placeholder."""
    events = conformed_events(_load_feed_lines(spark, data_dir))
    revisions = load(spark, data_dir, "travellers")
    return travellers.build_traveller_dimension(
        Lakehouse.scratch(spark), events, revisions
    )


def traveller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history table of each traveller's segment and home airport."""
    return travellers.build_traveller_history(
        Lakehouse.scratch(spark), load(spark, data_dir, "travellers")
    )


def segment_kpis_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly event counts and value by the traveller's segment as of the event time."""
    return marts.monthly_kpis_as_of(
        conformed_events(_load_feed_lines(spark, data_dir)),
        load(spark, data_dir, "travellers"),
    )


def event_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table, linking each event to the traveller history row valid at the event time."""
    lakehouse = Lakehouse.scratch(spark)
    events, history = run_in_parallel(
        spark,
        lambda: lakehouse.save(
            EVENTS, conformed_events(_load_feed_lines(spark, data_dir))
        ),
        lambda: travellers.build_traveller_history(
            lakehouse, load(spark, data_dir, "travellers")
        ),
    )
    return marts.build_event_facts(lakehouse, events, history)


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days until events reach their final values, by event type."""
    return marts.arrival_lag(
        conforming.validate_records(_load_raw_records(spark, data_dir))
    )


def route_demand_and_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booked legs, flights, cancellations and mean delay for each booked route."""
    events = conformed_events(_load_feed_lines(spark, data_dir), with_props=True)
    return marts.booked_routes(events, load(spark, data_dir, "flights"))


def active_travellers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's active traveller counts over trailing 1-, 7- and 28-day windows."""
    return marts.active_travellers(conformed_events(_load_feed_lines(spark, data_dir)))


def frequent_travellers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent accounts in the raw feed with their approximate record counts."""
    return marts.find_skewed_accounts(
        conforming.cast_fields(_load_raw_records(spark, data_dir))
    )
