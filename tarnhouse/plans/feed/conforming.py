"""Conformed layer of the event feed: schema standardization, required-field validation and deduplication."""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.casts import lenient_amount, lenient_int, lenient_time
from tarnhouse.functions.columns import prevent_filter_pushdown, total_amount
from tarnhouse.functions.sql_text import SqlFunction
from tarnhouse.functions.text import clean_code, clean_label
from tarnhouse.operators.merge import is_next_delivery, upsert_latest
from tarnhouse.operators.newest import get_latest_per_key
from tarnhouse.plans.feed.landing import raw_records
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.tables import AppendTable, KeyedTable

SCREENED = "conformed.feed_records"
QUARANTINE = "conformed.feed_quarantine"
EVENTS = "conformed.events"

# Validation rules: a cast for each field, a rejection reason for required fields, and a default for optional ones.
FIELD_CASTS = {
    "event_id": lenient_int,
    "version": lenient_int,
    "ts": lenient_time,
    "traveller_no": clean_code,
    "event_type": clean_label,
    "value": lenient_amount,
}
REQUIRED_FIELDS = {
    "event_id": "no_event_id",
    "ts": "no_ts",
    "traveller_no": "no_traveller",
}
FIELD_DEFAULTS = {"version": 1, "event_type": "unknown", "value": 0}

EVENT_COLUMNS = tuple(FIELD_CASTS)
RECORD_ORDER = ("version", "modified_at", "file_path", "line_no")


def cast_fields(
    raw_df: DataFrame, casts: Mapping[str, SqlFunction] = FIELD_CASTS
) -> DataFrame:
    """Cast and standardize the fields of raw records. Unparseable values become null and no records are dropped."""
    return raw_df.drop("file_format", "note").withColumns(
        {field: cast(field) for field, cast in casts.items()}
    )


def validate_records(
    raw_df: DataFrame, casts: Mapping[str, SqlFunction] = FIELD_CASTS
) -> DataFrame:
    """Cast fields, fill in defaults and flag invalid records.

    Records that are malformed or missing a required field get a ``reason`` and retain their ``raw_text``.
    """
    reason = F.when(F.col("malformed"), "malformed")
    for field, reason_code in REQUIRED_FIELDS.items():
        reason = reason.when(F.isnull(field), reason_code)
    defaulted_cols = {
        field: F.coalesce(field, F.lit(default))
        for field, default in FIELD_DEFAULTS.items()
    }
    return (
        cast_fields(raw_df, casts)
        .withColumn("reason", prevent_filter_pushdown(reason))
        .withColumns(
            {
                **defaulted_cols,
                "raw_text": F.when(F.isnotnull("reason"), F.col("raw_text")),
            }
        )
        .drop("malformed")
    )


def rejected(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the invalid records to quarantine. Each task yields few, so they are rebalanced to avoid small files."""
    invalid = records.filter("reason IS NOT NULL")
    return invalid.select(
        "file_path", "line_no", "reason", "event_id", "raw_text", *extra_cols
    ).hint("rebalance")


def accepted(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter("reason IS NULL").drop("reason", "raw_text")


def current_events(records: DataFrame) -> DataFrame:
    """Deduplicate to the latest valid record per event, adding its record count and first-seen timestamp.

    A rejected revision never supersedes an earlier valid one.
    """
    return get_latest_per_key(
        accepted(records),
        ["event_id"],
        RECORD_ORDER,
        n_records=F.count("*"),
        first_seen_at=F.min("modified_at"),
    )


def conformed_events(lines: DataFrame, with_props: bool = False) -> DataFrame:
    """Build current events from feed lines in one scan and one shuffle, without writing to the raw layer."""
    return current_events(validate_records(raw_records(lines, with_props)))


def reconcile_files(records: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile record counts per file: rejected, superseded by a newer record, or retained as the current event."""
    landed = records.select("file_path", "line_no", "reason")
    retained = events.select("file_path", "event_id", "value")
    n_landed = F.count("line_no")
    n_rejected = F.count("reason")
    n_retained = F.count("event_id")
    return (
        landed.unionByName(retained, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            n_landed.alias("n_landed"),
            n_rejected.alias("n_rejected"),
            (n_landed - n_rejected - n_retained).alias("n_superseded"),
            n_retained.alias("n_kept"),
            total_amount("value").alias("kept_value"),
        )
    )


class EventStore:
    """Conformed events, upserted incrementally per delivery with support for out-of-order records.

    ``conformed.current_events`` has one row per event, and ``conformed.event_quarantine`` holds each batch's rejected
    records. A batch is either a delivery or a quarantine replay. Its events are written last, which commits the batch.
    ``casts`` maps each field to its cast function.
    """

    TABLE = "conformed.current_events"

    def __init__(
        self, lakehouse: Lakehouse, casts: Mapping[str, SqlFunction] = FIELD_CASTS
    ):
        self.types = casts
        self.events = KeyedTable(lakehouse, self.TABLE, ["event_id"])
        self.quarantine = AppendTable(lakehouse, "conformed.event_quarantine")

    def merge(self, lines: DataFrame, delivery_no: int) -> None:
        """Idempotently merge a delivery of feed lines. Deliveries are numbered from 1."""
        if is_next_delivery(delivery_no, self.events.last_batch - len(self._replays())):
            self._apply(validate_records(raw_records(lines), self.types))

    def quarantined(self) -> DataFrame:
        """Return the records still in quarantine: those rejected by the last replay or by any delivery since."""
        is_current = F.col("batch_no").between(
            max(self._replays(), default=0), self.events.last_batch
        )
        return self.quarantine.read().filter(is_current).drop("batch_no")

    def replay_quarantine(self) -> None:
        """Revalidate the quarantined records after a rule is relaxed, and upsert those that now pass."""
        quarantined = self.quarantined()
        records = validate_records(
            raw_records(quarantined.withColumnRenamed("raw_text", "line_text")),
            self.types,
        )
        if not quarantined.exceptAll(rejected(records, "modified_at")).isEmpty():
            self._apply(records, "_REPLAY")

    def _replays(self) -> list[int]:
        return [
            batch_no
            for batch_no in self.quarantine.marked("_REPLAY")
            if batch_no <= self.events.last_batch
        ]

    def _apply(self, records: DataFrame, *markers: str) -> None:
        batch_no = self.events.last_batch + 1
        combiners = {"n_records": operator.add, "first_seen_at": F.least}
        records.persist()
        try:
            self.quarantine.append(batch_no, rejected(records, "modified_at"), markers)
            upsert_latest(
                self.events,
                batch_no,
                current_events(records),
                RECORD_ORDER,
                combine=combiners,
            )
        finally:
            records.unpersist()


def replay_outcomes(store: EventStore, replayed: DataFrame) -> DataFrame:
    """Classify each replayed record as ``rejected``, ``superseded``, ``inserted`` or ``updated``."""
    record_key = ["file_path", "line_no"]
    events = store.events.read().selectExpr(
        "event_id", "struct(file_path, line_no, outcome, ts, value) AS stored"
    )
    outcome = """
        CASE WHEN reason IS NOT NULL THEN 'rejected'
             WHEN file_path = stored.file_path AND line_no = stored.line_no THEN stored.outcome
             ELSE 'superseded' END AS outcome"""
    return (
        replayed.select(*record_key, "event_id")
        .join(store.quarantined().select(*record_key, "reason"), record_key, "left")
        .join(events, "event_id", "left")
        .selectExpr(
            *record_key,
            "event_id",
            outcome,
            "stored.ts AS stored_ts",
            "stored.value AS stored_value",
        )
    )
