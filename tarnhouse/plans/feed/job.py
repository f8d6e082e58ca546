"""End-to-end curation job: from feed files through the raw and conformed layers to published KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.errors import LoadCheckError
from tarnhouse.operators.compare import union_with_label
from tarnhouse.plans.feed.conforming import (
    EVENTS,
    QUARANTINE,
    SCREENED,
    current_events,
    rejected,
    validate_records,
)
from tarnhouse.plans.feed.landing import land_folder
from tarnhouse.plans.feed.marts import publish_segment_kpis
from tarnhouse.plans.feed.travellers import DIMENSION, build_traveller_dimension
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.stage import Stage
from tarnhouse.storage.lakehouse import Lakehouse


def run_feed_curation(
    lakehouse: Lakehouse, feed_folder: str, revisions: DataFrame
) -> DataFrame:
    """Ingest, conform, validate and publish the JSON and CSV files under a folder, and return daily KPIs by segment.

    Every step overwrites its own tables, so the job is safe to rerun after a failure at any point.
    """
    raw = land_folder(lakehouse, Stage(lakehouse.spark, feed_folder))
    records = lakehouse.save(SCREENED, validate_records(raw))
    quarantine, events = run_in_parallel(
        lakehouse.spark,
        lambda: lakehouse.save(QUARANTINE, rejected(records)),
        lambda: lakehouse.save(EVENTS, current_events(records)),
    )
    check_record_counts(raw, quarantine, events)
    build_traveller_dimension(lakehouse, events, revisions)
    return publish_segment_kpis(lakehouse, EVENTS, DIMENSION)


def check_record_counts(
    raw: DataFrame, quarantine: DataFrame, events: DataFrame
) -> None:
    """Raise ``LoadCheckError`` unless the kept, rejected and superseded counts add up to the landed count."""
    count_dfs = {
        "landed": raw.groupBy().count(),
        "kept": events.groupBy().count(),
        "rejected": quarantine.groupBy().count(),
        "superseded": events.agg(
            F.zeroifnull(F.sum(F.col("n_records") - 1)).alias("count")
        ),
    }
    counts = dict(union_with_label("fate", count_dfs).collect())
    if counts["landed"] != counts["kept"] + counts["rejected"] + counts["superseded"]:
        raise LoadCheckError(f"the layers don't balance: {counts}")
