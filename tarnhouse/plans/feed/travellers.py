"""Traveller dimensions, built from a table of profile revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.text import clean_code, clean_label
from tarnhouse.operators.newest import get_latest_per_key
from tarnhouse.operators.timeline import build_validity_periods
from tarnhouse.storage.lakehouse import Lakehouse

PROFILES = "conformed.traveller_profiles"
DIMENSION = "modeled.travellers"
HISTORY = "modeled.traveller_history"

UNKNOWN_SEGMENT = "unknown"


def get_latest_profiles(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each traveller, unmodified."""
    return get_latest_per_key(revisions, ["traveller_no"], ["updated_at", "revision"])


def get_profile_states(revisions: DataFrame) -> DataFrame:
    """Return the cleaned segment and home airport per traveller and update time. The highest revision breaks ties."""
    states = get_latest_per_key(
        revisions.drop("full_name"), ["traveller_no", "updated_at"], ["revision"]
    )
    return _clean_profiles(states).drop("revision")


def build_traveller_dimension(
    lakehouse: Lakehouse, events: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Write one row per traveller with events. Missing profiles get a placeholder so that joins don't drop events."""
    dimension = (
        events.groupBy("traveller_no")
        .agg(F.min("ts").alias("first_event_at"))
        .join(get_latest_profiles(revisions), "traveller_no", "left")
        .withColumn("has_profile", F.isnotnull("revision"))
        .select(
            "traveller_no",
            "has_profile",
            "full_name",
            "segment",
            "home_airport",
            "first_event_at",
        )
    )
    return lakehouse.save(DIMENSION, _clean_profiles(dimension))


def build_traveller_history(lakehouse: Lakehouse, revisions: DataFrame) -> DataFrame:
    """Write the validity periods (SCD Type 2) of each traveller's segment and home airport."""
    periods = build_validity_periods(
        get_profile_states(revisions),
        ["traveller_no"],
        "updated_at",
        ["segment", "home_airport"],
    )
    return lakehouse.save(HISTORY, periods)


def _clean_profiles(profiles: DataFrame) -> DataFrame:
    segment = F.coalesce(clean_label("segment"), F.lit(UNKNOWN_SEGMENT))
    return profiles.withColumns(
        {"segment": segment, "home_airport": clean_code("home_airport")}
    )
