"""Nested fields of JSON events: typed properties, itinerary legs and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.casts import lenient_date, lenient_int
from tarnhouse.functions.columns import prevent_filter_pushdown
from tarnhouse.functions.json_nodes import (
    parse_object_fields,
    parse_json_line,
    scalar,
    whole_object,
)
from tarnhouse.functions.sql_text import build_string_schema
from tarnhouse.functions.text import clean_code
from tarnhouse.operators.json_shapes import profile_json_paths
from tarnhouse.plans.feed.landing import IS_JSON, record_lines

_PROPERTIES_SCHEMA = """
    channel STRING, party_size STRING, legs ARRAY<STRING>,
    device STRUCT<os STRING, mobile STRING>, promo STRUCT<code STRING>"""
_LEG_CODES = ("origin", "dest", "op_carrier")
_LEG_FIELDS = (*_LEG_CODES, "fl_date")


def json_records(lines: DataFrame) -> DataFrame:
    """Filter feed lines to JSON records. The functions below accept this result or the ``raw.feed_json`` table."""
    return record_lines(lines.filter(IS_JSON))


def event_properties(records: DataFrame) -> DataFrame:
    """Return one row of typed properties per record. Missing or malformed values are null and do not affect others."""
    return (
        _with_props(records)
        .withColumn(
            "props",
            prevent_filter_pushdown(parse_object_fields("props", _PROPERTIES_SCHEMA)),
        )
        .select(
            "file_path",
            "line_no",
            "event_id",
            scalar("props.channel").alias("channel"),
            scalar("props.device.os").alias("device_os"),
            scalar("props.device.mobile").alias("is_mobile"),
            scalar("props.party_size").alias("party_size"),
            scalar("props.promo.code").alias("promo_code"),
            F.array_size("props.legs").cast("bigint").alias("n_legs"),
        )
        .withColumn(
            "is_mobile",
            F.expr("CASE is_mobile WHEN 'true' THEN true WHEN 'false' THEN false END"),
        )
        .withColumn("party_size", lenient_int("party_size"))
    )


def itinerary_legs(records: DataFrame) -> DataFrame:
    """Build the child table of itinerary legs, numbered from 1 within each record."""
    return explode_legs(_with_props(records)).select(
        "file_path", "line_no", "leg_no", "event_id", *_LEG_FIELDS
    )


def explode_legs(df: DataFrame) -> DataFrame:
    """Explode the legs in the ``props`` JSON node. Non-object elements keep their position and yield null fields."""
    return (
        df.withColumn(
            "props",
            prevent_filter_pushdown(parse_object_fields("props", "legs ARRAY<STRING>")),
        )
        .select("*", F.posexplode("props.legs").alias("place", "leg"))
        .withColumn(
            "leg",
            prevent_filter_pushdown(
                parse_object_fields("leg", build_string_schema(_LEG_FIELDS))
            ),
        )
        .withColumns({field: scalar(f"leg.{field}") for field in _LEG_FIELDS})
        .withColumns({code: clean_code(code) for code in _LEG_CODES})
        .withColumns(
            {
                "fl_date": lenient_date("fl_date"),
                "leg_no": F.col("place").cast("bigint") + 1,
            }
        )
        .drop("props", "place", "leg")
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Return every JSON path and value type in the well-formed records, with first-seen and last-seen timestamps."""
    return profile_json_paths(records, "raw_text", "modified_at")


def _with_props(records: DataFrame) -> DataFrame:
    return (
        records.withColumn(
            "parsed",
            prevent_filter_pushdown(parse_json_line("raw_text", ["event_id", "props"])),
        )
        .withColumn("object", whole_object("parsed"))
        .select(
            "file_path",
            "line_no",
            scalar("object.event_id").alias("event_id"),
            "object.props",
        )
        .withColumn("event_id", lenient_int("event_id"))
    )
