"""Keys and rules for the flights table. Each row is a flight report, which may be late, a duplicate or a correction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.newest import get_latest_per_key

FLIGHT_KEY_COLUMNS = ("fl_date", "op_carrier", "op_carrier_fl_num", "origin")
HAS_FLIGHT_KEY = "(fl_date IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND trim(op_carrier) <> '' AND trim(origin) <> '')"
REPORT_ORDER_COLUMNS = ("loaded_at", "arr_delay", "cancelled")

HAS_ARRIVED = "cancelled = 0 AND arr_delay IS NOT NULL"
LATE_THRESHOLD_MINUTES = 15

# Row-level data quality rules.
QUALITY_RULES = {
    "has_full_key": HAS_FLIGHT_KEY + " IS TRUE",
    "has_clean_codes": " AND ".join(
        f"{column} = upper(trim({column}))"
        for column in ("op_carrier", "origin", "dest")
    ),
    "month_matches_date": "year = year(fl_date) AND quarter = quarter(fl_date) AND month = month(fl_date)",
    "day_matches_date": "day_of_month = day(fl_date) AND day_of_week = weekday(fl_date) + 1",
    "cancelled_has_no_delay": "CASE WHEN cancelled = 1 THEN arr_delay IS NULL END",
    "arrived_has_delay": "CASE WHEN cancelled = 0 AND diverted = 0 THEN arr_delay IS NOT NULL END",
    "late_flag_matches_delay": f"arr_del15 = int(arr_delay >= {LATE_THRESHOLD_MINUTES})",
}


def select_with_flight_key(df: DataFrame, *columns: str) -> DataFrame:
    """Select the flight key columns, with codes trimmed and upper-cased, followed by ``columns``."""
    normalized_codes = {
        column: F.upper(F.trim(column)) for column in ("op_carrier", "origin")
    }
    return df.select(*FLIGHT_KEY_COLUMNS, *columns).withColumns(normalized_codes)


def get_latest_reports(flights: DataFrame, *columns: str) -> DataFrame:
    """Return the latest report per flight with a complete key: key, delay, cancellation, load time and ``columns``."""
    reports = select_with_flight_key(
        flights.filter(HAS_FLIGHT_KEY), "arr_delay", "cancelled", "loaded_at", *columns
    )
    return get_latest_per_key(reports, FLIGHT_KEY_COLUMNS, REPORT_ORDER_COLUMNS)
