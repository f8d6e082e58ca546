"""Dimensions, KPIs and delay reports over flights.

Every window here runs after an aggregation, over the days, years or carriers of one group. This avoids skew: a hub
with a third of all flights has no larger a window partition than any other airport.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarnhouse.functions.text import clean_code
from tarnhouse.operators.graph import shortest_path_lengths
from tarnhouse.operators.newest import get_latest_per_key
from tarnhouse.plans.flights.reports import (
    HAS_ARRIVED,
    LATE_THRESHOLD_MINUTES,
    REPORT_ORDER_COLUMNS,
)
from tarnhouse.storage.lakehouse import Lakehouse

AIRPORTS_TABLE = "modeled.airports"
CARRIER_KPIS_VIEW = "modeled.carrier_monthly_kpis"


def build_airport_dimension(
    lakehouse: Lakehouse, flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Write one row per airport in ``flights``, with its latest city name, reference attributes and traffic counts."""
    stack_expr = "stack(2, origin, origin_city_name, 1, 0, dest, dest_city_name, 0, 1) AS (code, city_name, departs, arrives)"
    latest_name = F.max(
        F.when(F.isnotnull("city_name"), F.struct("last_day", "city_name"))
    )["city_name"]
    dimension = (
        flights.selectExpr("fl_date", stack_expr)
        .groupBy("code", "city_name")
        .agg(
            F.max("fl_date").alias("last_day"),
            F.sum("departs").alias("departs"),
            F.sum("arrives").alias("arrives"),
        )
        .filter("trim(code) <> ''")
        .groupBy(clean_code("code").alias("airport_code"))
        .agg(
            latest_name.alias("city_name"),
            F.sum("departs").alias("n_departures"),
            F.sum("arrives").alias("n_arrivals"),
        )
        .join(
            airports.select("airport_code", "airport_name", "hub_size"),
            "airport_code",
            "left",
        )
        .select(
            "airport_code",
            "city_name",
            "airport_name",
            "hub_size",
            "n_departures",
            "n_arrivals",
        )
    )
    return lakehouse.save(AIRPORTS_TABLE, dimension)


def publish_carrier_kpis(
    lakehouse: Lakehouse, flights_table: str, carriers_table: str
) -> DataFrame:
    """Create the view of on-time performance by carrier and month."""
    lakehouse.create_view(
        CARRIER_KPIS_VIEW,
        f"""
        WITH monthly AS (
            SELECT year, month, op_carrier,
                   count(*) AS n_flights,
                   count_if(cancelled = 1) AS n_cancelled,
                   count_if(diverted = 1) AS n_diverted,
                   avg(arr_delay) FILTER (WHERE {HAS_ARRIVED}) AS avg_arr_delay,
                   avg(int(arr_delay < {LATE_THRESHOLD_MINUTES})) FILTER (WHERE {HAS_ARRIVED}) AS on_time_share
            FROM {lakehouse.sql_name(flights_table)}
            GROUP BY year, month, op_carrier
        )
        SELECT year, month, op_carrier, carrier_name, n_flights, n_cancelled, n_diverted, avg_arr_delay, on_time_share
        FROM monthly LEFT JOIN {lakehouse.sql_name(carriers_table)} USING (op_carrier)
        """,
    )
    return lakehouse.table(CARRIER_KPIS_VIEW)


def compute_calendar_rollup(flights: DataFrame) -> DataFrame:
    """Compute the row count and mean delay by month, quarter, year and overall, labelled by ``period_level``.

    A rollup duplicates each input row once per level, so flights are pre-aggregated by month.
    """
    period_cols = ["year", "quarter", "month"]
    level = F.get(
        F.lit(["month", "quarter", "year", "total"]), F.bit_count(F.grouping_id())
    )
    return (
        flights.groupBy(*period_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("arr_delay").alias("n_delays"),
            F.sum("arr_delay").alias("total"),
        )
        .rollup(*period_cols)
        .agg(
            level.alias("period_level"),
            F.sum("n_rows").alias("n_rows"),
            F.try_divide(F.sum("total"), F.sum("n_delays")).alias("avg_delay"),
        )
        .select("period_level", *period_cols, "n_rows", "avg_delay")
    )


def _aggregate_delays(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        flights.filter(HAS_ARRIVED)
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_flights"),
            F.sum(F.col("arr_delay").cast("double")).alias("delay_sum"),
        )
        .withColumn("avg_arr_delay", F.col("delay_sum") / F.col("n_flights"))
    )


def _weighted_mean_delay(window: WindowSpec) -> Column:
    """Return the mean delay over a window of groups, weighted by flight count rather than a mean of means."""
    return F.sum("delay_sum").over(window) / F.sum("n_flights").over(window)


def rank_carriers(flights: DataFrame) -> DataFrame:
    """Rank carriers by mean arrival delay within each route and quarter, and add the overall mean for that market."""
    keys = ["year", "quarter", "origin", "dest"]
    rank_window = Window.partitionBy(*keys).orderBy("avg_arr_delay")
    market_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _aggregate_delays(flights, [*keys, "op_carrier"])
        .withColumns(
            {
                "market_avg_delay": _weighted_mean_delay(market_window),
                "delay_rank": F.rank().over(rank_window).cast("bigint"),
            }
        )
        .drop("delay_sum")
    )


def compute_year_over_year(flights: DataFrame) -> DataFrame:
    """Compare each route's quarterly mean arrival delay with the same quarter exactly one year earlier."""
    prior_year_window = (
        Window.partitionBy("origin", "dest", "quarter")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    change = F.col("avg_arr_delay") - F.col("prior_avg_delay")
    return (
        _aggregate_delays(flights, ["origin", "dest", "year", "quarter"])
        .drop("delay_sum")
        .select(
            "*",
            F.coalesce(F.max("n_flights").over(prior_year_window), F.lit(0)).alias(
                "prior_flights"
            ),
            F.max("avg_arr_delay").over(prior_year_window).alias("prior_avg_delay"),
        )
        .withColumn(
            "trend",
            F.when(change < 0, "better")
            .when(change > 0, "worse")
            .when(change == 0, "same"),
        )
    )


def compute_rolling_delay(flights: DataFrame, days: int = 7) -> DataFrame:
    """Compute each origin's daily mean arrival delay and its flight-weighted mean over the trailing calendar days."""
    rolling_window = (
        Window.partitionBy("origin").orderBy("day_no").rangeBetween(1 - days, 0)
    )
    return (
        _aggregate_delays(flights, ["origin", "fl_date"])
        .withColumn("day_no", F.unix_date("fl_date"))
        .select(
            "origin",
            "fl_date",
            "n_flights",
            F.col("avg_arr_delay").alias("avg_delay"),
            F.sum("n_flights").over(rolling_window).alias(f"n_flights_{days}d"),
            _weighted_mean_delay(rolling_window).alias(f"avg_delay_{days}d"),
        )
    )


def estimate_delay_percentiles(
    flights: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate arrival delay percentiles per route, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "arr_delay", [percent / 100 for percent in percents], accuracy
    )
    percentiles = (
        estimates[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    )
    arrivals = flights.filter(HAS_ARRIVED).dropna(subset=["origin", "dest"])
    return arrivals.groupBy("origin", "dest").agg(
        F.count("*").alias("n_flights"), *percentiles
    )


def compute_knock_on_delay(flights: DataFrame) -> DataFrame:
    """Aggregate departure delays by carrier and by the arrival status of the aircraft's previous leg that day.

    Each leg uses its latest report, and cancelled legs are excluded. ``inbound`` is ``late``, ``on_time``, ``unknown``
    if the previous leg has no arrival delay (e.g. it was diverted), or ``none`` for the day's first leg.
    Reports are first deduplicated by aircraft and scheduled minute, so even a placeholder tail number has at most one
    row per minute of the day in its window partition.
    """
    leg_keys = ["tail_num", "fl_date", "crs_dep_time"]
    order_cols = [*REPORT_ORDER_COLUMNS, "dep_delay", "op_carrier"]
    reports = flights.dropna(subset=leg_keys).select(*leg_keys, *order_cols)
    previous_leg = F.lag(F.struct("arr_delay")).over(
        Window.partitionBy("tail_num", "fl_date").orderBy("crs_dep_time")
    )
    inbound_status_sql = f"""
        CASE WHEN before IS NULL THEN 'none' WHEN before.arr_delay IS NULL THEN 'unknown'
             WHEN before.arr_delay >= {LATE_THRESHOLD_MINUTES} THEN 'late' ELSE 'on_time' END"""
    return (
        get_latest_per_key(reports, leg_keys, order_cols)
        .filter("cancelled = 0")
        .withColumn("before", previous_leg)
        .withColumn("inbound", F.expr(inbound_status_sql))
        .filter("dep_delay IS NOT NULL")
        .groupBy(clean_code("op_carrier").alias("op_carrier"), "inbound")
        .agg(
            F.count("*").alias("n_flights"),
            F.avg("dep_delay").alias("avg_dep_delay"),
            F.avg((F.col("dep_delay") >= LATE_THRESHOLD_MINUTES).cast("int")).alias(
                "late_departure_share"
            ),
        )
    )


def compute_route_performance(flights: DataFrame) -> DataFrame:
    """Compute flight count, cancellation count and mean delay of arrived flights per route, using normalized codes."""
    return flights.groupBy(
        clean_code("origin").alias("origin"), clean_code("dest").alias("dest")
    ).agg(
        F.count("*").alias("n_flights"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        F.avg(F.when(F.expr(HAS_ARRIVED), F.col("arr_delay"))).alias("avg_arr_delay"),
    )


def compute_hops_from_hub(flights: DataFrame, hub: str) -> DataFrame:
    """For each year and airport, compute the minimum number of operated legs from the hub and the previous stop."""
    operated = flights.filter(
        "cancelled = 0 AND year IS NOT NULL AND trim(origin) <> '' AND trim(dest) <> ''"
    )
    routes = operated.select(
        "year", clean_code("origin").alias("source"), clean_code("dest").alias("target")
    )
    return shortest_path_lengths(routes, "year", hub).withColumnsRenamed(
        {"node": "airport_code", "previous": "previous_airport"}
    )
