"""Data profiles, materialized tables, reports and models built from the ``flights`` table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators import profiling
from tarnhouse.operators.profiling import ForeignKeyCheck
from tarnhouse.plans.flights import marts
from tarnhouse.plans.flights.models import (
    LateArrivalModel,
    fit_arrival_delay,
    label_arrivals,
)
from tarnhouse.plans.flights.reports import QUALITY_RULES
from tarnhouse.plans.flights.store import FlightStatusTable, RouteAveragesTable
from tarnhouse.plans.lake.layouts import FLAT
from tarnhouse.plans.lake.market import HUB_MARKET
from tarnhouse.sources.dataset import attach, load
from tarnhouse.storage.lakehouse import Lakehouse

PARTITION_CANDIDATES = (
    ("year",),
    ("year", "quarter"),
    ("year", "quarter", "month"),
    ("fl_date",),
    ("op_carrier",),
    ("origin",),
    ("year", "month", "origin"),
)


def flights_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, min, max and mode of each column exposed by the lake tables."""
    return profiling.profile_columns(
        load(spark, data_dir, "flights"), FLAT.column_names
    )


def partition_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lake's candidate partition keys by partition count and skew."""
    return profiling.compare_partition_keys(
        load(spark, data_dir, "flights"), PARTITION_CANDIDATES
    )


def unknown_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan foreign keys that reference missing airports, carriers, travellers or parent claims."""
    flights, claims, airports, carriers, travellers = (
        load(spark, data_dir, table)
        for table in ("flights", "claims", "airports", "carriers", "travellers")
    )
    return profiling.find_orphan_keys(
        [
            ForeignKeyCheck(
                "flights.origin", flights, "origin", airports, "airport_code"
            ),
            ForeignKeyCheck("flights.dest", flights, "dest", airports, "airport_code"),
            ForeignKeyCheck(
                "flights.op_carrier", flights, "op_carrier", carriers, "op_carrier"
            ),
            ForeignKeyCheck(
                "claims.traveller_no",
                claims,
                "traveller_no",
                travellers,
                "traveller_no",
            ),
            ForeignKeyCheck(
                "claims.parent_ref", claims, "parent_ref", claims, "claim_ref"
            ),
        ]
    )


def flights_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each data quality rule by load month to help detect bad loads."""
    flights = load(spark, data_dir, "flights").withColumn(
        "load_month", F.trunc(F.to_date("loaded_at"), "month")
    )
    return profiling.count_rule_violations(flights, QUALITY_RULES, by=["load_month"])


def flights_upsert(
    spark: SparkSession, data_dir: str, load_cutoff: date = date(2020, 1, 1)
) -> DataFrame:
    """Load records before the cutoff into a table with one row per flight, then upsert late and corrected records."""
    flights = load(spark, data_dir, "flights")
    status_table = FlightStatusTable(Lakehouse.scratch(spark))
    status_table.merge(flights.filter(F.col("loaded_at") < load_cutoff), delivery_no=1)
    status_table.merge(flights.filter(F.col("loaded_at") >= load_cutoff), delivery_no=2)
    return status_table.read()


def materialized_incremental_refresh(
    spark: SparkSession, data_dir: str, load_cutoff: date = date(2021, 1, 1)
) -> DataFrame:
    """Materialize the route averages, then refresh them incrementally from flights loaded on or after the cutoff."""
    flights = load(spark, data_dir, "flights")
    averages_table = RouteAveragesTable(Lakehouse.scratch(spark))
    averages_table.refresh(
        flights.filter(F.col("loaded_at") < load_cutoff), delivery_no=1
    )
    averages_table.refresh(
        flights.filter(F.col("loaded_at") >= load_cutoff), delivery_no=2
    )
    return averages_table.read()


def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of origin and destination airports with latest city name, lookup attributes and traffic."""
    flights = load(spark, data_dir, "flights")
    airports = load(spark, data_dir, "airports")
    return marts.build_airport_dimension(Lakehouse.scratch(spark), flights, airports)


def carrier_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of flights, cancellations, diversions, mean delay and on-time rate by carrier and month."""
    lakehouse = Lakehouse.scratch(spark)
    flights = attach(lakehouse, data_dir, "flights")
    carriers = attach(lakehouse, data_dir, "carriers")
    return marts.publish_carrier_kpis(lakehouse, flights, carriers)


def delay_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up row count and mean arrival delay by month, quarter and year, with a grand total."""
    return marts.compute_calendar_rollup(load(spark, data_dir, "flights"))


def market_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by mean arrival delay within each route and quarter."""
    return marts.rank_carriers(load(spark, data_dir, "flights"))


def origin_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day mean arrival delay for each origin."""
    return marts.compute_rolling_delay(load(spark, data_dir, "flights"))


def aircraft_knock_on_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of late inbound aircraft on each carrier's departure delay."""
    return marts.compute_knock_on_delay(load(spark, data_dir, "flights"))


def route_delay_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of arrival delay for each route."""
    return marts.estimate_delay_percentiles(load(spark, data_dir, "flights"))


def hub_route_hops(
    spark: SparkSession, data_dir: str, hub: str = HUB_MARKET.origin
) -> DataFrame:
    """Compute the minimum hop count from the hub to each airport over the routes flown in each year."""
    return marts.compute_hops_from_hub(load(spark, data_dir, "flights"), hub)


def arrival_delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-carrier linear regression of arrival delay on departure delay and taxi-out time."""
    return fit_arrival_delay(load(spark, data_dir, "flights"))


def late_arrival_model(
    spark: SparkSession, data_dir: str, train_cutoff: date = date(2020, 7, 1)
) -> DataFrame:
    """Train a late-arrival model on flight schedules before the cutoff and score flights on or after it."""
    arrivals = label_arrivals(load(spark, data_dir, "flights"))
    model = LateArrivalModel.fit(arrivals.filter(F.col("fl_date") < train_cutoff))
    predictions = model.score(arrivals.filter(F.col("fl_date") >= train_cutoff))
    return predictions.select(
        "fl_date",
        "op_carrier",
        "op_carrier_fl_num",
        "origin",
        "dest",
        "is_late",
        "late_probability",
    )
