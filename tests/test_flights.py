from datetime import date, datetime

from tarnhouse.plans.flights import marts
from tarnhouse.plans.flights.store import FlightStatusTable, RouteAveragesTable
from tarnhouse.storage.tables import KeyedTable
from tests.support.checks import reopen_lakehouse, rows, stopped_at
from tests.support.tables import flight, make_df

LATER_TIMESTAMP = datetime(2020, 1, 1)


def test_merge_upserts_corrections_idempotently(spark, house):
    FlightStatusTable(house).merge(
        make_df(
            spark,
            "flights",
            [flight(), flight(op_carrier_fl_num=2), flight(origin=" ")],
        ),
        1,
    )
    corrected = [
        flight(op_carrier=" xa", arr_delay=delay, loaded_at=LATER_TIMESTAMP)
        for delay in (None, -3, -3)
    ]
    misdated = flight(op_carrier_fl_num=3, fl_date=date.min)
    corrections_df = make_df(
        spark, "flights", [*corrected, misdated, flight(fl_date=None)]
    )
    with stopped_at(KeyedTable, "apply"):
        FlightStatusTable(house).merge(corrections_df, 2)

    status_table = FlightStatusTable(reopen_lakehouse(house))
    status_table.merge(corrections_df, 2)
    merged = rows(status_table.read(), "op_carrier_fl_num", "arr_delay", "outcome")
    assert merged == [(1, -3, "updated"), (2, 10, "kept"), (3, 10, "inserted")]
    assert status_table.quarantine.read().count() == 2

    snapshot = rows(status_table.table.read()), rows(status_table.quarantine.read())
    status_table.merge(corrections_df, 2)
    assert (
        rows(status_table.table.read()),
        rows(status_table.quarantine.read()),
    ) == snapshot


def test_repeated_refresh_does_not_double_count_flights(spark, house):
    first_batch = [flight(), flight(dest=None)]
    second_batch = [flight(arr_delay=1, loaded_at=LATER_TIMESTAMP)] * 2
    RouteAveragesTable(house).refresh(make_df(spark, "flights", first_batch), 1)

    averages = RouteAveragesTable(reopen_lakehouse(house))
    averages.refresh(make_df(spark, "flights", second_batch), 2)
    assert rows(averages.read()) == [
        ("SEA", None, "XA", 1, 10.0, "kept"),
        ("SEA", "SFO", "XA", 3, 4.0, "updated"),
    ]

    averages.refresh(make_df(spark, "flights", second_batch), 2)
    assert rows(averages.read(), "n_flights") == [(1,), (3,)]


def test_refresh_counts_all_rows_when_delivery_load_times_overlap(spark, house):
    averages = RouteAveragesTable(house)
    averages.refresh(make_df(spark, "flights", [flight(loaded_at=LATER_TIMESTAMP)]), 1)
    averages.refresh(
        make_df(
            spark,
            "flights",
            [flight(arr_delay=1), flight(arr_delay=1, loaded_at=LATER_TIMESTAMP)],
        ),
        2,
    )

    assert rows(averages.read(), "n_flights", "avg_arr_delay") == [(3, 4.0)]


def test_knock_on_delay_uses_previous_non_cancelled_leg(spark):
    def make_leg(hour, dep_delay, arr_delay, **overrides):
        return flight(
            tail_num="N1",
            crs_dep_time=100 * hour,
            dep_delay=dep_delay,
            arr_delay=arr_delay,
            **overrides
        )

    legs = [
        make_leg(6, 1, 30),
        make_leg(8, 20, None, diverted=1),
        make_leg(10, 3, 0),
        make_leg(12, 99, 99),
        make_leg(12, None, None, cancelled=1, loaded_at=LATER_TIMESTAMP),
        make_leg(14, 4, 0),
        make_leg(16, None, 15),
        make_leg(18, 10, 0),
    ]

    assert rows(
        marts.compute_knock_on_delay(make_df(spark, "flights", legs)).drop("op_carrier")
    ) == [
        ("late", 2, 15, 0.5),
        ("none", 1, 1, 0),
        ("on_time", 1, 4, 0),
        ("unknown", 1, 3, 0),
    ]


def test_carriers_with_equal_mean_delay_share_a_rank(spark):
    delays = {"A": [1, 0, 0], "B": [2, 0, 0, 0, 0, 0], "C": [7]}
    reports = [
        flight(op_carrier=carrier, arr_delay=delay)
        for carrier in delays
        for delay in delays[carrier]
    ]

    ranking_df = marts.rank_carriers(make_df(spark, "flights", reports))

    assert rows(ranking_df, "op_carrier", "market_avg_delay", "delay_rank") == [
        ("A", 1, 1),
        ("B", 1, 1),
        ("C", 1, 3),
    ]


def test_missing_dates_count_towards_window_range(spark):
    delay_by_date = {
        date(2018, 1, 1): 0,
        date(2018, 1, 7): 10,
        date(2018, 1, 8): 20,
        date(2020, 1, 1): 9,
        date(2021, 1, 1): 9,
    }
    flights_df = make_df(
        spark,
        "flights",
        [flight(day, arr_delay=delay) for day, delay in delay_by_date.items()],
    )

    assert [
        mean
        for _, mean in rows(
            marts.compute_rolling_delay(flights_df), "fl_date", "avg_delay_7d"
        )
    ] == [0, 5, 15, 9, 9]
    assert rows(marts.compute_year_over_year(flights_df), "year", "trend") == [
        (2018, None),
        (2020, None),
        (2021, "same"),
    ]


def test_airport_dimension_uses_latest_non_null_city_name(spark, house):
    city_names = [
        (None, "Zed"),
        (date(2019, 1, 1), "Old"),
        (date(2020, 1, 1), "New"),
        (date(2021, 1, 1), None),
    ]
    reports = [
        flight(fl_date=day, origin=" sea", origin_city_name=name, dest="")
        for day, name in city_names
    ]

    dimension_df = marts.build_airport_dimension(
        house, make_df(spark, "flights", reports), make_df(spark, "airports", [])
    )

    assert rows(dimension_df) == [("SEA", "New", None, None, 4, 0)]
