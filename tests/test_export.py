from datetime import date, datetime
from unittest import mock

import pytest
from tarnhouse.operators.scan_metrics import measure_query
from tarnhouse.plans.lake.job import run_flight_lake
from tarnhouse.plans.lake.market import MarketMart
from tarnhouse.plans.lake.slices import Slice, get_quarter_slices
from tarnhouse.queries.exports import export_changed_slices
from tests.support.checks import rows, stopped_at
from tests.support.tables import flight, make_df, write_dataset

QUARTER = JANUARY, FEBRUARY, MARCH = get_quarter_slices([2019], 1)
FLIGHT_REPORTS = [
    flight(date(2019, 1, 9), arr_delay=4, remarks='two\nlines, "quoted"'),
    flight(date(2019, 2, 9), op_carrier=None),
    flight(date(2019, 2, 9), op_carrier=None),
    flight(date(2019, 2, 9), quarter=2),
    flight(date(2019, 2, 9), month=None),
    flight(date(2020, 2, 9), arr_delay=None),
]
LATE_LOAD_TIME = datetime(2021, 1, 1)


@pytest.fixture
def flights(spark):
    return make_df(spark, "flights", FLIGHT_REPORTS)


def list_slice_files(stage, month_slice):
    return stage.folder.glob(f"{month_slice.directory}/[!_.]*")


def write_flight_loads(spark, folder, *loads):
    """Write one Parquet file per load of flights and return the folder as a DataFrame."""
    for reports in loads:
        make_df(spark, "flights", reports).coalesce(1).write.mode("append").parquet(
            str(folder)
        )
    return spark.read.parquet(str(folder))


def count_quarantine_files_read(job, flights_df):
    with mock.patch.object(
        job.quarantine, "append", wraps=job.quarantine.append
    ) as append_spy:
        job.run(flights_df)
    return measure_query(append_spy.call_args.args[1]).n_files


@pytest.mark.parametrize(
    "parts", [(2019, 1, 4), (2019, 5, 13), (2019, 0, 0), (-1, 1, 1), (2019, 1, "02")]
)
def test_invalid_slices_are_rejected(parts):
    with pytest.raises((ValueError, TypeError)):
        Slice(*parts)


def test_export_recounts_only_slices_with_changed_files(spark, tmp_path):
    late_reports = [
        flight(loaded_at=LATE_LOAD_TIME),
        flight(loaded_at=LATE_LOAD_TIME),
        flight(year=None, loaded_at=LATE_LOAD_TIME),
        flight(date(2021, 3, 1)),
    ]

    report_df = export_changed_slices(
        spark, write_dataset(spark, tmp_path, flights=FLIGHT_REPORTS + late_reports)
    )

    assert rows(report_df) == [
        (2019, "Q1", 1, 1, 1, "untouched"),
        (2019, "Q1", 2, 2, 4, "replaced"),
        (2020, "Q1", 2, 1, 1, "untouched"),
        (2021, "Q1", 3, 0, 1, "added"),
    ]
    scanned_partitions = {
        "/".join(path.split("/")[-4:-1])
        for path in report_df.inputFiles()
        if path.endswith(".csv")
    }
    assert scanned_partitions == {FEBRUARY.directory, Slice(2021, 1, 3).directory}


@pytest.mark.parametrize(
    ("reports", "expected"),
    [
        ([], []),
        ([flight(month=None), flight(month=13, loaded_at=LATE_LOAD_TIME)], []),
        ([flight()], [(1, 1, "untouched")]),
        ([flight(loaded_at=LATE_LOAD_TIME)], [(0, 1, "added")]),
    ],
)
def test_export_handles_runs_with_no_slices_to_write(
    spark, tmp_path, reports, expected
):
    report_df = export_changed_slices(
        spark, write_dataset(spark, tmp_path, flights=reports)
    )

    assert rows(report_df, "rows_before", "rows_after", "outcome") == expected


def test_lake_job_is_idempotent_after_failure(house, stage, flights):
    with stopped_at(MarketMart, "store_averages"):
        run_flight_lake(house, flights, stage.folder.uri, QUARTER)

    for _ in range(2):
        report_df = run_flight_lake(house, flights, stage.folder.uri, QUARTER)
        assert report_df.collect() == [
            ("SFO", "XA", 1, 4.0, 4.0),
            ("SFO", None, 2, 10.0, 10.0),
        ]
