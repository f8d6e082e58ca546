from datetime import date, datetime
from pathlib import Path

import pytest

from tarnhouse import cli
from tarnhouse.queries import get_all_queries
from tarnhouse.storage.scratch import new_shared_folder_path
from tests.support.checks import rows
from tests.support.pdfs import make_pdf
from tests.support.tables import (
    LAKE_HEADER,
    make_event_line,
    flight,
    make_flight_line,
    write_dataset,
    write_external_files,
)


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("inputs")
    for path, content in {
        "feed/a.json": make_event_line(1).encode(),
        "stage/CL1.pdf": make_pdf(["Hello"]),
    }.items():
        (data_dir / path).parent.mkdir()
        (data_dir / path).write_bytes(content)
    claim = {
        "claim_ref": "CL1",
        "filed_at": datetime(2020, 1, 1),
        "claim_status": "paid",
    }
    q2_flight = flight(date(2020, 5, 1), dest="LAX", arr_delay=7, remarks="two\nlines")
    return write_dataset(
        spark, data_dir, flights=[flight(), q2_flight], travellers=[], claims=[claim]
    )


@pytest.fixture
def run_job(spark, house, tmp_path):
    def run(*args, name=house.name):
        output_path = new_shared_folder_path(spark, "result")
        cli.main(
            [*args, "--root", house.root.uri, "--name", name, "--output", output_path]
        )
        return spark.read.parquet(output_path)

    return run


def test_lake(run_job, data, tmp_path):
    report = run_job(
        "lake",
        "--flights",
        f"{data}/flights.parquet",
        "--lake",
        f"{tmp_path}/lake",
        "--years",
        "2019",
    )
    assert rows(report) == [("SFO", "XA", 1, 10.0, 10.0)]


def test_mart_covers_exported_period_and_is_readable_from_new_catalog(
    run_job, data, tmp_path
):
    args = [
        "--flights",
        f"{data}/flights.parquet",
        "--lake",
        f"{tmp_path}/lake",
        "--years",
        "2020",
        "--quarter",
        "2",
    ]

    assert rows(run_job("lake", *args)) == [("LAX", "XA", 1, 7.0, 7.0)]
    assert rows(run_job("mart", *args)) == [("SEA", 2020, "Q2", "LAX", "XA", 1, 7.0)]
    assert rows(run_job("show", "modeled.market_averages", name="later")) == [
        ("LAX", "XA", 1, 7.0)
    ]
    assert (
        run_job("show", "modeled.market_sea_2020_q2_snapshot", name="later").count()
        == 1
    )


def test_external_lake_supports_monthly_export_listing_and_refresh(
    run_job, data, stage, capsys
):
    write_external_files(
        stage,
        {
            "year=2018/quarter=Q1/month=x/theirs.csv": [
                LAKE_HEADER,
                '"stray',
                make_flight_line(),
            ]
        },
    )
    lake_args = ["--lake", stage.folder.uri]

    run_job(
        "export",
        *lake_args,
        "--flights",
        f"{data}/flights.parquet",
        "--month",
        "2020",
        "5",
    )
    cli.main(["files", *lake_args, "--prefix", "year=2018/"])

    assert "theirs.csv" in capsys.readouterr().out
    assert rows(run_job("refresh", *lake_args)) == [
        ("coarse", 2, 0, 3),
        ("fine", 1, 1, 1),
        ("flat", 2, 0, 3),
    ]


def test_export(run_job, data, tmp_path):
    manifest = run_job(
        "export", "--flights", f"{data}/flights.parquet", "--lake", f"{tmp_path}/lake"
    )
    assert rows(manifest, "directory", "n_rows") == [
        ("year=2019/quarter=Q1/month=2", 1),
        ("year=2020/quarter=Q2/month=5", 1),
    ]


def test_feed(run_job, data):
    kpis = run_job(
        "feed", "--feed", f"{data}/feed", "--travellers", f"{data}/travellers.parquet"
    )
    assert rows(kpis) == [(date(2021, 1, 5), "booking", "unknown", 1, 1, 10)]


def test_events(run_job, data):
    assert rows(run_job("events", "--feed", f"{data}/feed")) == [
        (date(2021, 1, 5), "booking", 1, 10)
    ]


def test_documents(run_job, data):
    published = run_job(
        "documents", "--stage", f"{data}/stage", "--claims", f"{data}/claims.parquet"
    )
    assert rows(published, "file_path", "doc_text", "claim_status") == [
        ("CL1.pdf", "Hello", "paid")
    ]


def test_query(data, capsys):
    cli.main(["query", "delay_calendar_rollup", data])
    assert "total" in capsys.readouterr().out


def test_list_describes_every_query_in_one_line(capsys):
    cli.main(["list"])

    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(get_all_queries())
    assert all(description.endswith(".") for _, description in entries)


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in get_all_queries() if f"`{name}`" not in readme] == []
