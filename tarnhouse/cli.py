"""Run the lakehouse jobs from a shell or a scheduler. Every job is safe to rerun after success or failure."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.plans.feed.job import run_feed_curation
from tarnhouse.plans.lake.export import IncrementalExport, export_slices, slice_manifest
from tarnhouse.plans.lake.job import publish_period, run_flight_lake
from tarnhouse.plans.lake.layouts import load_check, open_lake
from tarnhouse.plans.lake.market import HUB_MARKET, Market
from tarnhouse.plans.lake.slices import BACKFILL_SLICES, Slice, get_quarter_slices
from tarnhouse.queries import get_all_queries
from tarnhouse.session import build_session
from tarnhouse.sources.stage import Stage
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.streaming.documents import sync_folder
from tarnhouse.streaming.events import DailyKpis, EventStream

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and display its result or write it as Parquet."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:34}{query.__doc__}")
        return
    spark_conf = {"spark.log.level": args.log_level}
    if args.command == "query":
        # Queries only create temporary tables, so keep them out of the shared metastore.
        spark_conf["spark.sql.catalogImplementation"] = "in-memory"
    result = args.run(build_session(args.master, spark_conf), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def lake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the selected quarter of each year to CSV, register the external tables and build the market mart."""
    [default_year] = HUB_MARKET.years
    year = args.market_year or (
        default_year if default_year in args.years else max(args.years)
    )
    slices = get_quarter_slices(args.years, args.quarter)
    market = _create_market(args, [year])
    return run_flight_lake(
        _create_lakehouse(spark, args),
        spark.read.parquet(args.flights),
        args.lake,
        slices,
        market,
    )


def mart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the selected quarter of each year and publish a dedicated mart for the hub and period."""
    flights = spark.read.parquet(args.flights)
    return publish_period(
        _create_lakehouse(spark, args),
        flights,
        args.lake,
        _create_market(args, args.years),
    ).stored_averages()


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the given month, or incrementally export all months with new flights since the last run."""
    lakehouse = _create_lakehouse(spark, args)
    flights = spark.read.parquet(args.flights)
    stage = Stage(spark, args.lake)
    if args.month:
        export_slices(
            lakehouse, flights, stage, slices := [Slice.of_month(*args.month)]
        )
    else:
        slices = IncrementalExport(lakehouse, stage).run(flights)
    return slice_manifest(stage, flights.schema, slices)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the lake's external tables and report file, reject and row counts for each."""
    return load_check(
        open_lake(_create_lakehouse(spark, args), Stage(spark, args.lake))
    )


def files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files in a lake with their sizes and modification times."""
    return Stage(spark, args.lake).list_files(args.prefix).orderBy("file_path")


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a stored table by name, such as modeled.market_averages, without its sources."""
    return _create_lakehouse(spark, args).table(args.table)


def feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest and conform a directory of JSON and CSV events, then publish their KPIs."""
    return run_feed_curation(
        _create_lakehouse(spark, args), args.feed, spark.read.parquet(args.travellers)
    )


def events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge feed files added since the last run into the events and daily KPI tables."""
    lakehouse = _create_lakehouse(spark, args)
    EventStream(lakehouse, DailyKpis(lakehouse)).catch_up_with_files(
        Stage(spark, args.feed)
    )
    return lakehouse.table(DailyKpis.TABLE)


def documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract text from the changed PDFs in a directory and publish it with the claims."""
    lakehouse = _create_lakehouse(spark, args)
    lakehouse.attach("raw.claims", args.claims)
    return sync_folder(lakehouse, args.stage, "raw.claims")


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a directory of source tables."""
    return get_all_queries()[args.query](spark, args.data_dir)


def _create_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(spark, args.root, args.name)


def _create_market(args: Namespace, years: Sequence[int]) -> Market:
    return Market(args.hub, tuple(args.destinations), tuple(years), f"Q{args.quarter}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tarnhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(handler: Command) -> ArgumentParser:
        command = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--log-level",
            default="ERROR",
            help="how much Spark logs (default: %(default)s)",
        )
        command.add_argument(
            "--output",
            help="a new folder to write the result to as Parquet, instead of showing it",
        )
        command.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show (default: %(default)s)",
        )
        return command

    def add_job(handler: Command, **inputs: str) -> ArgumentParser:
        job = add_command(handler)
        job.add_argument(
            "--root",
            required=True,
            help="the folder of the lakehouse's tables and checkpoints",
        )
        job.add_argument(
            "--name",
            default="tarnhouse",
            help="the prefix of its databases (default: %(default)s)",
        )
        for name, help_text in inputs.items():
            job.add_argument(f"--{name}", required=True, help=help_text)
        return job

    def add_period_job(handler: Command) -> ArgumentParser:
        job = add_job(handler, **lake_inputs)
        job.add_argument(
            "--years",
            type=int,
            nargs="+",
            default=sorted({slice_.year for slice_ in BACKFILL_SLICES}),
        )
        job.add_argument("--quarter", type=int, choices=range(1, 5), default=1)
        job.add_argument(
            "--hub",
            default=HUB_MARKET.origin,
            help="the market's origin (default: %(default)s)",
        )
        job.add_argument(
            "--destinations", nargs="+", default=HUB_MARKET.destinations, metavar="CODE"
        )
        return job

    lake_inputs = {
        "flights": "the flights table as Parquet",
        "lake": "the folder of the CSV lake",
    }
    add_period_job(lake).add_argument(
        "--market-year", type=int, help="default: 2019 if exported, else the last year"
    )
    add_period_job(mart)
    add_job(export, **lake_inputs).add_argument(
        "--month", type=int, nargs=2, metavar=("YEAR", "MONTH")
    )
    add_job(refresh, lake=lake_inputs["lake"])
    files_parser = add_command(files)
    files_parser.add_argument("--lake", required=True, help=lake_inputs["lake"])
    files_parser.add_argument(
        "--prefix", default="", help="only paths that start like this"
    )
    add_job(show).add_argument("table", metavar="TABLE", help="<layer>.<table>")
    add_job(
        feed,
        feed="the folder of JSON and CSV files",
        travellers="the profile revisions as Parquet",
    )
    add_job(events, feed="the folder of JSON and CSV files")
    add_job(
        documents, stage="the folder of documents", claims="the claims table as Parquet"
    )

    query_parser = add_command(query)
    query_parser.add_argument(
        "query",
        choices=get_all_queries(),
        metavar="QUERY",
        help="a name that 'list' shows",
    )
    query_parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="a folder with <table>.parquet for each table",
    )
    subparsers.add_parser("list", help="Show the ready-made queries.")
    return parser
