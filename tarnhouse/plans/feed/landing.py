"""Raw layer of the event feed: unmodified records with their source file and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tarnhouse.functions.columns import prevent_filter_pushdown
from tarnhouse.functions.json_nodes import parse_json_line, scalar, whole_object
from tarnhouse.functions.sql_text import format_identifiers
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.csv_dialect import CsvDialect
from tarnhouse.sources.line_numbers import (
    NUMBERED_LINES_SQL,
    compute_split_offsets,
    with_row_ids,
)
from tarnhouse.sources.stage import Stage
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.scratch import WorkingFolder, broadcast_if_small
from tarnhouse.storage.tables import AppendTable

RAW_RECORDS = "raw.feed"
RAW_JSON = "raw.feed_json"
RAW_CSV = "raw.feed_csv"
_LANDED = "raw.feed_records"
_SPLITS = "raw.feed_splits"
_LINE_TIMES = "raw.feed_line_times"

FEED_DIALECT = CsvDialect()
# CSV fields in positional order. These are also the top-level keys of a JSON record.
FEED_FIELDS = (
    "event_id",
    "version",
    "ts",
    "traveller_no",
    "event_type",
    "value",
    "note",
)
SOURCE_COLUMNS = ("file_path", "line_no", "modified_at")

IS_CSV = "endswith(file_path, '.csv')"
IS_JSON = f"NOT {IS_CSV}"
_FILE_FORMAT = f"if({IS_CSV}, 'csv', 'json')"
_IS_RECORD = f"trim(raw_text) <> '' AND ({IS_JSON} OR line_no <> 1)"


def record_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and CSV headers, and return the remaining lines as ``raw_text``."""
    return (
        lines.withColumnRenamed("line_text", "raw_text")
        .filter(_IS_RECORD)
        .select(*SOURCE_COLUMNS, "raw_text")
    )


def raw_records(lines: DataFrame, with_props: bool = False) -> DataFrame:
    """Parse CSV and JSON records in a single scan, keeping their fields as raw strings.

    A JSON line that is not exactly one object is flagged as ``malformed`` and has null fields. ``with_props`` also
    keeps the nested ``props`` of JSON records, as a JSON node.
    """
    return _parse_records(record_lines(lines), ["props"] if with_props else [])


def _parse_records(lines: DataFrame, nested_keys: list[str]) -> DataFrame:
    parsed = F.struct(
        F.when(F.expr(IS_CSV), FEED_DIALECT.splitter(FEED_FIELDS)("raw_text")).alias(
            "csv"
        ),
        F.when(
            F.expr(IS_JSON), parse_json_line("raw_text", [*FEED_FIELDS, *nested_keys])
        ).alias("json"),
    )
    fields = (
        F.coalesce(
            scalar(f"object.{field}"),
            FEED_DIALECT.without_null_tokens(f"parsed.csv.{field}"),
        ).alias(field)
        for field in FEED_FIELDS
    )
    return (
        lines.withColumn("parsed", prevent_filter_pushdown(parsed))
        .withColumn("object", whole_object("parsed.json"))
        .select(
            *lines.columns,
            F.expr(_FILE_FORMAT).alias("file_format"),
            F.expr(f"{IS_JSON} AND object IS NULL").alias("malformed"),
            *fields,
            *(f"object.{key}" for key in nested_keys),
        )
    )


def land_feed(lakehouse: Lakehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the raw layer with the records parsed from ``lines``, and return them.

    The ``raw.feed`` view exposes all records. ``raw.feed_json`` and ``raw.feed_csv`` each read one format's partition.
    """
    lakehouse.save(_LANDED, raw_records(lines), partition_by=["file_format"])
    return _define_views(lakehouse, f"SELECT * FROM {lakehouse.sql_name(_LANDED)}")


def land_folder(lakehouse: Lakehouse, stage: Stage) -> DataFrame:
    """Ingest a stage's files like :func:`land_feed`. Lines are written once, and the views derive the line numbers."""
    scan = with_row_ids(stage.scan_text()).withColumnRenamed("line_text", "raw_text")
    landed = lakehouse.save(
        _LANDED, _parse_records(scan, []), partition_by=["file_format"]
    )
    run_in_parallel(
        lakehouse.spark,
        lambda: lakehouse.save(_SPLITS, compute_split_offsets(landed, stage)),
        lambda: lakehouse.save(_LINE_TIMES, stage.line_times()),
    )
    lines_table, splits_table, times_table = map(
        lakehouse.sql_name, (_LANDED, _SPLITS, _LINE_TIMES)
    )
    numbered_sql = NUMBERED_LINES_SQL.format(
        lines=lines_table, splits=splits_table, times=times_table
    )
    return _define_views(
        lakehouse, f"SELECT * FROM ({numbered_sql}) WHERE {_IS_RECORD}"
    )


def _define_views(lakehouse: Lakehouse, records_sql: str) -> DataFrame:
    lakehouse.create_view(RAW_RECORDS, records_sql)
    for view, file_format, columns in (
        (RAW_JSON, "json", [*SOURCE_COLUMNS, "raw_text", "malformed"]),
        (RAW_CSV, "csv", ["file_path", "line_no", *FEED_FIELDS]),
    ):
        select_sql = f"SELECT {format_identifiers(columns)} FROM {lakehouse.sql_name(RAW_RECORDS)}"
        lakehouse.create_view(view, f"{select_sql} WHERE file_format = '{file_format}'")
    return lakehouse.table(RAW_RECORDS)


class IncrementalLanding:
    """Idempotent loader that appends each feed file to ``raw.feed_loads`` once. Files are identified by path.

    ``raw.feed_load_history`` records which run loaded each file. It is written last, so if a run fails before then,
    the retry reuses its run number and overwrites whatever it had appended.
    """

    def __init__(self, lakehouse: Lakehouse):
        self.house = lakehouse
        self.records = AppendTable(lakehouse, "raw.feed_loads")
        self._history = AppendTable(lakehouse, "raw.feed_load_history")

    def history(self) -> DataFrame:
        """Return one row per loaded file, including files with no records."""
        loads = self._history.read().withColumnRenamed("batch_no", "run_no")
        return loads.select(
            "file_path",
            "run_no",
            "file_format",
            "rows_loaded",
            "rows_malformed",
            "first_bad_line",
        )

    def run(self, lines: DataFrame) -> int:
        """Load the files that have not been loaded yet, and return their count."""
        run_no = self._history.next_batch
        observation = Observation()
        files = lines.select("file_path").distinct()
        if self._history.batches:
            files = files.join(self._history.read(), "file_path", "left_anti")
        with WorkingFolder(self.house.spark, "new-files") as folder:
            files = broadcast_if_small(
                files.observe(observation, F.count("*").alias("n_files")), folder.uri
            )
            new_lines = (
                lines.join(files, "file_path", "left_semi")
                if observation.get["n_files"]
                else lines.limit(0)
            )
            self.records.append(run_no, raw_records(new_lines))
            self._history.append(
                run_no, _load_summary(files, self.records.batch(run_no))
            )
        return observation.get["n_files"]


def _load_summary(files: DataFrame, records: DataFrame) -> DataFrame:
    return (
        files.unionByName(records, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.expr(_FILE_FORMAT).alias("file_format"),
            F.count("line_no").alias("rows_loaded"),
            F.count_if("malformed").alias("rows_malformed"),
            F.min(F.when(F.col("malformed"), F.col("line_no"))).alias("first_bad_line"),
        )
    )
