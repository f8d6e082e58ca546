"""Data quality audits for issues that permissive readers would hide. Each takes a DataFrame of the lake's lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.columns import prevent_filter_pushdown
from tarnhouse.functions.paths import directory_of, path_key, path_number
from tarnhouse.operators.newest import get_earliest_per_key
from tarnhouse.plans.lake.layouts import FINE, FLAT, LAKE_DIALECT
from tarnhouse.plans.lake.slices import DIRECTORY_FORMAT, FILE_PREFIX_FORMAT
from tarnhouse.sources.csv_dialect import IS_RECORD, CsvDialect
from tarnhouse.sources.layout import Layout
from tarnhouse.storage.scratch import WorkingFolder, broadcast_if_small, materialize


def line_hash() -> Column:
    """Return a line's SHA-256 digest, which is shuffled instead of the line because it is an eighth of the size."""
    return F.unhex(F.sha2("line_text", 256))


def audit_files(
    lines: DataFrame, layout: Layout = FLAT, dialect: CsvDialect = LAKE_DIALECT
) -> DataFrame:
    """Count blank lines, repeated headers and records with too few or too many fields in each file.

    Lines are pre-aggregated by field count and by which of the lake's distinct headers they match, if any. Even the
    largest file then has only a few rows to compare with its own header.
    """
    is_non_blank = F.trim("line_text") != ""
    headers = (
        lines.filter("line_no = 1")
        .filter(is_non_blank)
        .select(F.col("line_text").alias("header"))
        .distinct()
    )
    line_counts = (
        lines.join(
            broadcast_if_small(headers), F.col("line_text") == F.col("header"), "left"
        )
        .groupBy(
            "file_path",
            F.expr("line_no = 1").alias("is_first"),
            F.when(is_non_blank, dialect.width_of("line_text"))
            .cast("bigint")
            .alias("width"),
            "header",
        )
        .count()
    )

    def get_first_line_value(column: str) -> Column:
        return F.max(F.when(F.col("is_first"), F.col(column))).over(
            Window.partitionBy("file_path")
        )

    def count_lines(condition: str) -> Column:
        return F.sum(F.expr(f"if(NOT is_first AND {condition}, count, 0)"))

    return (
        line_counts.withColumns(
            {
                "header_width": get_first_line_value("width"),
                "own_header": get_first_line_value("header"),
            }
        )
        .groupBy("file_path", "header_width")
        .agg(
            count_lines("width IS NOT NULL").alias("n_records"),
            count_lines("width IS NULL").alias("n_blank"),
            count_lines("width < header_width").alias("n_short"),
            count_lines("width > header_width").alias("n_long"),
            count_lines(f"width < {layout.width}").alias("n_incomplete"),
            count_lines("header = own_header").alias("n_repeated_headers"),
        )
    )


def audit_casts(
    lines: DataFrame, layout: Layout = FLAT, dialect: CsvDialect = LAKE_DIALECT
) -> DataFrame:
    """Find raw values that a lenient cast changes or converts to null. Each distinct value is cast only once."""
    fields = [field for field in layout.fields if field.cast]
    casts = (
        F.when(
            F.col("column_name") == field.name, field.cast("raw_text").cast("string")
        )
        for field in fields
    )
    return (
        dialect.split_records(lines, layout.width)
        .select(*(F.col(field.source).alias(field.name) for field in fields))
        .unpivot([], None, "column_name", "raw_text")
        .filter(dialect.without_null_tokens("raw_text").isNotNull())
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("n_rows"))
        .select(
            "column_name",
            "raw_text",
            prevent_filter_pushdown(F.coalesce(*casts)).alias("typed_text"),
            "n_rows",
        )
        .filter("typed_text IS DISTINCT FROM raw_text")
    )


def check_partition_paths(files: DataFrame, strict: bool = False) -> DataFrame:
    """Validate the year, quarter and month in each ``file_path``, and report the expected directory and file prefix.

    With ``strict``, a non-numeric year or month fails the query instead of being reported.
    """
    raw_values = {
        f"{key}_text": path_key("file_path", key)
        for key in ("year", "quarter", "month")
    }
    parsed_values = {
        key: path_number("file_path", key, strict) for key in ("year", "month")
    }
    status = F.expr("""
        CASE WHEN year IS NULL THEN 'bad_year'
             WHEN month IS NULL THEN 'bad_month'
             WHEN quarter IS NULL THEN 'no_such_month'
             WHEN quarter_text NOT IN ('Q1', 'Q2', 'Q3', 'Q4') THEN 'bad_quarter'
             WHEN quarter_text <> concat('Q', quarter) THEN 'wrong_quarter'
             WHEN startswith(year_text, '0') OR startswith(month_text, '0') THEN 'padded'
             ELSE 'ok' END""")

    def format_expected_name(name_format: str) -> Column:
        name = F.format_string(name_format, "year", "quarter", "month")
        return F.when(F.isnotnull("year") & F.isnotnull("quarter"), name)

    return (
        files.select("file_path")
        .distinct()
        .withColumns(raw_values | parsed_values)
        .withColumn(
            "quarter", F.when(F.col("month").between(1, 12), F.ceil(F.col("month") / 3))
        )
        .select(
            "file_path",
            *raw_values,
            status.alias("status"),
            format_expected_name(DIRECTORY_FORMAT).alias("proper_directory"),
            format_expected_name(FILE_PREFIX_FORMAT).alias("proper_prefix"),
        )
    )


def find_misfiled_rows(lines: DataFrame) -> DataFrame:
    """Count records whose year, quarter or month differs from their partition path, making the layouts inconsistent."""
    record_period_cols = ["body_year", "body_quarter", "body_month"]
    period_layout = Layout("calendar", FLAT.columns[:3])
    counts = (
        period_layout.read_lines(lines, LAKE_DIALECT)
        .groupBy("file_path", *period_layout.column_names)
        .count()
    )
    return (
        FINE.accepted(counts.toDF("file_path", *record_period_cols, "n_rows"))
        .filter(
            "body_year <> path_year OR body_month <> path_month "
            "OR concat('Q', body_quarter) <> coalesce(path_quarter, '')"
        )
        .groupBy(directory_of("file_path").alias("directory"), *record_period_cols)
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_files"))
    )


def find_overlapping_files(lines: DataFrame) -> DataFrame:
    """Count each file's duplicate records, grouped by the file that holds the original, which may be the same file.

    Among identical lines, the original is the one written first. Duplicates are counted per file before any shuffle,
    and each count is joined only to the original, never to the other duplicates.
    """
    with WorkingFolder(lines.sparkSession, "copies") as folder:
        hash_counts = (
            lines.filter(IS_RECORD)
            .groupBy("file_path", line_hash().alias("digest"))
            .agg(
                F.count("*").alias("n_copies"),
                F.min("modified_at").alias("modified_at"),
            )
        )
        copies = materialize(hash_counts, folder / "copies")
        duplicate_hashes = (
            get_earliest_per_key(
                copies,
                ["digest"],
                ["modified_at", "file_path"],
                n_all=F.sum("n_copies"),
            )
            .filter("n_all > 1")
            .select("digest", F.col("file_path").alias("original_path"))
        )
        # Materialize so that Spark has accurate size statistics and can split a skewed join (one line in many files).
        originals = materialize(duplicate_hashes, folder / "originals")
        record_counts = copies.groupBy("file_path").agg(
            F.sum("n_copies").alias("n_records")
        )
        return materialize(
            copies.join(originals, "digest")
            .groupBy("file_path", "original_path")
            .agg(
                F.sum(F.expr("n_copies - int(file_path = original_path)")).alias(
                    "n_surplus"
                )
            )
            .filter("n_surplus > 0")
            .join(record_counts, "file_path")
            .selectExpr(
                "file_path",
                "original_path",
                "n_surplus",
                "n_surplus / n_records AS share_of_file",
            )
        )
