import gzip
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tarnhouse.sources.csv_dialect import CsvDialect
from tarnhouse.sources.line_archive import restore_files, split_by_file_time
from tarnhouse.sources.line_numbers import numbered_lines
from tarnhouse.sources.stage import Stage
from tests.support.checks import to_multiset, rows, session_settings
from tests.support.tables import (
    DEFAULT_MODIFIED_AT,
    make_df,
    make_line_rows,
    lines,
    write_external_files,
)

DIALECT = CsvDialect()
# Maps each CSV line to its field count and first three fields.
EXPECTED_CSV_RECORDS = {
    "1,\\N,NULL": (3, ["1", None, None]),
    '2,"",': (3, ["2", None, None]),
    '3,"NULL","a,b"': (3, ["3", None, "a,b"]),
    "4": (1, ["4", None, None]),
    "5,a,b,c,d": (5, ["5", "a", "b"]),
    '6,"x"",y"," p "': (3, ["6", 'x",y', " p "]),
    "#7,null, NULL": (3, ["#7", "null", " NULL"]),
    '8,"a\\",é😀\\': (3, ["8", "a\\", "é😀\\"]),
    ",,": (3, [None, None, None]),
    "a,b,c": (3, ["a", "b", "c"]),
}
EDGE_CASE_PATHS = [
    "top.csv",
    "a b/é+%41 [x]{y}*?#.csv",
    "_hidden/.dot.csv.gz",
    "10:30/x@@line-2",
    "../outside.csv",
    "not_packed.CSV.GZ",
    "/not//packed.bz2",
]


def read_staged_lines(stage):
    with numbered_lines(stage) as numbered:
        return rows(numbered)


@pytest.mark.parametrize("path", ["plain.csv", "packed.csv.gz"])
def test_read_records_parses_files_with_dialect(spark, stage, path):
    restore_files(
        lines(
            spark,
            {
                path: ["a,b,c", "", *EXPECTED_CSV_RECORDS, "  "],
                "header_only.csv": ["a,b,c"],
            },
        ),
        stage,
    )

    actual = stage.read_records(DIALECT, 3).collect()

    assert to_multiset(actual) == to_multiset(
        (path, fields) for _, fields in EXPECTED_CSV_RECORDS.values()
    )


def test_split_records_matches_file_parsing(spark):
    records = DIALECT.split_records(
        lines(spark, {"a.csv": ["a,b,c", "", *EXPECTED_CSV_RECORDS]}), 3
    )
    fields = F.array(*map(DIALECT.without_null_tokens, ["c1", "c2", "c3"]))

    actual = records.select(
        "line_text", DIALECT.width_of("line_text"), fields
    ).collect()

    assert {
        text: (n_fields, values) for text, n_fields, values in actual
    } == EXPECTED_CSV_RECORDS


def test_split_records_preserves_leading_fields_of_very_wide_line(spark):
    commas = "," * 100_000
    records = DIALECT.split_records(
        lines(spark, {"a.csv": ["header", f'1,"""{commas}",3{commas}']}), 3
    )

    assert rows(records, "c1", "c2", "c3") == [("1", f'"{commas}', "3")]


def test_read_records_supports_custom_dialect(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"a;b\r\n'x;''y';-\r\nNULL;z\r\n")
    dialect = CsvDialect(delimiter=";", quote="'", line_end="\r\n", null_tokens=("-",))

    records = Stage(spark, str(tmp_path)).read_records(dialect, 2)

    assert rows(records, "raw_fields") == [(["NULL", "z"],), (["x;'y", None],)]


def test_restore_files_writes_exact_content(spark, stage):
    restore_files(
        lines(spark, {"d/a.csv": ["é", ""], "d/b.csv.gz": ["x"]}).orderBy(
            F.desc("line_no")
        ),
        stage,
    )

    root = Path(stage.folder.uri.removeprefix("file:"))
    assert (root / "d/a.csv").read_bytes() == "é\n\n".encode()
    assert gzip.decompress((root / "d/b.csv.gz").read_bytes()) == b"x\n"


def test_multipart_files_with_edge_case_paths_are_read_as_single_files(spark, stage):
    files = {path: ["header", *map(str, range(2, 11))] for path in EDGE_CASE_PATHS}

    restore_files(lines(spark, files), stage, lines_per_part=4)

    assert stage.stored_files().count() == 3 * len(files)
    assert read_staged_lines(stage) == sorted(make_line_rows(files))
    assert dict(
        stage.read_records(DIALECT, 1).groupBy("file_path").count().collect()
    ) == dict.fromkeys(files, 9)
    assert rows(stage.list_files("a b/é")) == [
        (EDGE_CASE_PATHS[1], "a b", EDGE_CASE_PATHS[1][4:], 26, DEFAULT_MODIFIED_AT)
    ]
    assert stage.list_files("nowhere/").isEmpty()


def test_only_line_one_is_treated_as_header(spark, stage):
    blank_header_rows = make_line_rows({"a.csv": [" ", "kept"]})
    missing_header_rows = make_line_rows({"b.csv": ["lost", "kept"]})[1:]

    restore_files(
        make_df(spark, "lake_lines", blank_header_rows + missing_header_rows), stage
    )

    assert rows(stage.read_records(DIALECT, 1)) == [
        ("a.csv", ["kept"]),
        ("b.csv", ["kept"]),
    ]


def test_lines_are_numbered_across_input_splits(spark, stage):
    files = {
        "long.json": [f"line {i}" * (i % 7) for i in range(500)],
        "short.json": ["x"],
    }
    restore_files(lines(spark, files), stage)

    split_size_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(spark, {split_size_key: "1000"}), numbered_lines(
        stage
    ) as numbered:
        assert rows(numbered) == sorted(make_line_rows(files))
        # Simulate the change in split size that executor loss causes.
        with session_settings(spark, {split_size_key: "3000"}):
            assert rows(numbered.select("*")) == sorted(make_line_rows(files))


def test_file_modification_time_is_latest_line_timestamp(spark, stage):
    later = datetime(2021, 6, 1)
    lake_lines = make_df(
        spark,
        "lake_lines",
        [
            ("a", 1, DEFAULT_MODIFIED_AT, "x"),
            ("a", 2, later, "y"),
            ("b", 1, DEFAULT_MODIFIED_AT, "z"),
        ],
    )

    before_cutoff, since_cutoff = split_by_file_time(lake_lines, date(2021, 6, 1))
    restore_files(since_cutoff, stage)

    assert rows(before_cutoff, "file_path") == [("b",)]
    assert read_staged_lines(stage) == [
        ("a", 1, DEFAULT_MODIFIED_AT, "x"),
        ("a", 2, later, "y"),
    ]
    assert rows(stage.list_files(), "file_path", "size_bytes", "modified_at") == [
        ("a", 4, later)
    ]


def test_restore_files_preserves_line_numbers_and_alternating_timestamps(spark, stage):
    line_rows = [
        ("a", line_no, datetime(2021, 1 + line_no % 2, 1), str(line_no))
        for line_no in range(1, 7)
    ]

    restore_files(make_df(spark, "lake_lines", line_rows), stage, lines_per_part=4)

    assert read_staged_lines(stage) == line_rows


def test_restore_files_does_not_split_file_below_part_size(spark, stage):
    restore_files(lines(spark, {"a.csv": ["x"] * 5000}), stage)

    assert rows(stage.stored_files(), "stored_path") == [("a.csv",)]


def test_external_file_names_are_preserved(stage):
    names = ["a@@-b.csv", "c.csv@@line-5"]
    write_external_files(stage, dict.fromkeys(names, ["header", "x"]))

    assert rows(stage.list_files(), "file_path", "size_bytes", "modified_at") == [
        (n, 9, DEFAULT_MODIFIED_AT) for n in names
    ]
    assert rows(stage.read_records(DIALECT, 1)) == [(name, ["x"]) for name in names]
    assert read_staged_lines(stage) == make_line_rows(
        dict.fromkeys(names, ["header", "x"])
    )
