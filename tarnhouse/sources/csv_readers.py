"""Spark reader configurations for each kind of CSV file.

When it parses fields itself, Spark's CSV reader fails on lines with too many fields and drops tab-only lines. For
single-line records, the readers therefore only skip the header and leave field parsing to the dialect.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from tarnhouse.functions.sql_text import (
    format_identifiers,
    literal,
    build_string_schema,
)
from tarnhouse.sources.csv_dialect import CsvDialect, field_names

# Use Unicode noncharacters as the delimiter and quote, so each line is read as a single field.
_SINGLE_FIELD_OPTIONS = {
    "sep": chr(0xFDD0),
    "quote": chr(0xFDD1),
    "escape": chr(0xFDD1),
    "header": "true",
}


@dataclass(frozen=True)
class CsvReader:
    """A Spark file source with its options, schema, and SQL expressions for filtering and parsing rows.

    ``takes`` is a file filter on ``_metadata``, so excluded files are never opened. ``keeps`` is a row filter, and
    ``fields`` converts each row to a struct of ``c1``, ``c2`` and so on.
    """

    name: str
    source: str
    options: dict[str, str]
    columns: str
    takes: str
    keeps: str
    fields: str


def build_csv_readers(dialect: CsvDialect, num_fields: int) -> list[CsvReader]:
    """Build readers for the dialect that together return every record exactly once."""
    names = field_names(num_fields)
    pattern = dialect.multi_line_names
    is_multi_line = (
        f"_metadata.file_name RLIKE {literal(pattern)}" if pattern else "false"
    )
    multi_line_reader = CsvReader(
        "multi_line",
        "csv",
        replace(dialect, multi_line=True).read_options,
        build_string_schema(names),
        takes="true" if dialect.multi_line else is_multi_line,
        keeps="true",
        fields=f"struct({format_identifiers(names)})",
    )
    if dialect.multi_line:
        return [multi_line_reader]

    is_large = f"_metadata.file_size > {dialect.split_above_bytes}"
    whole_file_reader = CsvReader(
        "whole",
        "csv",
        {**_SINGLE_FIELD_OPTIONS, "lineSep": dialect.line_end, "multiLine": "true"},
        "value STRING",
        takes=f"NOT ({is_multi_line} OR {is_large})",
        keeps="trim(value) <> ''",
        # The explode blocks predicate pushdown, which would parse the line again for each field filter.
        fields=f"explode(array({dialect.splitter(names).sql('value')}))",
    )
    # Only the unsplittable multiLine mode keeps tab-only lines. For large files, recover them with the text source.
    split_reader = replace(
        whole_file_reader,
        name="split",
        options={**whole_file_reader.options, "multiLine": "false"},
        takes=f"NOT {is_multi_line} AND {is_large}",
    )
    tab_line_reader = replace(
        split_reader,
        name="tabs",
        source="text",
        options={"lineSep": dialect.line_end},
        keeps=rf"ascii(value) <= 32 AND value RLIKE r'^[\x00-\x20]*\z' AND {whole_file_reader.keeps}",
    )
    return [
        whole_file_reader,
        split_reader,
        tab_line_reader,
        *([multi_line_reader] if dialect.multi_line_names else []),
    ]
