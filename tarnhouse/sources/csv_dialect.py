"""CSV dialect definition shared by exports, external tables and line-by-line loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import prevent_filter_pushdown
from tarnhouse.functions.sql_text import (
    SqlFunction,
    literal,
    format_literals,
    build_string_schema,
)

IS_RECORD = "line_no <> 1 AND trim(line_text) <> ''"
"""Predicate that selects the CSV records in a lines table, excluding headers and blank lines."""

_MAX_PARSER_FIELDS = 1 << 16
# Spark's default formats truncate timestamps to milliseconds.
_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def field_names(num_fields: int) -> list[str]:
    """Return the positional field names of an untyped record: ``c1`` to ``c<num_fields>``."""
    return [f"c{position}" for position in range(1, num_fields + 1)]


@dataclass(frozen=True)
class CsvDialect:
    """A CSV format with a header line and optional quoting, where a quote is escaped by doubling it.

    Spaces and backslashes are preserved. Missing fields are null and extra fields are ignored. Compression is
    inferred from the file extension. ``multi_line`` allows line breaks inside quotes but makes files unsplittable,
    so enable it only when needed, or use ``multi_line_names`` to enable it only for matching file names. Other
    files are split across tasks if they are larger than ``split_above_bytes``.
    """

    delimiter: str = ","
    quote: str = '"'
    line_end: str = "\n"
    # Strings that are read as null, whether quoted or not.
    null_tokens: tuple[str, ...] = ("\\N", "NULL", "")
    multi_line: bool = False
    multi_line_names: str | None = None
    split_above_bytes: int = 256 << 20

    @property
    def read_options(self) -> dict[str, str]:
        """Spark CSV reader options for this dialect."""
        return {
            **self._line_options,
            "header": "true",
            "lineSep": self.line_end,
            "multiLine": str(self.multi_line),
        }

    @property
    def write_options(self) -> dict[str, str]:
        """Spark CSV writer options for this dialect, with compression disabled."""
        return {
            **self._syntax,
            **_TIMESTAMP_FORMATS,
            "header": "true",
            "lineSep": self.line_end,
            "compression": "none",
        }

    @property
    def without_null_tokens(self) -> SqlFunction:
        """SQL function that converts null tokens to null. Spark's CSV reader supports only one null token."""
        tokens = format_literals(self.null_tokens)
        return SqlFunction(
            lambda field: (
                f"CASE WHEN {field} NOT IN ({tokens}) THEN {field} END"
                if tokens
                else field
            )
        )

    def splitter(self, names: Sequence[str]) -> SqlFunction:
        """Return a SQL function that parses a line's leading fields into a struct of strings with the given names.

        Null tokens are left as strings.
        """
        delimiter = _escape_regex_char(self.delimiter)
        leading_fields_pattern = literal(
            f"^(?:(?:{self._quoted_field})?[^{delimiter}]*+{delimiter}?){{{len(names)}}}"
        )
        from_csv_args = f"{literal(build_string_schema(names))}, map({format_literals(chain.from_iterable(self._line_options.items()))})"

        def parse_line(line: str) -> str:
            # If a line is long enough to exceed the parser's column limit, drop its extra fields first.
            truncated = f"regexp_extract({line}, {leading_fields_pattern}, 0)"
            return f"from_csv(if(octet_length({line}) < {_MAX_PARSER_FIELDS}, {line}, {truncated}), {from_csv_args})"

        return SqlFunction(parse_line)

    def split_records(self, lines_df: DataFrame, num_fields: int) -> DataFrame:
        """Parse a lines table's records, adding ``c1`` to ``c<num_fields>``. Null tokens are left as strings."""
        fields = prevent_filter_pushdown(
            self.splitter(field_names(num_fields))("line_text")
        )
        return (
            lines_df.filter(IS_RECORD)
            .withColumn("fields", fields)
            .select(*lines_df.columns, "fields.*")
        )

    def width_of(self, line_col: str) -> Column:
        """Count the fields in a CSV line."""
        without_quoted_fields = F.regexp_replace(line_col, self._quoted_field, "")
        return (
            F.length(without_quoted_fields)
            - F.length(F.replace(without_quoted_fields, F.lit(self.delimiter)))
            + 1
        )

    @property
    def _quoted_field(self) -> str:
        delimiter = _escape_regex_char(self.delimiter)
        quote = _escape_regex_char(self.quote)
        return f"{quote}(?<![^{delimiter}]{quote})[^{quote}]*(?:{quote}{quote}[^{quote}]*)*+{quote}"

    @property
    def _syntax(self) -> dict[str, str]:
        return {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    @property
    def _line_options(self) -> dict[str, str]:
        return {
            **self._syntax,
            "mode": "PERMISSIVE",
            "maxColumns": str(_MAX_PARSER_FIELDS),
        }


def _escape_regex_char(character: str) -> str:
    """Hex-escape a character so it matches literally anywhere in a regular expression."""
    return rf"\x{{{ord(character):x}}}"
