"""Helpers for normalizing codes and labels and for parsing plain text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.columns import ColumnOrName


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def clean_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a code, such as an airport code, returning null if it is empty."""
    return F.upper(trim_to_null(text))


def clean_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a label, such as an event type, returning null if it is empty."""
    return F.lower(trim_to_null(text))


def split_lines(text: ColumnOrName) -> Column:
    """Split text into an array of lines, including empty ones."""
    return F.split(text, "\n")


def words_of(text: ColumnOrName) -> Column:
    """Tokenize text into an array of lowercase words, where a word is a maximal run of letters."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0), lambda word: F.lower(word)
    )


def _label_pattern(label: str) -> str:
    # Match case-insensitively, with line feed as the only line terminator.
    return rf"(?imd)^ *+\Q{label}\E *+:(.*)"


def has_label(text: ColumnOrName, label: str) -> Column:
    """Check whether the text contains a line of the form ``label: value``."""
    return F.rlike(text, F.lit(_label_pattern(label)))


def extract_label_value(text: ColumnOrName, label: str) -> Column:
    """Extract the trimmed value of the first ``label: value`` line, or null if it is missing or empty."""
    return trim_to_null(F.regexp_extract(text, _label_pattern(label), 1))
