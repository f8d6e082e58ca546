"""Helpers for extracting file path components, including ``key=value`` partition segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.columns import ColumnOrName
from tarnhouse.functions.sql_text import literal


def file_name_of(path: ColumnOrName) -> Column:
    """Return the file name: the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def directory_of(path: ColumnOrName) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name_of(path)) - 1)


def path_key_sql(path: str, key: str, numeric: bool = False) -> str:
    """Build the SQL expression for :func:`path_key` or, if ``numeric``, for non-strict :func:`path_number`."""
    value_sql = f"regexp_extract({path}, {literal(rf'\Q{key}=\E([^/]*)')}, 1)"
    return (
        rf"CAST(regexp_substr({value_sql}, r'^\d{{1,9}}\z') AS BIGINT)"
        if numeric
        else value_sql
    )


def path_key(path: str, key: str) -> Column:
    """Extract the partition value between the first ``key=`` and the next slash, or an empty string if absent."""
    return F.expr(path_key_sql(path, key))


def path_number(path: str, key: str, strict: bool = False) -> Column:
    """Parse a partition value of one to nine digits. Other values return null or, if ``strict``, fail the query."""
    number = F.expr(path_key_sql(path, key, numeric=True))
    if not strict:
        return number
    return F.coalesce(
        number, F.raise_error(F.concat(F.lit(f"bad {key} in path "), path))
    )
