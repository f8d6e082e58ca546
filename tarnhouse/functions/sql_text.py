"""Helpers for building SQL strings where Spark requires them: schemas, table DDL and view definitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import update_wrapper

from pyspark.sql import Column
from pyspark.sql import functions as F


class SqlFunction:
    """Decorator that makes a SQL expression builder usable in both DataFrames and views.

    ``lenient_int("c43")`` takes a column name and returns a ``Column``; ``lenient_int.sql("c43")`` returns SQL text.
    """

    def __init__(self, sql: Callable[[str], str]):
        self.sql = sql
        update_wrapper(self, sql)

    def __call__(self, column: str) -> Column:
        return F.expr(self.sql(column))


def literal(value: str | int | None) -> str:
    """Format a Python value as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    # Escape the brace because Spark applies ${...} variable substitution even inside string literals.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        + "'"
    )


def format_literals(values: Iterable[str | int | None]) -> str:
    """Format values as comma-separated literals for an ``IN (...)`` clause."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> str:
    """Quote a column, table or database name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def format_identifiers(names: Iterable[str]) -> str:
    """Format names as a select list of quoted identifiers."""
    return ", ".join(map(identifier, names))


def build_string_schema(names: Iterable[str]) -> str:
    """Build a DDL schema that declares every column as ``STRING``."""
    return ", ".join(f"{identifier(name)} STRING" for name in names)
