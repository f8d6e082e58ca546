"""General helpers for column expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def prevent_filter_pushdown(expression: Column) -> Column:
    """Prevent an expensive expression, such as a parse, from being re-evaluated in downstream filters.

    Spark pushes a filter below a projection by inlining the projected expression into each predicate. It
    can't do that with the output of a generator.
    """
    return F.explode(F.array(expression))


def total_amount(amount: ColumnOrName) -> Column:
    """Return the exact sum of amounts as ``decimal(18,2)``, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(18,2)")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )
