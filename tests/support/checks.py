"""Test helpers for inspecting results and query plans, and for injecting failures."""

import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from itertools import count
from unittest import mock

import pytest

from tarnhouse import Lakehouse


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    records = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def to_multiset(records):
    """Return a multiset of rows for order-independent comparison, rounding floats to nine significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(normalize, records))


def get_physical_plan(df):
    """Return the physical plan as text. After an action on the same DataFrame, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def reopen_lakehouse(lakehouse):
    """Simulate an application restart by reopening the lakehouse with its files intact and no catalog entries."""
    for database in lakehouse.spark.catalog.listDatabases(f"{lakehouse.name}_*"):
        for table in lakehouse.spark.sql(f"SHOW VIEWS IN {database.name}").collect():
            lakehouse.spark.sql(f"DROP VIEW {database.name}.{table.viewName}")
        for table in lakehouse.spark.sql(f"SHOW TABLES IN {database.name}").collect():
            lakehouse.spark.sql(f"DROP TABLE {database.name}.{table.tableName}")
    return Lakehouse(lakehouse.spark, lakehouse.root.uri, lakehouse.name)


@contextmanager
def stopped_at(owner, method, call_no=1):
    """Inject a failure into call number `call_no` of a method, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call_no:
            raise OSError("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
