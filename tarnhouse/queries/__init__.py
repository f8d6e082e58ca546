"""Ready-made runs of the jobs on a folder of source tables.

Each query is a function of a session and that folder, and returns a DataFrame. Whatever it stores goes to a new
scratch lakehouse in the session's shared folder. Queries of incremental jobs split a table at a point in time and
hand the job one part after the other, as a scheduler would have.

Beside each module, ``<module>_sql`` states the same results in DuckDB's SQL, computed straight from the tables. The
tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("exports", "lake", "flights", "feed", "documents")


def get_all_queries() -> dict[str, Query]:
    """Every query by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
