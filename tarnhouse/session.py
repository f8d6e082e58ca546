"""SparkSession setup and session-level utilities for jobs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also run on any existing session."""
    builder = SparkSession.builder.appName("tarnhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the config to a new session and apply ``settings`` there, so they don't affect other query plans."""
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items() - initial_conf.items():
        # The config can include application-level settings passed after startup, which can't be set at runtime.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so they don't need to be installed on the executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
