"""Task execution history for a job, also used to skip completed tasks when a run restarts."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from tarnhouse.storage.filesystem import Folder
from tarnhouse.storage.lakehouse import Lakehouse

_LOG_SCHEMA = (
    "run_no BIGINT, task_no BIGINT, task_name STRING, rows_in BIGINT, rows_out BIGINT, "
    "started_at TIMESTAMP, ended_at TIMESTAMP"
)


class RowCounts(NamedTuple):
    """Input and output row counts for a task."""

    rows_in: int
    rows_out: int


class TaskLog:
    """A table with one row per completed task. Each row is a small JSON file, written without running a Spark job."""

    def __init__(self, lakehouse: Lakehouse, name: str):
        self.house = lakehouse
        self.name = name
        self._folder = Folder(lakehouse.spark, lakehouse.location(name))
        self._folder.create()
        lakehouse.attach(name, self._folder.uri, _LOG_SCHEMA, using="json")

    def read(self) -> DataFrame:
        return self.house.table(self.name)

    def counts(self, run_no: int, task_no: int) -> RowCounts | None:
        """Return a task's logged row counts, or ``None`` if it has not completed in the given run."""
        if not self._folder.exists(entry_path := _entry_file_name(run_no, task_no)):
            return None
        entry = json.loads(self._folder.read_text(entry_path))
        return RowCounts(entry["rows_in"], entry["rows_out"])

    def run_once(
        self, run_no: int, task_no: int, task_name: str, task: Callable[[], RowCounts]
    ) -> RowCounts:
        """Run a task and log it on success. If it already completed in this run, return its logged counts instead."""
        if logged_counts := self.counts(run_no, task_no):
            return logged_counts
        started_at = datetime.now(UTC)
        counts = task()
        entry = {
            "run_no": run_no,
            "task_no": task_no,
            "task_name": task_name,
            **counts._asdict(),
            "started_at": started_at.isoformat(),
            "ended_at": datetime.now(UTC).isoformat(),
        }
        self._folder.write_text(_entry_file_name(run_no, task_no), json.dumps(entry))
        self.house.refresh(self.name)
        return counts


def _entry_file_name(run_no: int, task_no: int) -> str:
    return f"run-{run_no}-task-{task_no}.json"
