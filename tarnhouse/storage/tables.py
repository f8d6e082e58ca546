"""Parquet tables that incremental jobs can update safely.

Plain Parquet has no ``MERGE``, and overwriting a table with data derived from it loses data if the job fails midway.
Each change is therefore written to its own directory and committed with a marker file. A job that fails before the
commit leaves the table unchanged, and its retry overwrites the uncommitted directory. Each table supports one writer
at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.functions.sql_text import identifier, literal
from tarnhouse.storage.filesystem import Folder
from tarnhouse.storage.lakehouse import Lakehouse


class AppendTable:
    """A table appended to in numbered batches. Reusing a number overwrites that batch, so retries are idempotent."""

    def __init__(self, lakehouse: Lakehouse, name: str):
        self.house = lakehouse
        self.name = name
        self._folder = Folder(lakehouse.spark, lakehouse.location(name))
        self.batches = self.marked("_COMMITTED")
        if self.batches:
            self._attach(
                lakehouse.spark.read.parquet(self._location(self.batches[-1])).schema
            )
            self._publish(self.batches)

    @property
    def next_batch(self) -> int:
        return max(self.batches, default=0) + 1

    def marked(self, marker: str) -> list[int]:
        """Return the sorted numbers of the batches that have the given marker file."""
        marker_paths = self._folder.glob(f"batch_no=*/{marker}")
        return sorted(
            int(path.partition("/")[0].removeprefix("batch_no="))
            for path in marker_paths
        )

    def append(
        self, batch_no: int, df: DataFrame, extra_markers: Sequence[str] = ()
    ) -> None:
        """Write a batch and any extra marker files, then commit it and register its partition."""
        df.write.mode("overwrite").parquet(self._location(batch_no))
        for marker in (*extra_markers, "_COMMITTED"):
            self._folder.touch(f"batch_no={batch_no}/{marker}")
        if not self.batches:
            self._attach(df.schema)
        self._publish([batch_no])
        self.batches = sorted({*self.batches, batch_no})

    def read(self) -> DataFrame:
        """Return all committed rows with their ``batch_no``."""
        return self.house.table(self.name)

    def batch(self, batch_no: int) -> DataFrame:
        """Return the rows of one batch."""
        return self.read().filter(F.col("batch_no") == batch_no).drop("batch_no")

    def _location(self, batch_no: int) -> str:
        return self._folder / f"batch_no={batch_no}"

    def _attach(self, schema: StructType) -> None:
        schema_ddl = f"{schema.toNullable().toDDL()}, batch_no BIGINT"
        self.house.attach(
            self.name, self._folder.uri, schema_ddl, partition_by=["batch_no"]
        )

    def _publish(self, batches: Sequence[int]) -> None:
        self.house.add_partitions(
            self.name,
            {self._location(batch_no): {"batch_no": batch_no} for batch_no in batches},
        )


class KeyedTable:
    """A large merge-on-read table with one row per non-null key. Updates write only the changed rows.

    Changes are appended to ``<name>_changes``, and the view ``<name>`` returns the latest row for each key, with its
    batch number as ``changed_in``. Every ``compact_after`` batches, the table is compacted into a new base snapshot to
    keep reads fast; batches before that snapshot are never read again.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        name: str,
        key_columns: Sequence[str],
        compact_after: int = 32,
    ):
        self.house = lakehouse
        self.name = name
        self.keys = list(key_columns)
        self._compact_after = compact_after
        self._log = AppendTable(lakehouse, f"{name}_changes")
        base_batch_no = max(
            set(self._log.marked("_BASE")) & set(self._log.batches), default=0
        )
        self._live = [
            batch_no for batch_no in self._log.batches if batch_no >= base_batch_no
        ]
        if self._live:
            self._define_view()

    @property
    def exists(self) -> bool:
        return bool(self._live)

    @property
    def last_batch(self) -> int:
        """The number of the last applied batch, or 0 if there is none."""
        return self._log.next_batch - 1

    def batch_before(self, batch_no: int) -> int:
        """Return the preceding batch number, or 0 if there is none or compaction has superseded it."""
        return max((number for number in self._live if number < batch_no), default=0)

    def read(self) -> DataFrame:
        return self.house.table(self.name)

    def rows_for(
        self, keys_df: DataFrame, key_filter: Column | str = "true"
    ) -> DataFrame:
        """Return the current rows for the given keys, considering only stored rows that match ``key_filter``.

        The change log is filtered to these keys before versions are compared, so if ``keys_df`` is broadcast, only
        matching rows are shuffled. Each key has at most ``compact_after`` versions.
        """
        last_batch = F.max("batch_no").over(Window.partitionBy(*self.keys))
        versions_df = self._versions(keys_df, key_filter).withColumn(
            "last_batch", last_batch
        )
        return versions_df.filter("batch_no = last_batch AND NOT deleted").drop(
            "last_batch", "batch_no", "deleted"
        )

    def values_around(
        self, batch_no: int, keys_df: DataFrame, column: str
    ) -> DataFrame:
        """Return each given key's column value ``before`` (as of ``batch_before``, or null) and ``after`` a batch."""
        batch_col = F.col("batch_no")
        before = F.max_by(column, F.when(batch_col < batch_no, batch_col))
        after = F.max_by(column, batch_col)
        versions_df = self._versions(keys_df, batch_col <= batch_no)
        return versions_df.groupBy(*self.keys).agg(
            before.alias("before"), after.alias("after")
        )

    def changes(self, batch_no: int) -> DataFrame:
        """Return the rows upserted by a batch, excluding deletions."""
        upserts_df = self._log.batch(batch_no).filter(
            f"changed_in = {batch_no} AND NOT deleted"
        )
        return upserts_df.drop("changed_in", "deleted")

    def apply(
        self, batch_no: int, upserts_df: DataFrame, deletions: DataFrame | None = None
    ) -> None:
        """Apply a batch of upserts and deletions. Keys must be unique across both inputs."""
        if batch_no <= self.last_batch:
            raise ValueError(
                f"{self.name} is at batch {self.last_batch} and can't take batch {batch_no}"
            )
        batch_df = upserts_df.withColumn("deleted", F.lit(False))
        if deletions is not None:
            tombstones_df = deletions.select(*self.keys, F.lit(True).alias("deleted"))
            batch_df = batch_df.unionByName(tombstones_df, allowMissingColumns=True)
        batch_df = batch_df.withColumn("changed_in", F.lit(batch_no).cast("bigint"))

        is_base = not self._live or len(self._live) >= self._compact_after
        if is_base and self._live:
            unchanged_df = self.read().join(batch_df, self.keys, "left_anti")
            batch_df = batch_df.unionByName(
                unchanged_df.withColumn("deleted", F.lit(False))
            )
        self._log.append(batch_no, batch_df, ["_BASE"] if is_base else [])
        self._live = [batch_no] if is_base else [*self._live, batch_no]
        if len(self._live) <= 2:
            self._define_view()

    def _versions(self, keys_df: DataFrame, predicate: Column | str) -> DataFrame:
        log_df = (
            self._log.read()
            .filter(F.col("batch_no") >= self._live[0])
            .filter(predicate)
        )
        return log_df.join(keys_df, self.keys, "left_semi")

    def _define_view(self) -> None:
        log_table = self.house.sql_name(self._log.name)
        base_batch_no = self._live[0]
        if len(self._live) == 1:
            source = f"{log_table} AS stored WHERE stored.batch_no = {base_batch_no}"
        else:
            # The anti join reads only keys from later batches. While those are few, the base needs no shuffle or sort.
            join_condition = " AND ".join(
                f"newer.{key} = stored.{key}" for key in map(identifier, self.keys)
            )
            source = f"""
                {log_table} AS stored
                ANTI JOIN {log_table} AS newer ON {join_condition} AND newer.batch_no > stored.batch_no AND newer.batch_no > {base_batch_no}
                WHERE stored.batch_no >= {base_batch_no}"""
        self.house.create_view(
            self.name,
            f"SELECT * EXCEPT (deleted, batch_no) FROM {source} AND NOT stored.deleted",
        )


class VersionedTable:
    """A table, such as a materialized aggregate, that is fully replaced by data derived from its current version.

    Versions rotate through three directories, which bounds storage and lets queries on the previous version finish.
    """

    _SLOTS = 3

    def __init__(self, lakehouse: Lakehouse, name: str):
        self.house = lakehouse
        self.name = name
        self._folder = Folder(lakehouse.spark, lakehouse.location(name))
        markers = [
            path.removeprefix("slot-").split("/_VERSION_")
            for path in self._folder.glob("slot-*/_VERSION_*")
        ]
        self.version, self._slot = max(
            ((int(version), int(slot)) for slot, version in markers), default=(0, -1)
        )
        if self.exists:
            lakehouse.attach(name, self._folder / f"slot-{self._slot}")

    @property
    def exists(self) -> bool:
        return self.version > 0

    def read(self) -> DataFrame:
        return self.house.table(self.name)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``, as the given version or the next one. Versions start at 1."""
        version = self.version + 1 if version is None else version
        if version <= self.version:
            raise ValueError(
                f"{self.name} is at version {self.version} and can't go to version {version}"
            )
        slot = (self._slot + 1) % self._SLOTS
        location = self._folder / f"slot-{slot}"
        df.write.mode("overwrite").parquet(location)
        self._folder.touch(f"slot-{slot}/_VERSION_{version}")
        if self.exists:
            self.house.spark.sql(
                f"ALTER TABLE {self.house.sql_name(self.name)} SET LOCATION {literal(location)}"
            )
        else:
            self.house.attach(self.name, location, df.schema.toNullable().toDDL())
        self.version, self._slot = version, slot
