"""Manage the tables and views of the three lakehouse layers in the Spark catalog."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.functions.sql_text import identifier, format_identifiers, literal
from tarnhouse.storage.filesystem import Folder
from tarnhouse.storage.scratch import new_shared_folder_path

LAYERS = ("raw", "conformed", "modeled")

Partition = Mapping[str, str | int | None]

# Holds a saved table's schema and partition columns. Written to the table directory once the save completes.
_TABLE_METADATA_FILE = "_table.json"


class Lakehouse:
    """Layers of ingested (``raw``), typed and cleaned (``conformed``) and reporting (``modeled``) data.

    Jobs refer to objects by names like ``"conformed.events"``, which maps to ``<name>_conformed.events`` in the
    catalog and ``<root>/conformed/events`` in storage. Reopening a root resumes from the previous run's state and
    registers its saved tables in the catalog, with or without a metastore.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "tarnhouse"):
        self.spark = spark
        self.name = name
        self.root = Folder(spark, root)
        self._open_layers: set[str] = set()
        self._attach_saved()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the session's shared directory."""
        return cls(
            spark,
            new_shared_folder_path(spark, "house"),
            f"scratch_{uuid.uuid4().hex[:12]}",
        )

    def sql_name(self, name: str) -> str:
        """Return an object's qualified catalog name, creating the layer's database on first use."""
        layer, _, table = name.partition(".")
        if layer not in LAYERS or not table.isidentifier():
            raise ValueError(
                f"expected <layer>.<table> with a layer among {LAYERS}, not {name!r}"
            )
        database = identifier(f"{self.name}_{layer}")
        if layer not in self._open_layers:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(self.root / layer)}"
            )
            self._open_layers.add(layer)
        return f"{database}.{identifier(table)}"

    def location(self, name: str) -> str:
        """Return a table's storage location."""
        return self.root / name.replace(".", "/")

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept alongside the tables because it is only valid with them."""
        return self.root / f"checkpoints/{stream_name}"

    def table(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.sql_name(name))

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Save a DataFrame as a Parquet table, overwriting any existing one, and return the saved table."""
        df.write.saveAsTable(
            self.sql_name(name),
            format="parquet",
            mode="overwrite",
            partitionBy=list(partition_by) or None,
            path=self.location(name),
            partitionOverwriteMode="static",
        )
        metadata_json = json.dumps([df.schema.toNullable().toDDL(), list(partition_by)])
        self.root.write_text(
            f"{name.replace('.', '/')}/{_TABLE_METADATA_FILE}", metadata_json
        )
        return self.table(name)

    def create_view(self, name: str, query: str, columns: Sequence[str] = ()) -> None:
        """Create or replace a view, optionally with explicit column names."""
        column_list = f"({format_identifiers(columns)})" if columns else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(name)} {column_list} AS {query}"
        )

    def attach(
        self,
        name: str,
        location: str,
        schema_ddl: str | None = None,
        using: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create or replace an external table over the files at ``location``. ``schema_ddl`` is a DDL column list."""
        clauses = [f"({schema_ddl}) USING {using}" if schema_ddl else f"USING {using}"]
        if options:
            clauses.append(
                f"OPTIONS ({', '.join(f'{key} {literal(value)}' for key, value in options.items())})"
            )
        if partition_by:
            clauses.append(f"PARTITIONED BY ({format_identifiers(partition_by)})")
        clauses.append(f"LOCATION {literal(Folder(self.spark, location).uri)}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(name)}")
        self.spark.sql(f"CREATE TABLE {self.sql_name(name)} {' '.join(clauses)}")

    def add_partitions(self, name: str, partitions: Mapping[str, Partition]) -> None:
        """Register partitions of an external table, given a mapping from location to partition values."""
        if partitions:
            specs = (
                f"{_format_partition_spec(values)} LOCATION {literal(location)}"
                for location, values in partitions.items()
            )
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(name)} ADD IF NOT EXISTS {' '.join(specs)}"
            )

    def drop_partitions(self, name: str, partitions: Sequence[Partition]) -> None:
        """Drop partitions from an external table without deleting their files."""
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(name)} DROP IF EXISTS {', '.join(map(_format_partition_spec, partitions))}"
            )

    def refresh(self, name: str) -> None:
        """Invalidate a table's cached file listing."""
        self.spark.catalog.refreshTable(self.sql_name(name))

    def _attach_saved(self) -> None:
        for metadata_path in self.root.glob(
            f"{{{','.join(LAYERS)}}}/*/{_TABLE_METADATA_FILE}"
        ):
            name = ".".join(metadata_path.split("/")[:2])
            if not self.spark.catalog.tableExists(self.sql_name(name)):
                schema_ddl, partition_by = json.loads(
                    self.root.read_text(metadata_path)
                )
                self.attach(
                    name, self.location(name), schema_ddl, partition_by=partition_by
                )
                if partition_by:
                    self.spark.catalog.recoverPartitions(self.sql_name(name))


def _format_partition_spec(partition: Partition) -> str:
    return f"PARTITION ({', '.join(f'{identifier(key)} = {literal(value)}' for key, value in partition.items())})"
