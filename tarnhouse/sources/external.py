"""Schema-on-read external tables that query CSV files in place."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tarnhouse.functions.paths import directory_of
from tarnhouse.functions.sql_text import identifier, literal
from tarnhouse.sources.csv_dialect import CsvDialect
from tarnhouse.sources.csv_readers import CsvReader, build_csv_readers
from tarnhouse.sources.layout import Layout
from tarnhouse.sources.stage import Stage
from tarnhouse.storage.lakehouse import Lakehouse, Partition

_FILE_COLUMNS = ("file_path", "directory", "size_bytes", "stored_at")
_KEY_IN_NAME = "_named"


class ExternalTables:
    """External tables that expose one stage of CSV files in several layouts.

    * ``raw.<name>_files`` lists the files as of the last refresh.
    * ``raw.<name>_records`` is a view of untyped records that unions one table per required reader. These tables
      have a catalog partition per directory, with values taken from its path keys, so partition pruning avoids
      even listing other directories. Partitions are registered by location rather than discovered by name, so
      ``month=2`` and ``month=02`` can coexist and an invalid ``year=FY20`` doesn't break queries. The rare files
      with a key in the file name use separate tables, whose keys are parsed from each file path.
    * ``conformed.<name>_<layout>`` casts the records to typed columns and adds ``file_path`` and ``directory``.
    * ``conformed.<name>_refused`` lists the files rejected by each layout.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        name: str,
        stage: Stage,
        dialect: CsvDialect,
        layouts: Sequence[Layout],
    ):
        self.house = lakehouse
        self.name = name
        self.stage = stage
        self.dialect = dialect
        self.layouts = list(layouts)
        self._keys = list(
            dict.fromkeys(key for layout in layouts for key in layout.path_keys)
        )
        self._partition_columns = [*(key.source for key in self._keys), "folder"]
        self._files = f"raw.{name}_files"
        self._records = f"raw.{name}_records"
        key_checks = [
            f"contains(_metadata.file_name, {literal(f'{key.name}=')})"
            for key in self._keys
        ]
        has_key_in_name = f"({' OR '.join(key_checks) or 'false'})"
        self._readers = [
            replace(
                reader,
                name=reader.name + suffix,
                takes=f"{reader.takes} AND {condition}",
            )
            for suffix, condition in (
                ("", f"NOT {has_key_in_name}"),
                (_KEY_IN_NAME, has_key_in_name),
            )
            for reader in build_csv_readers(
                dialect, max(layout.width for layout in layouts)
            )
        ]
        self._attached: set[str] = set()
        self._records_query = ""

    def table_name(self, layout: Layout) -> str:
        """Return the lakehouse table name for a layout."""
        return f"conformed.{self.name}_{layout.name}"

    def table(self, layout: Layout) -> DataFrame:
        """Return the typed rows from the files that a layout accepts, as of the last refresh."""
        return self.house.table(self.table_name(layout))

    def refused(self) -> DataFrame:
        """Return the rejected files as ``layout, file_path, reason``."""
        return self.house.table(f"conformed.{self.name}_refused")

    def files(self, layout: Layout) -> DataFrame:
        """Return the file listing with the layout's ``accepted`` flag and path key columns.

        A multipart file has one row per part, with that part's ``size_bytes`` and ``stored_at``.
        """
        key_exprs = (
            f"{key.sql(self.dialect)} AS {identifier(key.name)}"
            for key in layout.path_keys
        )
        files_df = self.house.table(self._files)
        return files_df.selectExpr(
            *_FILE_COLUMNS, f"{layout.accepts_file} AS accepted", *key_exprs
        )

    def define(self) -> ExternalTables:
        """Create or replace the tables and refresh them, without modifying the source files."""
        self._attached, self._records_query = set(), ""
        self.refresh()
        for layout in self.layouts:
            self.house.create_view(self.table_name(layout), self._typed_query(layout))
        self.house.create_view(
            f"conformed.{self.name}_refused",
            " UNION ".join(map(self._refusals, self.layouts)),
        )
        return self

    def refresh(self) -> None:
        """Sync the tables with the stage, picking up new files and added or deleted directories."""
        if not self.stage.folder.exists():
            raise FileNotFoundError(
                f"{self.stage.folder.uri} doesn't exist, and would read as an empty lake"
            )
        partitions_by_reader = self._list_files()
        active_readers = [
            reader for reader in self._readers if partitions_by_reader[reader.name]
        ] or self._readers[:1]
        for reader in active_readers:
            self._register(reader, partitions_by_reader[reader.name])
        if (
            query := " UNION ALL ".join(map(self._untyped_query, active_readers))
        ) != self._records_query:
            self.house.create_view(self._records, query)
            self._records_query = query

    def _list_files(self) -> dict[str, dict[str, Partition]]:
        """Save the file listing and return the partitions containing each reader's files, keyed by folder."""
        # The catalog rejects empty partition values, so folders get a leading and a trailing slash.
        folder = F.regexp_replace(F.concat(F.lit("/"), "stored_path"), r"[^/]*\z", "")
        files_df = self.stage.stored_files().select(
            "file_path",
            directory_of("file_path").alias("directory"),
            "size_bytes",
            F.col("modified_at").alias("stored_at"),
            folder.alias("folder"),
            *(key.read("file_path").alias(key.source) for key in self._keys),
            F.struct(
                *(F.expr(reader.takes).alias(reader.name) for reader in self._readers)
            ).alias("read_as"),
        )
        # Coalesce because Spark bases the task count on file sizes, even though a listing opens no files.
        files_df = files_df.coalesce(self.house.spark.sparkContext.defaultParallelism)
        partition = F.struct(
            *(key.read("directory").alias(key.source) for key in self._keys), "folder"
        )
        observation = Observation()
        reader_names = [reader.name for reader in self._readers]
        partition_aggs = (
            F.collect_set(F.when(F.col("read_as")[name], partition)).alias(name)
            for name in reader_names
        )
        self.house.save(self._files, files_df.observe(observation, *partition_aggs))
        return {
            name: {row.folder: row.asDict() for row in rows}
            for name, rows in observation.get.items()
        }

    def _register(self, reader: CsvReader, discovered: dict[str, Partition]) -> None:
        table, root, registered = self._table_of(reader), self.stage.folder.uri, {}
        if reader.name in self._attached:
            rows = self.house.spark.sql(
                f"SHOW PARTITIONS {self.house.sql_name(table)}"
            ).collect()
            registered = {
                partition["folder"]: partition
                for partition in (_parse_partition_name(name) for (name,) in rows)
            }
        else:
            keys_ddl = "".join(
                f"{key.source} {'BIGINT' if key.numeric else 'STRING'}, "
                for key in self._keys
            )
            schema = f"{reader.columns}, {keys_ddl}folder STRING"
            self.house.attach(
                table,
                root,
                schema,
                reader.source,
                reader.options,
                self._partition_columns,
            )
            self._attached.add(reader.name)
        self.house.drop_partitions(
            table,
            [registered[folder] for folder in registered.keys() - discovered.keys()],
        )
        new_folders = sorted(discovered.keys() - registered.keys())
        self.house.add_partitions(
            table, {root + folder: discovered[folder] for folder in new_folders}
        )
        self.house.refresh(table)

    def _table_of(self, reader: CsvReader) -> str:
        return f"{self._records}_{reader.name}"

    def _untyped_query(self, reader: CsvReader) -> str:
        file_path = self.stage.path_of.sql(self.stage.scanned_path)
        has_key_in_name = reader.name.endswith(_KEY_IN_NAME)
        keys_sql = "".join(
            f"{key.read.sql(file_path) if has_key_in_name else key.source} AS {key.source}, "
            for key in self._keys
        )
        return f"""
            SELECT fields.*, * EXCEPT (fields)
            FROM (SELECT {reader.fields} AS fields, {keys_sql}{file_path} AS file_path,
                         {self.stage.path_of.sql("substring(folder, 2, length(folder) - 2)")} AS directory
                  FROM {self.house.sql_name(self._table_of(reader))}
                  WHERE {reader.takes} AND {reader.keeps})"""

    def _typed_query(self, layout: Layout) -> str:
        return f"""
            SELECT {", ".join(layout.select_list(self.dialect))}, file_path, directory
            FROM {self.house.sql_name(self._records)}
            WHERE {layout.accepts_file}"""

    def _refusals(self, layout: Layout) -> str:
        numeric_keys = " and ".join(key.name for key in layout.path_keys if key.numeric)
        return f"""
            SELECT DISTINCT {literal(layout.name)} AS layout, file_path,
                            {literal(f"the path must give {numeric_keys} in digits")} AS reason
            FROM {self.house.sql_name(self._files)}
            WHERE NOT ({layout.accepts_file})"""


def _parse_partition_name(name: str) -> Partition:
    pairs = (pair.partition("=") for pair in name.split("/"))
    return {
        key: None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)
        for key, _, value in pairs
    }
