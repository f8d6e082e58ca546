"""A stage is a landing directory whose files can be listed or read as CSV, text or whole documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from tarnhouse.functions.columns import to_utc_ntz
from tarnhouse.functions.paths import directory_of, file_name_of
from tarnhouse.functions.sql_text import SqlFunction, identifier, literal
from tarnhouse.sources.csv_dialect import CsvDialect
from tarnhouse.sources.csv_readers import build_csv_readers
from tarnhouse.sources.file_parts import (
    CONTINUATION_HEADER,
    continues_at,
    file_path_of,
    unescaped,
)
from tarnhouse.storage.filesystem import Folder
from tarnhouse.storage.scratch import new_shared_folder_path

# A stage restored from a lines table records line timestamps in this hidden table, since few storage systems allow
# setting a file's modification time. It has one row per part file (with a null line number) and one row for each line
# that is older than its part.
MANIFEST = "_manifest"
MANIFEST_COLUMNS = "stored_path STRING, line_no BIGINT, modified_at TIMESTAMP_NTZ"

_FILE_MODIFICATION_TIME = "_metadata.file_modification_time"


class Stage:
    """Files under a root directory, identified by their relative paths.

    The ``watch_`` methods return streams that process each path once, regardless of file age, and read at most
    ``gb_per_batch`` per micro-batch. Spark ignores empty files and names that start with ``_`` or ``.``.
    """

    def __init__(self, spark: SparkSession, root: str, gb_per_batch: int | None = 256):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.gb_per_batch = gb_per_batch

    @classmethod
    def scratch(cls, spark: SparkSession) -> Stage:
        """Create an empty stage in the session's shared directory."""
        stage = cls(spark, new_shared_folder_path(spark, "stage"))
        stage.folder.create()
        return stage

    @property
    def is_restored(self) -> bool:
        """Whether the stage was restored from a lines table. Only such stages use part markers and escapes in names."""
        return self.folder.exists(MANIFEST)

    @property
    def path_of(self) -> SqlFunction:
        """A SQL function that maps a stored path to its logical file or directory path."""
        return (
            file_path_of
            if self.is_restored
            else SqlFunction(lambda stored_path: stored_path)
        )

    @property
    def scanned_path(self) -> str:
        """The SQL expression for the stored path of a scanned row's source file."""
        return self._below_root(unescaped.sql("_metadata.file_path"))

    def stored_files(self, below: str = "") -> DataFrame:
        """Return ``stored_path, file_path, size_bytes, modified_at, _metadata`` for each stored file or part file."""
        files_df = self.spark.read.load(
            self._existing([below]), format="binaryFile", recursiveFileLookup=True
        )
        return files_df.withColumn(
            "stored_path", F.expr(self._below_root("path"))
        ).select(
            "stored_path",
            self.path_of("stored_path").alias("file_path"),
            F.col("length").alias("size_bytes"),
            to_utc_ntz(_FILE_MODIFICATION_TIME).alias("modified_at"),
            "_metadata",
        )

    def part_times(self) -> DataFrame:
        """Return the latest line timestamp of each restored ``stored_path`` as ``part_time``."""
        parts_df = self._manifest().filter("line_no IS NULL")
        return parts_df.groupBy("stored_path").agg(
            F.max("modified_at").alias("part_time")
        )

    def line_times(self) -> DataFrame:
        """Return ``line_time`` for lines older than their part file, keyed by ``stored_path`` and ``line_no``."""
        return (
            self._manifest()
            .filter("line_no IS NOT NULL")
            .withColumnRenamed("modified_at", "line_time")
        )

    def list_files(self, prefix: str = "") -> DataFrame:
        """List the files matching a path prefix, with stored size and modification time, without opening them."""
        header_bytes = F.when(F.isnull(self._part_start("stored_path")), 0).otherwise(
            len(CONTINUATION_HEADER)
        )
        return (
            self.stored_files(below=prefix.rpartition("/")[0])
            .filter(F.col("file_path").startswith(prefix))
            .join(self.part_times(), "stored_path", "left")
            .groupBy("file_path")
            .agg(
                F.sum(F.col("size_bytes") - header_bytes).alias("size_bytes"),
                F.max(F.coalesce("part_time", "modified_at")).alias("modified_at"),
            )
            .select(
                "file_path",
                directory_of("file_path").alias("directory"),
                file_name_of("file_path").alias("file_name"),
                "size_bytes",
                "modified_at",
            )
        )

    def read_csv(
        self,
        dialect: CsvDialect,
        schema: StructType,
        directories: Sequence[str] = ("",),
    ) -> DataFrame:
        """Read the CSV files under the given directories, applying the schema by position, and add ``file_path``."""
        string_columns = [
            field.name for field in schema if field.dataType == StringType()
        ]
        reader = self.spark.read.schema(schema).options(
            **dialect.read_options, recursiveFileLookup=True
        )
        records_df = reader.csv(self._existing(directories)).withColumn(
            "file_path", self.path_of(self.scanned_path)
        )
        return records_df.withColumns(
            {
                name: dialect.without_null_tokens(identifier(name))
                for name in string_columns
            }
        )

    def read_records(self, dialect: CsvDialect, num_fields: int) -> DataFrame:
        """Read all files as ``file_path`` and an untyped ``raw_fields`` array padded or truncated to ``num_fields``."""
        records_df = self._records(lambda: self.spark.read, dialect, num_fields).drop(
            "modified_at"
        )
        fields = F.col("raw_fields")
        null_tokens = list(dialect.null_tokens)
        # A separate check per field would generate a method too large for the JVM to compile.
        cleaned_fields = F.transform(
            fields, lambda field: F.when(~field.isin(null_tokens), field)
        )
        return records_df.selectExpr(
            "file_path", "array(* EXCEPT (file_path)) AS raw_fields"
        ).withColumn(
            "raw_fields",
            F.when(
                F.arrays_overlap(fields, F.lit(null_tokens)), cleaned_fields
            ).otherwise(fields),
        )

    def scan_text(self) -> DataFrame:
        """Read all files as lines with input split metadata, for use by :mod:`tarnhouse.sources.line_numbers`."""
        return self._with_split(
            self.spark.read.text(
                self.folder.uri, lineSep="\n", recursiveFileLookup=True
            )
        )

    def watch_text(self) -> DataFrame:
        """Stream lines with the same schema as :meth:`scan_text`."""
        return self._with_split(self._watcher().text(self.folder.uri, lineSep="\n"))

    def watch_csv(self, dialect: CsvDialect, num_fields: int) -> DataFrame:
        """Stream untyped records with the columns ``c1`` to ``c<num_fields>``, ``modified_at`` and ``file_path``."""
        return self._records(self._watcher, dialect, num_fields)

    def watch_parquet(self, schema: StructType | str) -> DataFrame:
        """Stream rows from the stage's Parquet files."""
        return self._watcher().schema(schema).parquet(self.folder.uri)

    def retire(self, key: str, value: str, archive: Stage) -> None:
        """Move every ``key=value`` partition directory, such as a past year, to the same path in the archive."""
        directory = F.regexp_extract(
            "stored_path", rf"(?s)^((?>.*?\Q{key}=\E)\Q{value}\E)/", 1
        )
        partitions_df = (
            self.stored_files()
            .select(directory.alias("directory"))
            .filter("directory <> ''")
            .distinct()
        )
        self.folder.move(
            {row.directory: row.directory for row in partitions_df.collect()},
            to=archive.folder,
        )

    def _watcher(self) -> DataStreamReader:
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        return (
            reader.option("maxBytesPerTrigger", self.gb_per_batch << 30)
            if self.gb_per_batch
            else reader
        )

    def _records(
        self,
        reader_factory: Callable[[], DataFrameReader | DataStreamReader],
        dialect: CsvDialect,
        num_fields: int,
    ) -> DataFrame:
        metadata = to_utc_ntz(_FILE_MODIFICATION_TIME).alias(
            "modified_at"
        ), self.path_of(self.scanned_path).alias("file_path")
        scans = (
            reader_factory()
            .load(
                self.folder.uri,
                reader.source,
                reader.columns,
                **reader.options,
                recursiveFileLookup=True,
            )
            .filter(f"{reader.takes} AND {reader.keeps}")
            .select(F.expr(reader.fields).alias("fields"), *metadata)
            for reader in build_csv_readers(dialect, num_fields)
        )
        return reduce(DataFrame.union, scans).select(
            "fields.*", "modified_at", "file_path"
        )

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_COLUMNS).parquet(
            *self._existing([MANIFEST])
        )

    @property
    def _part_start(self) -> SqlFunction:
        return (
            continues_at
            if self.is_restored
            else SqlFunction(lambda stored_path: "bigint(NULL)")
        )

    def _existing(self, directories: Sequence[str]) -> list[str]:
        return [
            self.folder / directory
            for directory in directories
            if self.folder.exists(directory)
        ]

    def _with_split(self, text_df: DataFrame) -> DataFrame:
        return text_df.withColumn("stored_path", F.expr(self.scanned_path)).select(
            "stored_path",
            self.path_of("stored_path").alias("file_path"),
            self._part_start("stored_path").alias("part_start"),
            F.col("_metadata.file_block_start").alias("split_start"),
            to_utc_ntz(_FILE_MODIFICATION_TIME).alias("file_time"),
            F.col("value").alias("line_text"),
        )

    def _below_root(self, uri_sql: str) -> str:
        # Data sources format the URI scheme differently (file:/ or file:///), so match the root without its scheme.
        root = f"/{self.folder.uri.partition(':')[2].lstrip('/')}/"
        return f"substring({uri_sql}, instr({uri_sql}, {literal(root)}) + {len(root)})"
