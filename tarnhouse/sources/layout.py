"""Layouts define the typed columns of a lake's CSV files and map each to a record field or a path partition key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tarnhouse.functions.paths import path_key_sql
from tarnhouse.functions.sql_text import SqlFunction, identifier
from tarnhouse.sources.csv_dialect import CsvDialect
from tarnhouse.sources.stage import Stage


@dataclass(frozen=True)
class Field:
    """A column read from a 1-based position in the record. ``cast`` is a function such as ``lenient_int``."""

    name: str
    position: int
    cast: SqlFunction | None = None

    @property
    def source(self) -> str:
        """The name of the source column in the untyped records."""
        return f"c{self.position}"

    def sql(self, dialect: CsvDialect) -> str:
        """Return the SQL expression for this column."""
        # Skip null token handling when no token contains a digit, since the cast already returns null for those.
        if self.cast and not any(
            character.isdigit() for token in dialect.null_tokens for character in token
        ):
            return self.cast.sql(self.source)
        cleaned_sql = dialect.without_null_tokens.sql(self.source)
        return self.cast.sql(cleaned_sql) if self.cast else cleaned_sql


@dataclass(frozen=True)
class PartitionKey:
    """A column read from a ``name=value`` directory. Files with an invalid numeric key are rejected."""

    name: str
    numeric: bool = False

    @property
    def source(self) -> str:
        """The name of the source column in the untyped records."""
        return f"path_{self.name}"

    @property
    def read(self) -> SqlFunction:
        """Extract the key's value from a path. Empty strings become null, as the catalog rejects them in partitions."""
        if self.numeric:
            return SqlFunction(lambda path: path_key_sql(path, self.name, numeric=True))
        return SqlFunction(lambda path: f"nullif({path_key_sql(path, self.name)}, '')")

    def sql(self, dialect: CsvDialect) -> str:
        """Return the SQL expression for this column."""
        return self.source if self.numeric else f"coalesce({self.source}, '')"


@dataclass(frozen=True)
class Layout:
    """A named mapping from CSV fields and partition keys to typed columns."""

    name: str
    columns: tuple[Field | PartitionKey, ...]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def fields(self) -> list[Field]:
        return [column for column in self.columns if isinstance(column, Field)]

    @property
    def path_keys(self) -> list[PartitionKey]:
        return [column for column in self.columns if isinstance(column, PartitionKey)]

    @property
    def width(self) -> int:
        """The number of fields a record needs to populate every column."""
        return max(field.position for field in self.fields)

    @property
    def accepts_file(self) -> str:
        """A SQL predicate on the ``path_<key>`` columns that matches the files this layout can read."""
        return (
            " AND ".join(
                f"{key.source} IS NOT NULL" for key in self.path_keys if key.numeric
            )
            or "true"
        )

    def partitioned(self, name: str, *keys: PartitionKey) -> Layout:
        """Return a copy of this layout in which the given partition keys replace the columns of the same name."""
        replacements = {key.name: key for key in keys}
        return Layout(
            name,
            tuple(replacements.get(column.name, column) for column in self.columns),
        )

    def select_list(self, dialect: CsvDialect) -> list[str]:
        """Return the SELECT expressions that derive the columns from ``c1...`` and ``path_<key>``."""
        return [
            f"{column.sql(dialect)} AS {identifier(column.name)}"
            for column in self.columns
        ]

    def accepted(self, df: DataFrame) -> DataFrame:
        """Add the ``path_<key>`` columns and filter to rows whose ``file_path`` is valid for this layout."""
        return df.withColumns(
            {key.source: key.read("file_path") for key in self.path_keys}
        ).filter(self.accepts_file)

    def read_lines(self, lines_df: DataFrame, dialect: CsvDialect) -> DataFrame:
        """Parse a batch or streaming DataFrame of lines, appending the typed columns to the input columns."""
        records_df = dialect.split_records(self.accepted(lines_df), self.width)
        return records_df.selectExpr(
            *map(identifier, lines_df.columns), *self.select_list(dialect)
        )

    def watch(self, stage: Stage, dialect: CsvDialect) -> DataFrame:
        """Stream the files arriving on a stage, returning ``file_path, modified_at`` and the typed columns."""
        records_df = self.accepted(stage.watch_csv(dialect, self.width))
        return records_df.selectExpr(
            "file_path", "modified_at", *self.select_list(dialect)
        )
