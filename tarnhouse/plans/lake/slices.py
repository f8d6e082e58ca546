"""Monthly partitions (slices) of the flight lake and their directory and file naming conventions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.sql_text import format_literals

# Templates for a slice's directory and file name prefix. Both take (year, quarter, month).
DIRECTORY_FORMAT = "year=%d/quarter=Q%d/month=%d"
FILE_PREFIX_FORMAT = "%dQ%d_M%d_OTP_"
# Replaces Spark's default "part" in the name of every exported file. Only these files contain multiline
# fields.
EXPORT_MARKER = "export"

HAS_VALID_SLICE = "(CASE WHEN year >= 0 AND month BETWEEN 1 AND 12 THEN quarter = (month + 2) DIV 3 END) IS TRUE"
"""SQL predicate: true if ``year``, ``quarter`` and ``month`` identify a valid slice, otherwise false (never null)."""


def month_to_quarter(month: int) -> int:
    return (month + 2) // 3


@dataclass(frozen=True, order=True)
class Slice:
    """A monthly partition of flights, identified by the ``year``, ``quarter`` and ``month`` columns."""

    year: int
    quarter: int
    month: int

    def __post_init__(self) -> None:
        if not all(
            isinstance(value, int) for value in (self.year, self.quarter, self.month)
        ):
            raise TypeError(f"year, quarter and month must be integers: {self}")
        if (
            self.year < 0
            or not 1 <= self.month <= 12
            or self.quarter != month_to_quarter(self.month)
        ):
            raise ValueError(
                f"there is no month {self.month} in quarter {self.quarter} of year {self.year}"
            )

    @classmethod
    def of_month(cls, year: int, month: int) -> Slice:
        return cls(year, month_to_quarter(month), month)

    @property
    def directory(self) -> str:
        return DIRECTORY_FORMAT % (self.year, self.quarter, self.month)

    @property
    def file_prefix(self) -> str:
        return FILE_PREFIX_FORMAT % (self.year, self.quarter, self.month)

    def path_for(self, part_file: str) -> str:
        """Return the lake path for a part file, prepending the slice's directory and file prefix."""
        return f"{self.directory}/{self.file_prefix}{part_file}"


def get_quarter_slices(years: Iterable[int], quarter: int) -> list[Slice]:
    """Return the quarter's three monthly slices for each year."""
    return [
        Slice(year, quarter, month)
        for year in years
        for month in range(3 * quarter - 2, 3 * quarter + 1)
    ]


BACKFILL_SLICES = tuple(get_quarter_slices(range(2018, 2022), 1))


def build_slice_filter(slices: Sequence[Slice]) -> Column:
    """Build a filter for rows in any of the slices. The year and month IN lists enable Parquet predicate pushdown."""
    if not slices:
        return F.lit(False)
    years = format_literals(sorted({slice_.year for slice_ in slices}))
    months = format_literals(sorted({slice_.month for slice_ in slices}))
    slice_keys = ", ".join(
        f"array({slice_.year}L, {slice_.quarter}L, {slice_.month}L)"
        for slice_ in slices
    )
    return F.expr(
        f"year IN ({years}) AND month IN ({months}) AND array(year, quarter, month) IN ({slice_keys})"
    )


def create_slices_df(spark: SparkSession, slices: Sequence[Slice]) -> DataFrame:
    """Return one ``year, quarter, month, directory`` row per slice, with the quarter in path format (e.g. ``Q1``)."""
    rows_sql = ", ".join(
        f"({format_literals((slice_.year, f'Q{slice_.quarter}', slice_.month, slice_.directory))})"
        for slice_ in slices
    )
    row_type = "STRUCT<year BIGINT, quarter STRING, month BIGINT, directory STRING>"
    return spark.sql(f"SELECT inline(CAST(array({rows_sql}) AS ARRAY<{row_type}>))")
