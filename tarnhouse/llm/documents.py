"""Shared helpers for document tables, whose ``doc_id`` and ``text`` columns may both contain nulls and duplicates."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.workspace import MAX_BROADCAST_BYTES
from tarnhouse.session import clone_session
from tarnhouse.storage.scratch import broadcast_if_small


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def limit_arrow_batch_size(df: DataFrame, max_bytes: int = 3 << 20) -> DataFrame:
    """Rebind the DataFrame to a cloned session that limits Arrow batches to about ``max_bytes``.

    By default a batch can reach 64 MB, and each task holds several off-heap copies of it.
    """
    session = clone_session(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes)}
    )
    # A union uses the session of its left side, which is empty here and is optimized out of the plan.
    return session.range(1).select().limit(0).unionByName(df, allowMissingColumns=True)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def is_held_out(modulus: int) -> Column:
    """Flag a deterministic holdout set: documents where the CRC-32 of the id string is divisible by ``modulus``."""
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(0)


def row_key(*extra_cols: str) -> Column:
    """Hash the id, text and extra columns into a join key that matches decisions to rows when ids are not unique."""
    column_hashes = [
        F.coalesce(F.sha2(F.col(name).cast("string"), 256), F.lit(""))
        for name in ("doc_id", *extra_cols)
    ]
    return F.unhex(
        F.sha2(F.concat_ws(",", *column_hashes, text_or_empty()), 256).substr(1, 32)
    )


def replicate_rows(
    documents: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Emit the requested number of copies of each document, which may be zero. All columns are preserved.

    ``decisions`` has ``key`` and ``copies`` columns, with one row per row of ``documents``. Rows with the same key are
    interchangeable: their total output count is the sum of their ``copies``. As long as the decisions are small enough
    to broadcast, text is shuffled only for duplicate keys.
    """
    copy_counts = broadcast_if_small(
        decisions.groupBy("key")
        .agg(
            F.expr("sum(copies) DIV count(*) AS each"),
            F.expr("sum(copies) % count(*) AS extra"),
        )
        .filter("each + extra > 0"),
        max_bytes=MAX_BROADCAST_BYTES,
    )
    joined = documents.select(key.alias("key"), F.struct("*").alias("row")).join(
        copy_counts, "key"
    )
    rows_with_counts = joined.selectExpr("row", "each AS copies")
    if not copy_counts.filter("extra > 0").isEmpty():
        rows_with_counts = rows_with_counts.union(
            joined.filter("extra > 0").dropDuplicates(["key"]).select("row", "extra")
        )
    return rows_with_counts.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")
