"""Serialize numeric columns into compressed chunks stored as Spark rows.

A corpus has nearly as many distinct trigrams as words, so one Spark row per trigram would be several times the size of
the text. Instead, each task shuffles its data as one compressed chunk per shard, at about five bytes per n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

Columns = Sequence[np.ndarray]

CHUNK_SCHEMA = "shard LONG, chunk BINARY"
EMPTY_CHUNKS = pa.schema({"shard": pa.int64(), "chunk": pa.binary()}).empty_table()

_FLOAT_TYPE_CODE = 0


def pack_columns(columns: Columns) -> bytes:
    """Compress columns of floats or non-negative integers. Integers are split into byte planes before compression."""
    widths = [
        (
            _FLOAT_TYPE_CODE
            if column.dtype.kind == "f"
            else int(column.max(initial=0)).bit_length() // 8 + 1
        )
        for column in columns
    ]
    size = sum(len(column) * (width or 8) for column, width in zip(columns, widths))
    stream = zstandard.ZstdCompressor(level=1).compressobj(size)
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        planes = (
            np.ascontiguousarray(column, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
            if width
            else [column]
        )
        for plane in planes:
            parts += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def unpack_columns(chunk: bytes) -> list[np.ndarray]:
    widths, columns = chunk[1 : 1 + chunk[0]], []
    data = np.frombuffer(zstandard.decompress(chunk[1 + chunk[0] :]), np.uint8)
    n_rows = len(data) // sum(width or 8 for width in widths)
    for width in widths:
        column_bytes, data = np.split(data, [n_rows * (width or 8)])
        columns.append(
            np.zeros(n_rows, "<i8") if width else column_bytes.view(np.float64)
        )
        for byte in range(width):
            columns[-1].view(np.uint8)[byte::8] = column_bytes[
                byte * n_rows : (byte + 1) * n_rows
            ]
    return columns


def partition_by_shard(columns: Columns, shards: np.ndarray) -> pa.Table:
    """Partition rows into one chunk per shard, preserving row order within each shard."""
    sorted_columns = take(columns, stable_argsort(shards))
    shard_ids, sizes = np.unique_counts(shards)
    chunks = [
        pack_columns(take(sorted_columns, slice(end - size, end)))
        for size, end in zip(sizes, np.cumsum(sizes))
    ]
    return pa.table([shard_ids, chunks], schema=EMPTY_CHUNKS.schema)


def concat_chunks(chunks: Iterable[pa.Scalar]) -> list[np.ndarray]:
    """Unpack the chunks and concatenate their rows. Returns an empty list if there are no chunks."""
    return [
        np.concatenate(parts)
        for parts in zip(*(unpack_columns(chunk.as_py()) for chunk in chunks))
    ]


def take(columns: Columns, rows: np.ndarray | slice) -> list[np.ndarray]:
    return [column[rows] for column in columns]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable sort order of non-negative integers, several times faster than a stable ``argsort``."""
    index_bits = len(values).bit_length()
    return (
        np.sort(values << index_bits | np.arange(len(values))) & (1 << index_bits) - 1
    )


def distinct(keys: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows, grouped by their first column, and each input row's index into them."""
    unique_keys, group_ids = np.unique(_encode_row_keys(keys), return_inverse=True)
    representative_rows = np.empty(len(unique_keys), np.int64)
    representative_rows[group_ids] = np.arange(len(group_ids))
    return take(keys, representative_rows), group_ids


def sum_by(keys: Columns, *values: np.ndarray) -> list[np.ndarray]:
    """Group by ``keys`` and return the key columns followed by the sums of each value column."""
    unique_keys, group_ids = distinct(keys)
    return [
        *unique_keys,
        *(np.bincount(group_ids, column).astype(column.dtype) for column in values),
    ]


def look_up(
    table: Columns, keys: Columns, defaults: Sequence[float]
) -> list[np.ndarray]:
    """Match ``keys`` against the table's leading columns and return its other columns, or ``defaults`` if unmatched."""
    if not table:
        return [np.full(len(keys[0]), default) for default in defaults]
    table_keys, query_keys = np.split(
        _encode_row_keys([np.concatenate(pair) for pair in zip(table, keys)]),
        [len(table[0])],
    )
    sort_order = np.argsort(table_keys)
    rows = sort_order[
        np.minimum(
            np.searchsorted(table_keys[sort_order], query_keys), len(table_keys) - 1
        )
    ]
    is_match = table_keys[rows] == query_keys
    return [
        np.where(is_match, column[rows], default)
        for column, default in zip(table[len(keys) :], defaults)
    ]


def _encode_row_keys(columns: Columns) -> np.ndarray:
    """Encode each row as a collision-free mixed-radix integer key. Prefixes that would overflow are factorized."""
    keys = columns[0].copy()
    bases = [int(column.max(initial=0)) + 1 for column in columns]
    for digit in range(1, len(columns)):
        limit = (1 << 62) // math.prod(bases[digit:])
        overflow_rows = np.flatnonzero(keys >= limit)
        keys[overflow_rows] = limit + pd.factorize(keys[overflow_rows])[0]
        keys *= bases[digit]
        keys += columns[digit]
    return keys
