"""Pack documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Documents longer than a sequence are split into pieces. The pieces are assigned round-robin to fixed-size groups, and
each group is independently partitioned into windows of nearly equal length. That step uses only the piece lengths;
token ids are written once and are not moved.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.documents import select_id_and_text, limit_arrow_batch_size
from tarnhouse.llm.ordering import with_row_index, with_exclusive_prefix_sums
from tarnhouse.llm.tokenizing import BlockTokenizer
from tarnhouse.llm.words import iter_blocks, positions_within_runs
from tarnhouse.llm.workspace import MAX_BROADCAST_BYTES, Workspace
from tarnhouse.storage.scratch import broadcast_if_small

_PIECE_SCHEMA = (
    "doc_id LONG, start LONG, length LONG, doc_tokens LONG, token_ids BINARY"
)
_PLACEMENT_SCHEMA = (
    "piece LONG, group LONG, skipped LONG, taken LONG, window LONG, offset LONG"
)


class ItemSlice(NamedTuple):
    """A contiguous slice of an item, possibly the whole item."""

    item: int
    start: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    group_size: int = 2048,
    max_gap: int | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``token_ids`` (little-endian uint32), ``sequence_id`` and the ``offset`` in that sequence. The last two are
    zero-based and contiguous. A larger ``group_size`` slightly reduces padding but takes longer.

    Some lengths pack poorly without splitting: documents of just over half a sequence leave the other half empty. If
    ``max_gap`` is set, some documents are split to fill gaps of more than that many tokens. Otherwise, only documents
    longer than ``capacity`` are split.

    A null or empty text yields only the end id. Every input row is packed, including duplicates and rows with a null
    id, and empty input returns no rows. The result is independent of input partitioning.
    """
    texts = limit_arrow_batch_size(select_id_and_text(documents))
    tokenized = texts.mapInArrow(
        partial(_tokenize_and_split, BlockTokenizer(tokenizer_file), capacity, end_id),
        _PIECE_SCHEMA,
    )
    keys = {
        "piece": F.monotonically_increasing_id(),
        "lot": F.xxhash64("doc_id", "start", "token_ids"),
    }
    with Workspace(documents.sparkSession, "packing") as work:
        pieces = work.result(tokenized.withColumns(keys))
        n_groups = max(1, math.ceil(pieces.count() / group_size))
        ranked = with_row_index(
            work, pieces.select("piece", "lot", "length"), [], ["lot", "piece"], "rank"
        )
        groups = ranked.withColumn("group", F.col("rank") % n_groups).groupBy("group")
        placements = work.store(
            groups.applyInArrow(
                lambda group: _assign_windows(group, capacity, max_gap),
                _PLACEMENT_SCHEMA,
            )
        )

        window_counts = work.store(
            placements.groupBy("group").agg((F.max("window") + 1).alias("n_windows"))
        )
        first_ids = work.store_for_join(
            with_exclusive_prefix_sums(
                work, window_counts, [], ["group"], first_id=F.col("n_windows")
            )
        )
        plan = placements.join(first_ids, "group").selectExpr(
            "piece", "skipped", "taken", "first_id + window AS sequence_id", "offset"
        )
        return pieces.join(
            broadcast_if_small(plan, max_bytes=MAX_BROADCAST_BYTES), "piece"
        ).selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "doc_tokens",
            "substring(token_ids, 4 * skipped + 1, 4 * taken) AS token_ids",
            "sequence_id",
            "offset",
        )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items, none longer than ``capacity``, into windows and return the item indices of each window.

    Each pass runs differencing with the lower bound on the window count. If any window overflows, the fullest windows
    that fit are finalized, up to half of the total, and the remaining items are repacked in the next pass. This stops a
    few hard-to-fit items from wasting space in every window. Whenever more than half overflow, later passes get extra
    windows, in increments that double.
    """
    packed, pending, n_extra = [], list(range(len(lengths))), 0
    while pending:
        pending_lengths = [lengths[item] for item in pending]
        windows = sorted(
            difference(
                pending_lengths, math.ceil(sum(pending_lengths) / capacity) + n_extra
            ),
            reverse=True,
        )
        feasible = [
            [pending[index] for index in indices]
            for load, indices in windows
            if load <= capacity
        ]
        if 2 * len(feasible) < len(windows):
            n_extra = 2 * n_extra + 1
        elif len(feasible) < len(windows):
            feasible = feasible[: math.ceil(len(windows) / 2)]
        packed += feasible
        pending = sorted(set(pending).difference(*feasible))
    return packed


def difference(lengths: Sequence[int], n_windows: int) -> list[tuple[int, list[int]]]:
    """Partition items into windows of nearly equal load and return ``(load, items)`` for each non-empty window.

    Each item starts as its own partition. The two partitions with the largest spread between maximum and minimum load
    are merged, pairing the fullest windows of one with the emptiest of the other, until one remains. A partition is a
    heap of its non-empty windows, so the cost of a merge scales with the smaller side.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        n_empty = min(n_windows - len(windows), len(other_windows))
        least_loaded = [(0, [])] * n_empty + [
            heapq.heappop(windows) for _ in range(len(other_windows) - n_empty)
        ]
        max_load = max(max_load, other_max_load)
        for (load, items), (other_load, other_items) in zip(
            least_loaded, sorted(other_windows, reverse=True)
        ):
            heapq.heappush(windows, (load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        spread = max_load - (windows[0][0] if len(windows) == n_windows else 0)
        heapq.heappush(partitions, (-spread, partition_id, max_load, windows))
    return partitions[0][-1] if partitions else []


def compact_windows(
    windows: Sequence[list[ItemSlice]], capacity: int, max_gap: int
) -> list[list[ItemSlice]]:
    """Compact windows with more than ``max_gap`` free space by splitting the emptiest across the others' gaps.

    Items are split only if doing so reduces the window count.
    """
    filled = [parts for parts in windows if capacity - _total_length(parts) <= max_gap]
    underfilled = sorted(
        (list(parts) for parts in windows if capacity - _total_length(parts) > max_gap),
        key=_total_length,
    )
    n_removed = len(underfilled) - math.ceil(
        sum(map(_total_length, underfilled)) / capacity
    )
    unassigned = [part for parts in underfilled[:n_removed] for part in parts]
    for parts in underfilled[n_removed:]:
        while unassigned and (gap := capacity - _total_length(parts)):
            item, start, length = unassigned.pop()
            parts.append(ItemSlice(item, start, min(length, gap)))
            if length > gap:
                unassigned.append(ItemSlice(item, start + gap, length - gap))
    return filled + underfilled[n_removed:]


def _total_length(parts: Sequence[ItemSlice]) -> int:
    return sum(part.length for part in parts)


def _tokenize_and_split(
    tokenizer: BlockTokenizer,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        ids, end_offsets = tokenizer.encode(block["text"])
        ids = np.insert(ids, end_offsets, end_id).astype("<u4", copy=False)
        doc_tokens = np.diff(end_offsets, prepend=0) + 1
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(block)), n_pieces)
        starts = positions_within_runs(n_pieces) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        byte_offsets = pa.py_buffer(np.append(0, np.cumsum(lengths)) * ids.itemsize)
        token_ids = pa.Array.from_buffers(
            pa.large_binary(), len(lengths), [None, byte_offsets, pa.py_buffer(ids)]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "token_ids": token_ids.cast(pa.binary()),
            }
        )


def _assign_windows(group: pa.Table, capacity: int, max_gap: int | None) -> pa.Table:
    group = group.sort_by([("length", "ascending"), ("rank", "ascending")])
    lengths = group["length"].to_pylist()
    ranks = group["rank"].to_pylist()
    n_partial = bisect_left(lengths, capacity)
    packed = pack_windows(lengths[:n_partial], capacity) + [
        [item] for item in range(n_partial, len(group))
    ]
    windows = [
        [ItemSlice(item, 0, lengths[item]) for item in items] for items in packed
    ]
    if max_gap is not None:
        windows = compact_windows(windows, capacity, max_gap)
    windows.sort(key=lambda parts: ranks[parts[0].item])

    n_slices = np.array([len(parts) for parts in windows])
    items, slice_starts, slice_lengths = np.array(
        [part for parts in windows for part in parts]
    ).T
    offsets = np.cumsum(slice_lengths) - slice_lengths
    return pa.table(
        {
            "piece": group["piece"].take(items),
            "group": group["group"].take(items),
            "skipped": slice_starts,
            "taken": slice_lengths,
            "window": np.repeat(np.arange(len(windows)), n_slices),
            "offset": offsets
            - np.repeat(offsets[np.cumsum(n_slices) - n_slices], n_slices),
        }
    )
