"""Vectorized tokenization of a task's texts, so that Python processes each distinct word in a block only once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def iter_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks of up to about ``max_bytes`` of ``text``, to bound task memory.

    Python workers are reused across tasks, so freed memory is released to the OS at the end.
    """
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        n_blocks = end_offsets[-1] // max_bytes + 1
        split_indices = np.searchsorted(
            end_offsets, end_offsets[-1] * np.arange(1, n_blocks) / n_blocks
        )
        for start, stop in pairwise(sorted({0, *split_indices, len(end_offsets)})):
            yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words. ``codes`` index into ``distinct``, and ``owners`` into the source texts."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        doc_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary,
            codes,
            doc_indices,
            np.bincount(doc_indices, minlength=len(texts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag per-word values by one within each text, using ``fill_value`` for the first word."""
        return shift_within_runs(values, self.lengths, fill_value)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.lengths))


def shift_within_runs(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Shift values right by one within each consecutive run, starting each run with ``fill_value``."""
    shifted = np.roll(values, 1)
    shifted[(np.cumsum(lengths) - lengths)[lengths > 0]] = fill_value
    return shifted


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 finalizer."""
    bits = values.astype(np.uint64)
    bits ^= bits >> 30
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits


def to_numpy_mask(condition: pa.Array) -> np.ndarray:
    return condition.to_numpy(zero_copy_only=False)
