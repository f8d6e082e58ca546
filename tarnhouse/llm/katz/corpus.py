"""Tokenize documents and encode them as blocks of word ids.

A block is one row holding a few megabytes of text. Only its distinct words are counted and joined with the vocabulary
table, which can be any size. Ids are assigned in descending order of frequency, so they compress well and a word's
count can be derived from its id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.documents import select_id_and_text
from tarnhouse.llm.katz.chunks import pack_columns, unpack_columns
from tarnhouse.llm.ordering import with_row_index
from tarnhouse.llm.words import Words, to_numpy_mask, iter_blocks, shift_within_runs
from tarnhouse.llm.workspace import Workspace

# Ids of the start-of-document padding, out-of-vocabulary words, and the most frequent word.
START, UNKNOWN, FIRST_WORD = 0, 1, 2

# The end-of-document marker is a regular token. The empty string cannot collide with a real word.
_END_TOKEN = ""
_BLOCK_BYTES = 8 << 20
_ENCODED_SCHEMA = "block LONG, doc_ids ARRAY<LONG>, trains ARRAY<BOOLEAN>, lengths ARRAY<LONG>, tokens BINARY"


@dataclass(frozen=True)
class TokenBlock:
    """The concatenated token ``ids`` of consecutive documents. ``rows`` holds their row ids, unique in the corpus."""

    rows: np.ndarray
    doc_ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    @classmethod
    def each_of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBlock]:
        for batch in batches:
            for first_row, doc_ids, is_training, lengths, tokens in zip(*batch.columns):
                row_ids, [ids] = first_row.as_py() + np.arange(
                    len(lengths)
                ), unpack_columns(tokens.as_py())
                yield cls(
                    row_ids,
                    doc_ids.values,
                    to_numpy_mask(is_training.values),
                    lengths.values.to_numpy(),
                    ids,
                )

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token as columns: previous word, token, then successively earlier words."""
        history = [shift_within_runs(self.ids, self.lengths, START)]
        while len(history) < order - 1:
            history.append(shift_within_runs(history[-1], self.lengths, START))
        return [history[0], self.ids, *history[1:]]


def tokenize_documents(documents: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize into blocks whose ``tokens`` index a block-local ``words`` list, with training ``counts`` per word."""
    texts = select_id_and_text(documents, is_training.eqNullSafe(True).alias("trains"))
    indexed_texts = texts.withColumn("row", F.monotonically_increasing_id())
    return indexed_texts.mapInArrow(
        _tokenize_batches, f"{_ENCODED_SCHEMA}, words ARRAY<STRING>, counts ARRAY<LONG>"
    )


def build_vocabulary(workspace: Workspace, blocks: DataFrame) -> DataFrame:
    """Build the vocabulary: one row per training ``word``, with its ``count`` and ``id``."""
    counts = blocks.select(F.inline(F.arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    totals = workspace.store(
        counts.groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("count"))
    )
    return with_row_index(
        workspace, totals, [], [F.desc("count"), "word"], "id"
    ).withColumn("id", F.col("id") + FIRST_WORD)


def encode(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace block-local token codes with vocabulary ids."""
    words = blocks.select(
        F.col("block").alias("owner"), F.posexplode("words").alias("code", "word")
    )
    ids = words.join(vocabulary.hint("shuffle_hash"), "word").select(
        "owner", "code", "id"
    )
    return (
        blocks.drop("words", "counts")
        .groupBy("block")
        .cogroup(ids.groupBy("owner"))
        .applyInArrow(_remap_token_ids, _ENCODED_SCHEMA)
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, _BLOCK_BYTES):
        words = Words.of(pc.ascii_lower(block["text"]))
        block_vocabulary = pa.concat_arrays(
            [words.distinct.cast(pa.string()), pa.array([_END_TOKEN])]
        )
        codes = np.insert(words.codes, np.cumsum(words.lengths), len(words.distinct))
        is_training = np.repeat(to_numpy_mask(block["trains"]), words.lengths + 1)
        yield pa.record_batch(
            {
                "block": block["row"][:1],
                "doc_ids": _to_single_list_array(block["doc_id"]),
                "trains": _to_single_list_array(block["trains"]),
                "lengths": _to_single_list_array(words.lengths + 1),
                "tokens": [pack_columns([codes])],
                "words": _to_single_list_array(block_vocabulary),
                "counts": _to_single_list_array(
                    np.bincount(codes[is_training], minlength=len(block_vocabulary))
                ),
            }
        )


def _remap_token_ids(block: pa.Table, known: pa.Table) -> pa.Table:
    [codes] = unpack_columns(block["tokens"][0].as_py())
    code_to_id = np.full(codes.max() + 1, UNKNOWN)
    code_to_id[known["code"].to_numpy()] = known["id"].to_numpy()
    return block.drop_columns("tokens").append_column(
        "tokens", pa.array([pack_columns([code_to_id[codes]])])
    )


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
