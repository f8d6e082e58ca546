import random
from collections import Counter
from itertools import groupby
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarnhouse.llm.packing import (
    ItemSlice,
    compact_windows,
    difference,
    pack_windows,
    pack_documents,
)
from tarnhouse.llm.tokenizing import BlockTokenizer
from tests.llm.support import make_corpus, make_edge_case_rows, make_prose
from tests.support.checks import rows

EDGE_CASE_FRAGMENTS = [*" \n\t\x1c\x85  　'é1", "  ", "'s", "the", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=2,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_tokenizers(request, tokenizer_file):
    path = str(Path(tokenizer_file).with_name(request.param))
    return BlockTokenizer(path), Tokenizer.from_file(path)


def assert_same_token_ids(both_tokenizers, texts):
    block_tokenizer, reference_tokenizer = both_tokenizers
    ids, end_offsets = block_tokenizer.encode(pa.array(texts)[1:])
    assert [token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])] == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts[1:]
    ]


@settings(max_examples=300)
@given(TEXTS_STRATEGY)
def test_block_tokenizer_matches_reference(both_tokenizers, texts):
    assert_same_token_ids(both_tokenizers, texts)


def test_word_boundaries_match_reference_for_each_character(both_tokenizers):
    assert_same_token_ids(
        both_tokenizers,
        ["", *(f"a{c}1 {c}{c}'s  {c} .{c}" for c in map(chr, range(0x2100)))],
    )


def test_differencing_produces_expected_loads():
    # Differencing gives 8 - 7 = 1, 6 - 5 = 1, 4 - 1 = 3, 3 - 1 = 2; greedy largest-first leaves a difference of 4.
    assert sorted(load for load, _ in difference([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in difference([8, 7, 6, 5, 4], 3)) == [8, 11, 11]


def test_adds_windows_only_when_capacity_is_exceeded():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    assert len(pack_windows([6] * 9, 10)) == 9
    assert pack_windows([], 10) == []


def test_utilization_stays_high_when_some_windows_overflow():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 0.9, 2000).astype(int) % 2048 + 1
    ).tolist()

    assert sum(lengths) > 0.98 * 2048 * len(pack_windows(lengths, 2048))


def test_packing_converges_quickly_for_items_just_over_half_capacity():
    with mock.patch(
        "tarnhouse.llm.packing.difference", wraps=difference
    ) as difference_spy:
        assert len(pack_windows([1025] * 2000, 2048)) == 2000

    assert difference_spy.call_count < 20


def test_compaction_fills_only_gaps_above_max_gap():
    windows = [[ItemSlice(item, 0, length)] for item, length in enumerate([9, 7, 6, 7])]

    assert compact_windows(windows, 10, max_gap=1) == [
        [(0, 0, 9)],
        [(1, 0, 7), (2, 0, 3)],
        [(3, 0, 7), (2, 3, 3)],
    ]
    assert sorted(compact_windows(windows, 10, max_gap=3)) == windows


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(0, 5))
def test_compaction_preserves_items_and_bounds_padding(lengths, max_gap):
    unsplit_windows = [
        [ItemSlice(item, 0, lengths[item]) for item in items]
        for items in pack_windows(lengths, 20)
    ]

    windows = compact_windows(unsplit_windows, 20, max_gap)

    contents = [
        [(item, start + n) for item, start, length in slices for n in range(length)]
        for slices in windows
    ]
    assert sorted(sum(contents, [])) == [
        (item, n) for item, length in enumerate(lengths) for n in range(length)
    ]
    assert all(0 < len(units) <= 20 for units in contents)
    assert 20 * len(windows) - sum(lengths) < max_gap * len(windows) + 20


def test_splits_documents_over_half_capacity_to_fill_gaps(spark, tokenizer_file):
    text = make_prose(0, 40)
    ids = Tokenizer.from_file(tokenizer_file).encode(
        text, add_special_tokens=False
    ).ids + [1]
    documents = make_corpus(spark, [(n, text) for n in range(60)])
    capacity = len(ids) * 7 // 4

    chunks = (
        pack_documents(documents, tokenizer_file, capacity, 1, max_gap=8)
        .sort("doc_id", "start")
        .collect()
    )

    actual = [
        (c.doc_id, *pair)
        for c in chunks
        for pair in enumerate(np.frombuffer(c.token_ids, "<u4"), c.start)
    ]
    assert actual == [(n, *pair) for n in range(60) for pair in enumerate(ids)]
    positions = {(c.sequence_id, c.offset + n) for c in chunks for n in range(c.length)}
    assert len(positions) == len(actual)
    assert all(
        offset < capacity and (offset == 0 or (seq_id, offset - 1) in positions)
        for seq_id, offset in positions
    )
    assert {seq_id for seq_id, _ in positions} == set(
        range(-(-len(actual) // capacity))
    )


def test_packs_each_token_once_with_low_padding(spark, tokenizer_file):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    records = (
        [(n, make_prose(n, int(2 ** rng.uniform(0, 7)))) for n in range(500)]
        + [(500, " a" * 255)]
        + make_edge_case_rows()
    )
    expected = Counter()
    for doc_id, text in records:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 256])
            for start in range(0, len(ids), 256)
        )

    packed_dfs = (
        pack_documents(
            make_corpus(spark, records, n), tokenizer_file, 256, 1, group_size=400
        )
        for n in (1, 3)
    )
    chunks, repartitioned_chunks = (
        df.sort("sequence_id", "offset").collect() for df in packed_dfs
    )

    assert (
        Counter(
            (c.doc_id, c.start, c.doc_tokens, *np.frombuffer(c.token_ids, "<u4"))
            for c in chunks
        )
        == expected
    )
    for expected_id, (sequence_id, sequence_chunks) in enumerate(
        groupby(chunks, lambda chunk: chunk.sequence_id)
    ):
        end = 0
        for chunk in sequence_chunks:
            assert (sequence_id, chunk.offset, 4 * chunk.length) == (
                expected_id,
                end,
                len(chunk.token_ids),
            )
            end += chunk.length
        assert end <= 256
    assert sum(chunk.length for chunk in chunks) > 0.98 * 256 * (
        chunks[-1].sequence_id + 1
    )
    assert chunks == repartitioned_chunks


def test_empty_input_produces_no_sequences(spark, tokenizer_file):
    assert rows(pack_documents(make_corpus(spark, []), tokenizer_file, 256, 1)) == []
