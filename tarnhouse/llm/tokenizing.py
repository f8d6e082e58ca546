"""Encode blocks of texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization regex, and the bytes that its vocabularies map to their own code points.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# In UTF-8, every whitespace character begins with one of these bytes.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Latin, Greek and Cyrillic, whose character classes are stable across Unicode versions. Excludes "<", which starts
# an added token.
_ORDINARY_WORD = (
    r"^[\x00-\x3B\x3D-\x{24F}\x{391}-\x{3C9}\x{400}-\x{4FF}\x{2010}-\x{2027}]*$"
)
_MAX_ORDINARY_BYTES = 200


class BlockTokenizer:
    """A batch tokenizer that matches ``tokenizers`` with ``add_special_tokens=False`` and no truncation.

    In standard byte-level BPE, no token crosses the boundary at a word's leading space. For such tokenizers, each
    distinct word in a block is encoded once, and ordinary words go through ``tiktoken`` with the same vocabulary, for a
    combined speedup of about 10x. The file is read at construction time, so executors don't need access to it.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._ranks = _merge_ranks(json.loads(self._definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's end offset."""
        if self._ranks is None:
            ids = pa.array(
                map(self._encode_any, texts.to_pylist()), pa.large_list(pa.uint32())
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
        words, text_ends = _split_before_words(texts)
        words = words.dictionary_encode()
        is_ordinary = pc.and_(
            pc.less_equal(pc.binary_length(words.dictionary), _MAX_ORDINARY_BYTES),
            pc.match_substring_regex(words.dictionary, _ORDINARY_WORD),
        )
        encode_fast = self._quick.encode_ordinary
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            encode_fast(word) if ordinary else self._encode_any(word)
            for word, ordinary in zip(
                distinct_words, is_ordinary.to_numpy(zero_copy_only=False)
            )
        ]
        ids = pa.array(encoded, pa.large_list(pa.uint32())).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_ends]

    def _encode_any(self, text: str) -> list[int]:
        return self._general.encode(text, add_special_tokens=False).ids

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless this is standard byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_standard_bpe = (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not (definition["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token["content"].startswith("<")
            and not (" " in token["content"] or token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )
    if not is_standard_bpe:
        return None
    unprintable = sorted({*range(256)} - {*_PRINTABLE_BYTES})
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space not followed by whitespace. Return the parts and each text's end offset in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    spaces = np.flatnonzero(content[:-1] == 0x20)
    is_split = np.zeros(len(content) + 1, bool)
    is_split[spaces[~_IS_WHITESPACE_LEAD_BYTE[content[spaces + 1]]]] = True
    is_split[bounds - bounds[0]] = True
    splits = np.flatnonzero(is_split) + bounds[0]
    return pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data
    ), np.searchsorted(splits, bounds[1:])
