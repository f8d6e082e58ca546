"""Minimal PDF parser that the text extraction job uses to read the lines on each page of a file.

It supports typical form and letter generator output: uncompressed or Flate content streams with literal strings in a
Windows-1252 font, one line per text operator. For other documents, supply the job with a full PDF library instead.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator

_WHITESPACE = b"\0\t\n\f\r "
_OBJECT = re.compile(
    rb"\b(\d+)\s+\d+\s+obj\b(.*?)\b(?:endobj|(stream)(?:\r\n|\n|\r))", re.DOTALL
)
_INDIRECT_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R\b")
_DIRECT_LENGTH = re.compile(rb"/Length\s+(\d++)(?!\s+\d+\s+R)")
_FILTERS = re.compile(rb"/Filter\s*(\[[^\]]*\]|/\w+)")
# Fast path: a string without nested parentheses followed by Tj is one token. Other lines span multiple tokens.
_CONTENT_TOKEN = re.compile(
    rb"""\(([^()\\]*+(?:\\.[^()\\]*+)*+)\)\s*Tj\b|\(|\[|'|"|T[jJ]\b|%[^\r\n]*""",
    re.DOTALL,
)
_STRING_TOKEN = re.compile(rb"[()]|\\.", re.DOTALL)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.DOTALL)

# Escape sequences in literal strings. A backslash before a line break is a line continuation.
_ESCAPE_REPLACEMENTS = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}
# The five bytes that Windows-1252 leaves undefined keep their code points.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(256)
)

_Objects = dict[int, tuple[bytes, bytes | None]]


class UnreadablePdfError(ValueError):
    """Raised when a file is not a PDF or its text can't be extracted."""


def read_pages(content: bytes) -> list[list[str]]:
    """Return the text lines of each page, in page-tree order."""
    content = content.strip(_WHITESPACE)
    if not content.startswith(b"%PDF-"):
        raise UnreadablePdfError("the file doesn't start like a PDF")
    if not content.endswith(b"%%EOF"):
        raise UnreadablePdfError("the file is cut off")
    objects, trailer = _split_objects(content)
    if b"/Encrypt" in trailer:
        raise UnreadablePdfError("the file is encrypted")
    try:
        return [
            [
                line
                for object_id in _get_references(page, b"Contents")
                for line in _iter_text_lines(_decode_stream(*objects[object_id]))
            ]
            for page in _iter_pages(objects, trailer)
        ]
    except (LookupError, zlib.error) as error:
        raise UnreadablePdfError(
            f"an object is missing or can't be decoded ({error})"
        ) from error


def _split_objects(content: bytes) -> tuple[_Objects, bytes]:
    """Return (dictionary, stream) pairs keyed by object number, and the remaining bytes, which contain the trailers."""
    objects, trailer_parts, position = {}, [], 0
    while match := _OBJECT.search(content, position):
        trailer_parts.append(content[position : match.start()])
        stream, position = None, match.end()
        if match[3]:
            length = _DIRECT_LENGTH.search(match[2])
            end = content.find(
                b"endstream", position + (int(length[1]) if length else 0)
            )
            if end < 0:
                raise UnreadablePdfError("a stream has no end")
            stream, position = content[position:end], end
        objects[int(match[1])] = (match[2], stream)
    return objects, b"".join(trailer_parts) + content[position:]


def _get_references(dictionary: bytes, key: bytes) -> list[int]:
    """Return the object numbers referenced by a dictionary entry."""
    entries = re.findall(rb"/%s\s*(\[[^\]]*\]|\d+\s+\d+\s+R)" % key, dictionary)
    return (
        [int(object_id) for object_id in _INDIRECT_REFERENCE.findall(entries[-1])]
        if entries
        else []
    )


def _iter_pages(objects: _Objects, trailer: bytes) -> Iterator[bytes]:
    catalog, _ = objects[_get_references(trailer, b"Root")[0]]
    stack = [_get_references(catalog, b"Pages")[0]]
    visited = set()
    while stack:
        object_id = stack.pop()
        if object_id in visited:
            raise UnreadablePdfError("the page tree has a loop")
        visited.add(object_id)
        node, _ = objects[object_id]
        if b"/Kids" in node:
            stack.extend(reversed(_get_references(node, b"Kids")))
        else:
            yield node


def _decode_stream(dictionary: bytes, stream: bytes | None) -> bytes:
    filters = re.findall(rb"/(\w+)", b"".join(_FILTERS.findall(dictionary)))
    if stream is None or filters not in ([], [b"FlateDecode"]):
        raise UnreadablePdfError(
            "a page's content is neither a plain nor a Flate stream"
        )
    return zlib.decompress(stream) if filters else stream


def _iter_text_lines(stream: bytes) -> Iterator[str]:
    strings, position = [], 0
    while token := _CONTENT_TOKEN.search(stream, position):
        position = token.end()
        if token[1] is not None:
            yield _text(token[1])
        elif token[0] == b"(":
            end = _find_string_end(stream, position)
            strings.append(_text(stream[position:end]))
            position = end + 1
        elif token[0] == b"[":
            strings = []
        elif not token[0].startswith(b"%"):
            if not strings:
                raise UnreadablePdfError(
                    "text is shown in another form than literal strings"
                )
            yield "".join(strings) if token[0] == b"TJ" else strings[-1]
            strings = []


def _text(literal: bytes) -> str:
    unescaped = _ESCAPE.sub(_unescape, literal) if b"\\" in literal else literal
    return codecs.charmap_decode(unescaped, "strict", _WINDOWS_1252)[0]


def _find_string_end(stream: bytes, start: int) -> int:
    depth = 1
    for token in _STRING_TOKEN.finditer(stream, start):
        depth += (token[0] == b"(") - (token[0] == b")")
        if depth == 0:
            return token.start()
    raise UnreadablePdfError("a string has no end")


def _unescape(escape: re.Match[bytes]) -> bytes:
    octal, char = escape.groups()
    return (
        bytes([int(octal, 8) % 256]) if octal else _ESCAPE_REPLACEMENTS.get(char, char)
    )
