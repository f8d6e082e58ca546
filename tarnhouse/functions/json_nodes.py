"""Strict JSON parsing, one nesting level at a time, against declared keys.

Each value is represented as a *node*: the JSON text of an object or array, or the plain text of a scalar. Declaring
every key as a string means a value of an unexpected type can't fail the parse or null out sibling fields.

With such a schema, plain ``from_json`` is lossy in two ways. It can't distinguish the string ``"[1]"`` from the array
``[1]``, and it converts numbers through a double, which reformats ``1.50`` and loses precision on long amounts. In the
rare lines where either could happen, scalars are rewritten as marker-prefixed strings before parsing.

``from_json`` also can't serialize a node nested a thousand levels deep, although it can validate and skip one. Such
lines are validated in full, and their nodes are read from a copy truncated at a depth far beyond any declared key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.sql_text import SqlFunction, build_string_schema

# Unambiguous because no JSON object or unmarked string starts with this prefix.
_MARKER = "{="

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Integers and short decimals that round-trip through Java unchanged.
_ROUND_TRIP_SAFE_NUMBER = (
    r"(?:0|-?[1-9]\d*+|-?(?:0(?!\.000)|[1-9]\d{0,6})\.(?:0|\d{0,7}[1-9]))"
)
# The colon after a key, followed by any other number or by a string that starts with an escaped bracket.
_ROUND_TRIP_UNSAFE_VALUE = (
    rf':(?<=["\s]:)\s*+(?:(?=[\d-])(?!{_ROUND_TRIP_SAFE_NUMBER}[\s,}}])|"\\u00[57][bB])'
)
# Captures the text before the next non-key scalar, then the string or number itself.
_NEXT_SCALAR = rf'\G((?:[^"\d-]++|"{_STRING_BODY}"\s*+:)*+)(?:"({_STRING_BODY})"|({_NUMBER})(?!\s*+:))'
# Matches a single bracket or the text between two brackets.
_BRACKET_OR_TEXT_TOKEN = rf'(?s)(?:"{_STRING_BODY}"|[^"\[\]{{}}]++)++|.'
_MAX_NODE_DEPTH = 900

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)


def parse_json_line(line_col: str, keys: Iterable[str]) -> Column:
    """Parse a column of JSON lines. Alias the result and pass the alias to :func:`whole_object`.

    Spark's parser ignores trailing content after the first value. To detect it, the line is parsed as the first element
    of an array whose second element, a sentinel, is found only if nothing comes between them. The sentinel is a hash of
    the line, so the input can't spoof it.
    """
    text = F.col(line_col)
    needs_markers = (
        text.contains('"{') | text.contains('"[') | text.rlike(_ROUND_TRIP_UNSAFE_VALUE)
    )
    prepared = F.when(
        needs_markers, F.regexp_replace(text, _NEXT_SCALAR, f'$1"{_MARKER}$2$3"')
    ).otherwise(text)
    sentinel = F.xxhash64(text).cast("string")
    may_exceed_depth = F.octet_length(text) > 2 * _MAX_NODE_DEPTH
    truncated_with_original = F.concat(
        _truncate_nesting(prepared, _MAX_NODE_DEPTH),
        F.lit(',{"_whole":'),
        text,
        F.lit(","),
    )
    deep_payload = F.when(
        may_exceed_depth & (F.regexp_count(text, F.lit(r"[\[{]")) > _MAX_NODE_DEPTH),
        truncated_with_original,
    )
    payload = deep_payload.otherwise(F.concat(prepared, F.lit(",{")))
    envelope = F.concat(
        F.lit('{"pair":['), payload, F.lit('"_seal":"'), sentinel, F.lit('"}]}')
    )
    schema = (
        f"pair ARRAY<STRUCT<{build_string_schema([*keys, '_seal'])}>>, broken STRING"
    )
    return F.struct(
        F.from_json(
            envelope, schema, _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS
        ).alias("found"),
        sentinel.alias("seal"),
    )


def _truncate_nesting(text: Column, max_depth: int) -> Column:
    def merge_token(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        truncated = F.when(
            F.least(acc.depth, depth) < max_depth, F.concat(acc.kept, token)
        ).otherwise(acc.kept)
        return F.struct(depth.alias("depth"), truncated.alias("kept"))

    tokens = F.regexp_extract_all(text, F.lit(_BRACKET_OR_TEXT_TOKEN), 0)
    return F.aggregate(
        tokens, F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept")), merge_token
    ).kept


@SqlFunction
def whole_object(parsed: str) -> str:
    """Return a struct of nodes for the declared keys, or null unless the line is exactly one valid JSON object."""
    is_valid = f"{parsed}.found.broken IS NULL AND get({parsed}.found.pair, 1)._seal = {parsed}.seal"
    return f"CASE WHEN {is_valid} THEN {parsed}.found.pair[0] END"


@SqlFunction
def scalar(node: str) -> str:
    """Return the original text of a string, number or boolean, or null for any other node."""
    return f"""
        CASE WHEN NOT startswith({node}, '{{') AND NOT startswith({node}, '[') THEN {node}
             WHEN startswith({node}, '{_MARKER}') THEN substring({node}, {len(_MARKER) + 1}) END"""


def parse_object_fields(node: str, schema: str) -> Column:
    """Parse an object node into a struct. Fields that don't match the schema are null, as are all of a non-object's.

    The schema may declare nodes (``STRING``) and structs or arrays of nodes. With deeper nesting, Spark's parser
    can't recover from a type mismatch.
    """
    return F.when(
        F.startswith(node, F.lit("{")),
        F.from_json(node, schema, _UNLIMITED_JSON_OPTIONS),
    )
