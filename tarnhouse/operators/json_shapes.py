"""Path and type profiling for JSON documents with an unknown schema."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.session import register_modules_by_value

register_modules_by_value(__name__)

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_json_paths(documents: DataFrame, json_col: str, time_col: str) -> DataFrame:
    """Count the values inside JSON objects by ``json_path`` and ``json_type``, with first and last seen times.

    Paths use dot notation and mark array elements with ``[]``. Strings that aren't a single JSON object are skipped.
    Spark has no expression for arbitrarily deep recursion, so each task traverses its documents in Python and shuffles
    only the counts.
    """
    time_type = documents.schema[time_col].dataType.simpleString()
    schema = f"json_path STRING, json_type STRING, n_values BIGINT, first_seen {time_type}, last_seen {time_type}"
    return (
        documents.select(json_col, time_col)
        .mapInArrow(_count_batches, schema)
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = _new_decoder()
    for batch in batches:
        texts, times = batch.sort_by(batch.schema.names[1]).columns
        occurrences: dict[tuple[str, type], list[int]] = {}
        for row_index, text in enumerate(texts.to_pylist()):
            for path_and_type in _extract_path_types(decoder, text):
                occurrences.setdefault(path_and_type, []).append(row_index)
        if occurrences:
            yield pa.record_batch(
                {
                    "json_path": pa.array(
                        [path.encode(errors="replace") for path, _ in occurrences],
                        pa.string(),
                    ),
                    "json_type": [
                        _TYPE_NAMES[value_type] for _, value_type in occurrences
                    ],
                    "n_values": [
                        len(row_indices) for row_indices in occurrences.values()
                    ],
                    "first_seen": times.take(
                        [row_indices[0] for row_indices in occurrences.values()]
                    ),
                    "last_seen": times.take(
                        [row_indices[-1] for row_indices in occurrences.values()]
                    ),
                }
            )


def _extract_path_types(decoder: json.JSONDecoder, text: str) -> list[tuple[str, type]]:
    try:
        document = _decode(decoder, text)
    except ValueError:
        return []
    entries = list(document.items()) if type(document) is dict else []
    for path, value in entries:
        if type(value) is dict:
            entries.extend([(f"{path}.{key}", member) for key, member in value.items()])
        elif type(value) is list:
            entries.extend([(f"{path}[]", element) for element in value])
    return [(path, type(value)) for path, value in entries]


def _decode(decoder: json.JSONDecoder, text: str) -> object:
    try:
        return decoder.decode(text)
    except RecursionError:
        # The C scanner is limited by the native stack. Fall back to the pure-Python scanner, whose recursion limit can
        # be raised.
        fallback_decoder = _new_decoder()
        original_limit = sys.getrecursionlimit()
        fallback_decoder.scan_once = json.scanner.py_make_scanner(fallback_decoder)
        sys.setrecursionlimit(original_limit + 2 * len(text))
        try:
            return fallback_decoder.decode(text)
        finally:
            sys.setrecursionlimit(original_limit)


def _new_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")
