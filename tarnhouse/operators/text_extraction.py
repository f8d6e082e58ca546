"""Distributed text extraction from a DataFrame of PDF files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tarnhouse.functions import pdf
from tarnhouse.session import register_modules_by_value

register_modules_by_value(__name__, pdf.__name__)

PageReader = Callable[[bytes], list[list[str]]]

_TEXT_SCHEMA = pa.schema(
    {
        "readable": pa.bool_(),
        "n_pages": pa.int64(),
        "doc_text": pa.string(),
        "page_starts": pa.list_(pa.int32()),
        "error_message": pa.string(),
    }
)


def extract_text(files: DataFrame, reader: PageReader = pdf.read_pages) -> DataFrame:
    """Replace ``file_bytes`` with ``readable, n_pages, doc_text, page_starts, error_message``.

    ``doc_text`` contains all lines joined by newlines, and ``page_starts`` the zero-based line offset of each page.
    ``reader`` returns the lines of each page of one file. Its exceptions, other than ``MemoryError``, are captured in
    ``error_message`` so that a corrupt file does not fail the job.
    """
    schema = StructType(
        [*files.drop("file_bytes").schema, *from_arrow_schema(_TEXT_SCHEMA)]
    )
    return files.mapInArrow(partial(_extract_batches, reader), schema)


def _extract_batches(
    reader: PageReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        extracted = [
            _extract(reader, file_bytes.as_py()) for file_bytes in batch["file_bytes"]
        ]
        texts = pa.RecordBatch.from_pylist(extracted, _TEXT_SCHEMA)
        metadata = batch.drop_columns(["file_bytes"])
        yield pa.record_batch(
            metadata.columns + texts.columns,
            names=metadata.schema.names + texts.schema.names,
        )


def _extract(reader: PageReader, content: bytes) -> dict[str, object]:
    try:
        pages = reader(content)
    except MemoryError:
        raise
    except Exception as error:
        return {"readable": False, "error_message": f"{type(error).__name__}: {error}"}
    lines_per_page = (sum(line.count("\n") + 1 for line in page) for page in pages)
    return {
        "readable": True,
        "n_pages": len(pages),
        "doc_text": "\n".join(chain.from_iterable(pages)),
        "page_starts": list(accumulate(lines_per_page, initial=0))[:-1],
    }
