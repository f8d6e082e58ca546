"""Full-refresh text extraction for staged PDFs. See ``intake`` for the incremental pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.paths import file_name_of
from tarnhouse.functions.pdf import read_pages
from tarnhouse.operators.text_extraction import PageReader, extract_text
from tarnhouse.plans.documents.notices import IS_PDF, current_files
from tarnhouse.storage.lakehouse import Lakehouse

PDF_TEXT_TABLE = "conformed.pdf_text"


def with_claim_ref(files: DataFrame) -> DataFrame:
    """Add ``claim_ref``: the first match of ``CL`` followed by digits in the file name, or null."""
    return files.withColumn(
        "claim_ref", F.regexp_substr(file_name_of("file_path"), F.lit(r"CL\d+"))
    )


def extract_pdf_texts(notices: DataFrame, reader: PageReader = read_pages) -> DataFrame:
    """Return the text or extraction error for each currently staged PDF, with the ``claim_ref`` from its file name.

    Superseded versions are dropped first, so each file is extracted once.
    """
    current_pdfs = current_files(notices.filter(IS_PDF))
    return with_claim_ref(
        extract_text(
            current_pdfs.select("file_path", "changed_at", "file_bytes"), reader
        )
    )


def store_pdf_texts(
    lakehouse: Lakehouse, notices: DataFrame, reader: PageReader = read_pages
) -> DataFrame:
    """Overwrite ``conformed.pdf_text`` with the result of :func:`extract_pdf_texts`."""
    return lakehouse.save(PDF_TEXT_TABLE, extract_pdf_texts(notices, reader))
