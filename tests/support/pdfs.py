"""Build minimal PDFs with known text for extraction tests."""

import re
import zlib


def make_pdf(*pages, compress=False, octal=False, backwards=False, trailer=b""):
    """Build a PDF with one page per list of lines. The options affect serialization, not the text."""
    page_ids = range(3, 3 + 2 * len(pages), 2)
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] /Count %d >>"
        % (b" ".join(b"%d 0 R" % n for n in page_ids), len(pages)),
    }
    for page_id, page in zip(page_ids, pages):
        text_operators = b"".join(
            b"(%s) Tj T*\n" % _escape_pdf_string(line, octal) for line in page
        )
        stream = (
            b"BT /F1 10 Tf\n%sET" % text_operators if page else b"0 0 m 100 100 l S"
        )
        stream, filter_entry = (
            (zlib.compress(stream), b"/Filter /FlateDecode ")
            if compress
            else (stream, b"")
        )
        objects[page_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            page_id + 1
        )
        objects[page_id + 1] = b"<< %s/Length %d >>\nstream\n%s\nendstream" % (
            filter_entry,
            len(stream),
            stream,
        )
    body = b"".join(
        b"%d 0 obj\n%s\nendobj\n" % entry
        for entry in sorted(objects.items(), reverse=backwards)
    )
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R " + trailer + b">>\n%%EOF\n"


def _escape_pdf_string(line, octal):
    encoded = line.encode("cp1252")
    return (
        b"".join(b"\\%03o" % byte for byte in encoded)
        if octal
        else re.sub(rb"[()\\]", rb"\\\g<0>", encoded)
    )
