import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.functions.pdf import UnreadablePdfError, read_pages
from tarnhouse.operators.text_extraction import extract_text
from tests.support.checks import rows
from tests.support.pdfs import make_pdf
from tests.support.tables import make_df

# Generate lines that resemble PDF syntax as well as random text in the font's encoding.
_TEXT_LINES = st.sampled_from(
    ["endstream", "9 0 obj", "/Encrypt", "%%EOF", ") Tj ("]
) | st.text("ab 1()\\%[é€“\t'")
_SAMPLE_PDF = make_pdf(["Dear Sir or Madam"], compress=True)


@settings(max_examples=300)
@given(
    st.lists(st.lists(_TEXT_LINES, max_size=4), max_size=4),
    st.booleans(),
    st.booleans(),
    st.booleans(),
)
def test_text_round_trips_with_all_writer_options(pages, compress, octal, backwards):
    assert (
        read_pages(
            make_pdf(*pages, compress=compress, octal=octal, backwards=backwards)
        )
        == pages
    )


@pytest.mark.parametrize(
    ("shown", "line"),
    [
        (rb"(a (b (c)) d) Tj", "a (b (c)) d"),
        (b"(a\\\nb\\tc\\5x) Tj", "ab\tc\x05x"),
        (b"[(Ho) -20 (tel)] TJ", "Hotel"),
    ],
)
def test_parses_nested_parentheses_escapes_and_tj_arrays(shown, line):
    assert read_pages(make_pdf([""]).replace(b"() Tj", shown)) == [[line]]


# These files are intentionally corrupt or use unsupported PDF features.
@pytest.mark.parametrize(
    "content",
    [
        pytest.param(b"", id="empty"),
        pytest.param(b"Just text\n%%EOF", id="fake"),
        pytest.param(_SAMPLE_PDF[:-20], id="cut off"),
        pytest.param(make_pdf(["x"], trailer=b"/Encrypt 9 0 R "), id="encrypted"),
        pytest.param(
            _SAMPLE_PDF.replace(b"stream\nx", b"stream\ny"), id="broken stream"
        ),
        pytest.param(
            _SAMPLE_PDF.replace(b"/FlateDecode", b"/LZWDecode"), id="other filter"
        ),
        pytest.param(
            _SAMPLE_PDF.replace(b"/Contents 4", b"/Contents 8"), id="missing object"
        ),
        pytest.param(
            _SAMPLE_PDF.replace(b"/Kids [3", b"/Kids [2"), id="looping page tree"
        ),
        pytest.param(make_pdf([""]).replace(b"()", b"<48>"), id="hexadecimal text"),
    ],
)
def test_unreadable_files_are_rejected(content):
    with pytest.raises(UnreadablePdfError):
        read_pages(content)


def test_extract_text_accepts_custom_reader_and_captures_its_errors(spark):
    files_df = make_df(
        spark, "name STRING, file_bytes BINARY", [("good", b"a b|c"), ("bad", b"\xff")]
    )

    extracted_df = extract_text(
        files_df,
        reader=lambda content: [page.split() for page in content.decode().split("|")],
    )

    assert rows(
        extracted_df, "name", "readable", "n_pages", "doc_text", "page_starts"
    ) == [
        ("bad", False, None, None, None),
        ("good", True, 2, "a\nb\nc", [0, 2]),
    ]
    assert (
        extracted_df.filter("NOT readable")
        .first()
        .error_message.startswith("UnicodeDecodeError")
    )
