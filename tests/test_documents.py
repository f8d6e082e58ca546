"""Test the document queries on a small stage with known file contents. All letters and names are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tarnhouse.queries import documents
from tests.support.checks import rows
from tests.support.pdfs import make_pdf
from tests.support.tables import flight, write_dataset

COMPLETE_LETTER = (
    [
        "Claim: CL9",
        " PASSENGER :  Zoë  (Dr.) ",
        "Date: 2019-02-03",
        "",
        "Hotels, a Voucher.",
        "Total: 1,012.50",
    ],
    [],
    ["expense: Hotel | 2 | 500.00 | note", "Total: 1.00", "Expense:Taxi|1.0|12.50"],
)
MALFORMED_LETTER = (
    [
        "Total: to follow",
        "Total: 5.00",
        "Flight:",
        "Date: 3 Feb",
        "Expense:",
        "hotel hotel",
    ],
)
TOTAL_ONLY_LETTER = (["Total: 7.00"],)

# Change notifications in arrival order. The unreadable files are intentionally corrupt.
FILE_HISTORY = [
    ("a/CL1 é.PDF", datetime(2019, 1, 1), make_pdf(["first draft"])),
    ("CL2.pdf", datetime(2019, 1, 1), make_pdf(*MALFORMED_LETTER)),
    ("CL3.pdf", datetime(2019, 1, 1), make_pdf(["soon broken"])),
    ("CL4_gone.pdf", datetime(2019, 1, 1), make_pdf(["gone"])),
    ("CL4.txt", datetime(2019, 1, 1), make_pdf(["not named like a PDF"])),
    ("CL1_old.pdf", datetime(2019, 6, 1), make_pdf(*TOTAL_ONLY_LETTER)),
    ("CL4_gone.pdf", datetime(2021, 1, 1), None),
    ("a/CL1 é.PDF", datetime(2021, 1, 1), None),
    ("CL2.pdf", datetime(2021, 2, 1), make_pdf(*MALFORMED_LETTER)),
    ("CL3.pdf", datetime(2021, 1, 1), make_pdf(["cut off"])[:-9]),
    ("CL7/drawing.pdf", datetime(2021, 1, 1), make_pdf([])),
    ("CL1_empty.pdf", datetime(2021, 5, 1), b""),
    (
        "a/CL1 é.PDF",
        datetime(2021, 1, 1),
        make_pdf(*COMPLETE_LETTER, compress=True, backwards=True),
    ),
    ("CL4_gone.pdf", datetime(2019, 7, 1), make_pdf(["late notice"])),
    *(
        (
            f"CL{claim_no}.pdf",
            datetime(2021, 1, 1),
            make_pdf(*TOTAL_ONLY_LETTER, octal=True),
        )
        for claim_no in (5, 6, 50)
    ),
]
# Final state of the stage: PDF path -> (change timestamp, claim reference, pages).
CURRENT_FILES = {
    "CL1_empty.pdf": (datetime(2021, 5, 1), "CL1", None),
    "CL1_old.pdf": (datetime(2019, 6, 1), "CL1", TOTAL_ONLY_LETTER),
    "CL2.pdf": (datetime(2021, 2, 1), "CL2", MALFORMED_LETTER),
    "CL3.pdf": (datetime(2021, 1, 1), "CL3", None),
    "CL5.pdf": (datetime(2021, 1, 1), "CL5", TOTAL_ONLY_LETTER),
    "CL50.pdf": (datetime(2021, 1, 1), "CL50", TOTAL_ONLY_LETTER),
    "CL6.pdf": (datetime(2021, 1, 1), "CL6", TOTAL_ONLY_LETTER),
    "CL7/drawing.pdf": (datetime(2021, 1, 1), None, ([],)),
    "a/CL1 é.PDF": (datetime(2021, 1, 1), "CL1", COMPLETE_LETTER),
}
CLAIM_AMOUNTS = {
    "CL1": Decimal("1012.50"),
    "CL2": 5,
    "CL3": 3,
    "CL4": 4,
    "CL5": None,
    "CL6": Decimal("7.01"),
}


def pages_to_text(pages):
    return pages and "\n".join(line for page in pages for line in page)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    defaults = {
        "filed_at": datetime(2019, 3, 1),
        "fl_date": date(2019, 2, 3),
        "origin": "sea",
        "claim_status": "open",
    }
    claims = [
        {
            **defaults,
            "claim_ref": ref,
            "amount": amount,
            "op_carrier": " xa",
            "op_carrier_fl_num": int(ref[2:]),
        }
        for ref, amount in CLAIM_AMOUNTS.items()
    ]
    claims[0]["traveller_no"], claims[5]["op_carrier"] = "T1", None
    data_dir = write_dataset(
        spark,
        tmp_path_factory.mktemp("documents"),
        stage_files=[
            (change_id, *notification)
            for change_id, notification in enumerate(FILE_HISTORY)
        ],
        claims=claims,
        carriers=[("XA", 1, "Example Air", None)],
        travellers=[
            ("T1", revision, datetime(2019, 1, 1), f"Name {revision}", None, None)
            for revision in (1, 2, 2)
        ],
        flights=[
            flight(op_carrier_fl_num=1, arr_delay=0),
            flight(op_carrier_fl_num=1, arr_delay=15, loaded_at=datetime(2020, 1, 1)),
            flight(op_carrier_fl_num=2, arr_delay=99, cancelled=1),
            flight(op_carrier_fl_num=3, arr_delay=None),
            flight(op_carrier_fl_num=4, arr_delay=14, cancelled=None),
            flight(op_carrier_fl_num=6, op_carrier=None),
        ],
    )
    return lambda query: rows(query(spark, data_dir))


def test_text_extraction(run):
    actual = [(*row[:-1], bool(row[-1])) for row in run(documents.pdf_text_extraction)]

    assert actual == [
        (path, bool(pages), pages and len(pages), pages_to_text(pages), not pages)
        for path, (_, _, pages) in CURRENT_FILES.items()
    ]


def test_streaming_intake_publishes_current_files(run):
    def get_claim_fields(ref):
        return (
            ("open", CLAIM_AMOUNTS[ref], None if ref == "CL6" else " xa")
            if ref in CLAIM_AMOUNTS
            else (None, None, None)
        )

    assert run(documents.document_intake_end_to_end) == [
        (
            path,
            changed_at,
            bool(pages),
            pages and len(pages),
            pages_to_text(pages),
            ref,
            *get_claim_fields(ref),
        )
        for path, (changed_at, ref, pages) in CURRENT_FILES.items()
    ]


def test_text_merge(run):
    total_only_length = len(pages_to_text(TOTAL_ONLY_LETTER))
    malformed_length = len(pages_to_text(MALFORMED_LETTER))

    assert run(documents.document_text_merge) == [
        ("CL1_empty.pdf", "inserted", None, None),
        ("CL1_old.pdf", "kept", total_only_length, total_only_length),
        ("CL2.pdf", "kept", malformed_length, malformed_length),
        ("CL3.pdf", "replaced", len("soon broken"), None),
        ("CL4_gone.pdf", "deleted", len("late notice"), None),
        *(
            (path, "inserted", None, total_only_length)
            for path in ("CL5.pdf", "CL50.pdf", "CL6.pdf")
        ),
        ("CL7/drawing.pdf", "inserted", None, 0),
        (
            "a/CL1 é.PDF",
            "replaced",
            len("first draft"),
            len(pages_to_text(COMPLETE_LETTER)),
        ),
    ]


def test_task_log(run):
    assert run(documents.document_task_log) == [
        (2019, 1, "ingest", 7, 5),
        (2019, 2, "transform", 5, 5),
        (2019, 3, "publish", 5, 5),
        (2021, 1, "ingest", 10, 9),
        (2021, 2, "transform", 8, 6),
        (2021, 3, "publish", 6, 7),
    ]


def test_letter_fields(run):
    actual = {path: fields for path, *fields in run(documents.pdf_letter_fields)}

    assert actual.keys() == {
        path for path, (_, _, pages) in CURRENT_FILES.items() if pages
    }
    assert actual["a/CL1 é.PDF"] == [
        "CL9",
        "Zoë  (Dr.)",
        None,
        date(2019, 2, 3),
        Decimal("1012.50"),
    ]
    assert actual["CL2.pdf"] == actual["CL7/drawing.pdf"] == [None] * 5


def test_expense_lines(run):
    assert run(documents.pdf_expense_lines) == [
        ("CL2.pdf", 1, 1, None, None, None),
        ("a/CL1 é.PDF", 1, 3, "hotel", 2, Decimal("500.00")),
        ("a/CL1 é.PDF", 2, 3, "taxi", 1, Decimal("12.50")),
    ]


def test_reconciles_expenses_with_letter_total(spark, tmp_path):
    letters = {
        "adds_up": ["Total: 5.00", "Expense: a|2|1.25", "Expense: a|2|1.25"],
        "differs": ["Total: 5.00", "Expense: a|1|5.01"],
        "no_expenses": ["Total: 5.00"],
        "no_total": ["Expense: a|1|5.00"],
        "unreadable_line": ["Total: 5.00", "Expense: a|1|5.00", "Expense: b|some|1.00"],
    }
    uploads = [
        (f"{status}.pdf", datetime(2021, 1, 1), make_pdf(page))
        for status, page in letters.items()
    ]
    data_dir = write_dataset(
        spark,
        tmp_path,
        stage_files=[(index, *upload) for index, upload in enumerate(uploads)],
    )

    assert rows(documents.letter_expense_check(spark, data_dir)) == [
        ("adds_up.pdf", 2, 5, 5, "adds_up"),
        ("differs.pdf", 1, Decimal("5.01"), 5, "differs"),
        ("no_expenses.pdf", 0, None, 5, "no_expenses"),
        ("no_total.pdf", 1, 5, None, "no_total"),
        ("unreadable_line.pdf", 2, 5, 5, "unreadable_line"),
    ]


def test_enrichment_neither_adds_nor_drops_documents(run):
    actual = run(documents.document_enrichment)

    assert [row[:3] for row in actual] == [
        (path, pages_to_text(p), ref)
        for path, (_, ref, p) in CURRENT_FILES.items()
        if p
    ]
    claims = {row[0]: row[3:] for row in actual}
    assert claims["a/CL1 é.PDF"] == (
        True,
        datetime(2019, 3, 1),
        Decimal("1012.50"),
        "Example Air",
        "Name 2",
    )
    assert claims["CL6.pdf"] == (
        True,
        datetime(2019, 3, 1),
        Decimal("7.01"),
        None,
        None,
    )
    assert (
        claims["CL50.pdf"]
        == claims["CL7/drawing.pdf"]
        == (False, None, None, None, None)
    )


def test_claim_document_check(run):
    assert run(documents.claim_document_check) == [
        ("CL1", 3, "a/CL1 é.PDF", Decimal("1012.50"), Decimal("1012.50"), "agrees"),
        ("CL2", 1, "CL2.pdf", None, 5, "no_total"),
        ("CL3", 1, None, None, 3, "unreadable"),
        ("CL4", 0, None, None, 4, "no_document"),
        ("CL5", 1, "CL5.pdf", 7, None, "no_amount"),
        ("CL6", 1, "CL6.pdf", 7, Decimal("7.01"), "differs"),
    ]


def test_keyword_search_requires_whole_word_match_for_every_term(run):
    assert run(documents.document_keyword_search) == [
        ("a/CL1 é.PDF", 2, 5, "Hotels, a Voucher.", "open")
    ]


def test_claims_by_flight_delay(run):
    assert run(documents.claims_by_flight_delay) == [
        (None, "no_flight", 1, Decimal("7.01"), 1, 1),
        ("XA", "cancelled", 1, 5, 1, 1),
        ("XA", "late", 1, Decimal("1012.50"), 1, 4),
        ("XA", "no_flight", 1, 0, 1, 1),
        ("XA", "on_time", 1, 4, 0, 0),
        ("XA", "unknown", 1, 3, 0, 0),
    ]
