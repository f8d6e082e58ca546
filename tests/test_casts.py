import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tarnhouse.functions.casts import (
    lenient_amount,
    lenient_date,
    lenient_int,
    lenient_time,
    money,
)
from tarnhouse.functions.paths import directory_of, file_name_of, path_key, path_number
from tarnhouse.functions.text import clean_code, extract_label_value, words_of
from tests.support.tables import make_df

INTEGER_CASES = {
    "12": 12,
    " +7 ": 7,
    "-5.00": -5,
    "2.5": 3,
    "-2.5": -3,
    ".5": 1,
    "5.": 5,
    "1e2": 100,
    "15E-1": 2,
    "0e99": 0,
    "1e-999999999": 0,
    "9223372036854775807": 2**63 - 1,
    **dict.fromkeys(
        [
            "9223372036854775808",
            "1e999999999",
            "",
            " ",
            "n/a",
            "NaN",
            "1,250",
            "1\t",
            "1\n",
            "１２",
            "1d",
        ]
    ),
}
AMOUNT_CASES = {
    " 12.345": Decimal("12.35"),
    "-0.005": Decimal("-0.01"),
    "9999999999999999.99": Decimal("9999999999999999.99"),
    **dict.fromkeys(["9999999999999999.995", "1,250.00", "Infinity", None]),
}
DATE_CASES = {
    "2020-02-29": date(2020, 2, 29),
    " 2019-02-03 ": date(2019, 2, 3),
    **dict.fromkeys(
        [
            "2019-02-29",
            "2019",
            "2/3/2019",
            "2019-2-3",
            "2019-02-03 junk",
            "2019-02-03T00:00:00",
        ]
    ),
}
TIMESTAMP_CASES = {
    "2021-01-05 10:00:00": datetime(2021, 1, 5, 10),
    " 2021-01-05T10:00:00.000001Z ": datetime(2021, 1, 5, 10, 0, 0, 1),
    "2021-01-01T00:15:00.5+05:30": datetime(2020, 12, 31, 18, 45, 0, 500_000),
    "2021-01-05T10:00:00-00:30": datetime(2021, 1, 5, 10, 30),
    # This timestamp falls in a daylight saving time gap in the session time zone.
    "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30),
    **dict.fromkeys(
        [
            "2021-01-05",
            "2021-01-05T24:00:00",
            "2021-02-30T10:00:00",
            "2021-01-05T10:00",
            "1609840800",
        ]
    ),
    **dict.fromkeys(
        [
            "2021-01-05T10:00:00.1234567",
            "2021-01-05T10:00:00+0530",
            "2021-01-05T10:00:00 UTC",
        ]
    ),
}
MONEY_CASES = {
    "1,234.50": Decimal("1234.50"),
    **dict.fromkeys(["12.5", "12", "-1.00", "12345678901.00", "to follow"]),
}


def apply_cast(spark, function, texts):
    return dict(
        make_df(spark, "text STRING", [(text,) for text in texts])
        .select("text", function("text"))
        .collect()
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (lenient_int, INTEGER_CASES),
        (lenient_amount, AMOUNT_CASES),
        (lenient_date, DATE_CASES),
        (lenient_time, TIMESTAMP_CASES),
        (money, MONEY_CASES),
        (
            clean_code,
            {" sea ": "SEA", "\tsea": "\tSEA", "straße": "STRASSE", "  ": None},
        ),
        (words_of, {"Hotel, café2go": ["hotel", "café", "go"], "": []}),
        (directory_of, {"a/b/c.csv": "a/b", "c.csv": ""}),
        (file_name_of, {"a/b/c.csv": "c.csv", "c.csv": "c.csv"}),
    ],
    ids=lambda value: getattr(value, "__name__", "cases"),
)
def test_parses_each_input_format(spark, function, expected):
    assert apply_cast(spark, function, expected) == expected


@given(st.lists(st.text("0159.+-eE ", max_size=7), min_size=200, max_size=200))
def test_lenient_int_matches_python_decimal(spark, texts):
    def parse_with_decimal(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            return None
        number = Decimal(text).to_integral_value(ROUND_HALF_UP)
        return int(number) if -(2**63) <= number < 2**63 else None

    assert apply_cast(spark, lenient_int, texts) == {
        text: parse_with_decimal(text) for text in texts
    }


def test_extract_label_value_uses_first_matching_line(spark):
    expected = {
        "x\n TOTAL : 1:2 \nTotal: 3": "1:2",
        "Total:\nTotal: 3": None,
        "Subtotal: 1": None,
    }
    assert (
        apply_cast(spark, lambda text: extract_label_value(text, "Total"), expected)
        == expected
    )


def test_extracts_partition_values_from_paths(spark):
    paths = ["month=02/month=3/f", "month=jan/f", "month=1234567890/f", "MONTH=2/f"]
    string_values = apply_cast(spark, lambda path: path_key(path, "month"), paths)
    int_values = apply_cast(spark, lambda path: path_number(path, "month"), paths)

    assert [string_values[path] for path in paths] == ["02", "jan", "1234567890", ""]
    assert [int_values[path] for path in paths] == [2, None, None, None]
    with pytest.raises(SparkRuntimeException, match="bad month in path month=jan/f"):
        apply_cast(
            spark, lambda path: path_number(path, "month", strict=True), paths[:2]
        )
