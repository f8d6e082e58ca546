"""Lenient casts that convert strings in the expected format and return null for anything else.

Spark's ``try_cast`` is too strict in some cases and too permissive in others: it rejects ``-5.00`` as an integer,
but accepts ``2019`` and ``2019-02-03 junk`` as dates. Each cast therefore validates the format first, which also
avoids an internal Spark exception for every invalid value. Leading and trailing spaces are ignored.
"""

from __future__ import annotations

from tarnhouse.functions.sql_text import SqlFunction, literal

_MANTISSA = r"(?:\d++\.?+\d*+|\.\d++)"
_ZERO_WITH_EXPONENT = r"[0.]++[eE]"
_NUMBER = rf"[+-]?(?!{_ZERO_WITH_EXPONENT}){_MANTISSA}(?:[eE][+-]?0*\d{{1,5}})?"
# Effectively zero values that a decimal cast rejects (0e99) or takes minutes to evaluate (1e-999999999).
_UNDERFLOW_NUMBER = (
    rf"[+-]?(?={_ZERO_WITH_EXPONENT}|[\d.]++[eE]-){_MANTISSA}[eE][+-]?\d++"
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"


def _full_match_sql(text: str, pattern: str) -> str:
    return f"{text} RLIKE " + literal(rf"^ *+{pattern} *+\z")


def _cast_decimal_sql(text: str, decimal_type: str) -> str:
    return f"""
        CASE WHEN {_full_match_sql(text, _NUMBER)} THEN try_cast({text} AS {decimal_type})
             WHEN {_full_match_sql(text, _UNDERFLOW_NUMBER)} THEN CAST(0 AS {decimal_type}) END"""


@SqlFunction
def lenient_int(text: str) -> str:
    """Cast a number with optional sign, fraction and exponent to bigint, rounding half away from zero."""
    return rf"""
        CASE WHEN {text} RLIKE r'^-?\d{{1,18}}\z' THEN CAST({text} AS BIGINT)
             ELSE try_cast({_cast_decimal_sql(text, "DECIMAL(38, 0)")} AS BIGINT) END"""


@SqlFunction
def lenient_amount(text: str) -> str:
    """Cast to ``decimal(18,2)``, accepting the same formats as :func:`lenient_int`."""
    return _cast_decimal_sql(text, "DECIMAL(18, 2)")


@SqlFunction
def lenient_date(text: str) -> str:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return f"CASE WHEN {_full_match_sql(text, _DATE_PATTERN)} THEN try_cast({text} AS DATE) END"


@SqlFunction
def lenient_time(text: str) -> str:
    """Parse an ISO timestamp to a UTC ``timestamp_ntz``, ignoring the session time zone. No offset means UTC."""
    local_timestamp_pattern = literal(
        rf"^ *+{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?=(?:{_UTC_OFFSET_PATTERN})? *+\z)"
    )
    offset_sql = f"substring(rtrim({text}), -6)"
    return f"""
        try_cast(regexp_substr({text}, {local_timestamp_pattern}) AS TIMESTAMP_NTZ)
        - CASE WHEN substring({offset_sql}, 1, 1) IN ('+', '-') THEN try_cast({offset_sql} AS INTERVAL HOUR TO MINUTE)
               ELSE INTERVAL '0:00' HOUR TO MINUTE END"""


@SqlFunction
def lenient_or_us_time(text: str) -> str:
    """Parse a timestamp like :func:`lenient_time`, also accepting ``MM/dd/yyyy HH:mm`` as UTC."""
    iso_text = rf"regexp_replace({text}, r'^ *+(\d\d)/(\d\d)/(\d{{4}}) (\d\d:\d\d) *+\z', '$3-$1-$2 $4:00')"
    return lenient_time.sql(iso_text)


@SqlFunction
def money(text: str) -> str:
    """Parse a monetary amount with up to ten integer digits and exactly two decimal places, ignoring commas."""
    digits = f"replace(trim({text}), ',', '')"
    return rf"CASE WHEN {digits} RLIKE r'^\d{{1,10}}\.\d\d\z' THEN CAST({digits} AS DECIMAL(12, 2)) END"
