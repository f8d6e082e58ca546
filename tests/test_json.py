"""Test JSON parsing against Python's json module. The malformed lines are synthetic test data."""

import json
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarnhouse.plans.feed.details import (
    event_properties,
    itinerary_legs,
    json_records,
    schema_drift,
)
from tarnhouse.plans.feed.landing import raw_records
from tests.support.checks import rows
from tests.support.tables import DEFAULT_MODIFIED_AT, lines

MALFORMED_JSON_LINES = [
    *(
        '{"note":"cut',
        '{"note":1',
        "[]",
        '[{"note":1}]',
        "null",
        "12",
        '"text"',
        "timeout",
        "\t",
    ),
    *(
        '{"note":1} junk',
        '{"note":1}{"note":2}',
        '{"note":1},{"note":2}',
        '{"note":1},',
        '{"note":1}]}',
        '{"note":1}}',
    ),
    *(
        "{'note':1}",
        "{note:1}",
        '{"note":NaN}',
        '{"note":01}',
        '{"note":1,}',
        '{"note":tru}',
        '{"note":"a\tb"}',
    ),
    *(
        '{"other":[1,}',
        '{"other":"\\x"}',
        '{"note":1.50,2:3}',
        '{"note":1.50.5}',
        '{"note":"[" "x"}',
        '{"note":1.}',
    ),
    *('{"note":1},{"_seal":"intact"}', '{"note":1},{"_seal":"0"}]}'),
]
EXPECTED_NOTES = {
    "{}": None,
    ' {"note" : "a\\"b\\u00e9\\n"}\t': 'a"bé\n',
    '{"NOTE":"other key"}': None,
    '{"note":null}': None,
    '{"note":""}': "",
    '{"note":"NULL"}': "NULL",
    '{"note":true}': "true",
    '{"note":1.50}': "1.50",
    '{"note":1e2}': "1e2",
    '{"note":-0}': "-0",
    '{"note":1234567890123456.78}': "1234567890123456.78",
    '{"note":[1]}': None,
    '{"note":"[1]"}': "[1]",
    '{"note":"\\u005b1]"}': "[1]",
    '{"note":{"a":1}}': None,
    '{"note":"{=x"}': "{=x",
    '{"other":1,"other":2,"note":"twice"}': "twice",
}

_JSON_SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text('{[="\\:,1 é'),
)
_KEYS = st.sampled_from(["note", "os", "[", '"'])
_JSON_VALUES = st.recursive(
    _JSON_SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(_KEYS, inner),
    max_leaves=4,
)
_JSON_OBJECTS = st.fixed_dictionaries(
    {"note": _JSON_SCALARS | _JSON_VALUES},
    optional={"value": _JSON_VALUES, "[": _JSON_VALUES},
)
_EVENT_PROPS = st.dictionaries(
    st.sampled_from(["channel", "device", "promo", "legs"]), _JSON_VALUES, min_size=3
)


def parse_notes_with_spark(spark, json_lines):
    records_df = raw_records(lines(spark, {"feed/a.json": json_lines}))
    return {
        record.raw_text: (record.malformed, record.note)
        for record in records_df.collect()
    }


def parse_note_with_python(text):
    try:
        document = json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return True, None
    return False, scalar_to_string(document.get("note"))


def scalar_to_string(value):
    return (
        json.dumps(value)
        if isinstance(value, bool)
        else value if isinstance(value, str) else None
    )


def test_line_is_malformed_unless_it_is_a_single_valid_json_object(spark):
    assert parse_notes_with_spark(spark, MALFORMED_JSON_LINES) == dict.fromkeys(
        MALFORMED_JSON_LINES, (True, None)
    )


def test_scalars_are_parsed_as_strings(spark):
    assert parse_notes_with_spark(spark, list(EXPECTED_NOTES)) == {
        text: (False, note) for text, note in EXPECTED_NOTES.items()
    }


@given(
    st.lists(
        st.tuples(_JSON_OBJECTS.map(json.dumps), st.integers(0, 60)),
        min_size=60,
        max_size=60,
    )
)
def test_parsing_matches_python_for_valid_and_corrupted_lines(spark, cases):
    json_lines = [
        text
        for valid, drop_idx in cases
        for text in (valid, valid[:drop_idx] + valid[drop_idx + 1 :])
    ]
    assert parse_notes_with_spark(spark, json_lines) == {
        text: parse_note_with_python(text) for text in json_lines
    }


def test_type_mismatch_in_one_property_does_not_null_others(spark):
    props = [
        {
            "channel": " Web",
            "device": {"os": "x", "mobile": "true"},
            "party_size": "2",
            "legs": [None, 1],
        },
        {
            "channel": ["web"],
            "device": [{"os": "x"}],
            "party_size": [2],
            "promo": {"code": 7},
            "legs": {"a": 1},
        },
        {
            "channel": "app",
            "device": '{"os":"x"}',
            "party_size": 2.5,
            "promo": "CODE",
            "legs": "[1]",
        },
        '{"channel":"web"}',
    ]
    json_lines = [
        *(json.dumps({"event_id": 1, "props": value}) for value in props),
        '{"event_id":1',
    ]

    assert rows(
        event_properties(json_records(lines(spark, {"a.json": json_lines}))).drop(
            "file_path"
        )
    ) == [
        (1, 1, " Web", "x", True, 2, None, 2),
        (2, 1, None, None, None, None, "7", None),
        (3, 1, "app", None, None, 3, None, None),
        (4, 1, None, None, None, None, None, None),
        (5, None, None, None, None, None, None, None),
    ]


@given(st.lists(_EVENT_PROPS, min_size=60, max_size=60))
def test_parsing_matches_python_for_arbitrary_properties(spark, all_props):
    def parse_props_with_python(text):
        props = json.loads(text, parse_int=str, parse_float=str)["props"]
        device = props.get("device")
        legs = props.get("legs")
        device_os = (
            scalar_to_string(device.get("os")) if isinstance(device, dict) else None
        )
        return (
            scalar_to_string(props.get("channel")),
            device_os,
            len(legs) if isinstance(legs, list) else None,
        )

    json_lines = [json.dumps({"props": props}) for props in all_props]
    props_df = event_properties(json_records(lines(spark, {"a.json": json_lines})))

    assert [
        row[1:] for row in rows(props_df, "line_no", "channel", "device_os", "n_legs")
    ] == list(map(parse_props_with_python, json_lines))


def test_non_object_legs_keep_their_array_position(spark):
    legs = [
        None,
        "SEA",
        [{"origin": "X"}],
        '{"origin":"X"}',
        {"origin": " sea", "dest": "", "fl_date": "2021-02-03"},
    ]
    json_lines = [
        json.dumps({"props": {"legs": value}})
        for value in (legs, [], {"origin": "SEA"})
    ]

    legs_df = itinerary_legs(json_records(lines(spark, {"a.json": json_lines})))

    assert rows(legs_df, "leg_no", "origin", "dest", "fl_date") == [
        *((leg_no, None, None, None) for leg_no in range(1, 5)),
        (5, "SEA", None, date(2021, 2, 3)),
    ]


def test_schema_drift_finds_paths_at_any_depth(spark):
    newer_mtime = datetime(2021, 2, 1)
    older_df = lines(
        spark, {"a.json": ['{"a":[[{"B":1},{"B":2.5}]]}', '{"a":NaN}', "[1]"]}
    )
    newer_df = lines(spark, {"b.json": ['{"a":[[{"B":"1"}],null]}']}, newer_mtime)

    assert rows(schema_drift(json_records(older_df.union(newer_df)))) == [
        ("a", "array", 2, DEFAULT_MODIFIED_AT, newer_mtime),
        ("a[]", "array", 2, DEFAULT_MODIFIED_AT, newer_mtime),
        ("a[]", "null", 1, newer_mtime, newer_mtime),
        ("a[][]", "object", 3, DEFAULT_MODIFIED_AT, newer_mtime),
        ("a[][].B", "number", 2, DEFAULT_MODIFIED_AT, DEFAULT_MODIFIED_AT),
        ("a[][].B", "string", 1, newer_mtime, newer_mtime),
    ]


@pytest.mark.parametrize("key", ["other", "value"])
@pytest.mark.parametrize("depth", [1200, 11_000])
def test_landing_and_schema_drift_agree_on_deeply_nested_json(spark, key, depth):
    valid_line = f'{{"{key}":{"[" * depth}{"]" * depth},"note":"deep"}}'
    json_lines = [valid_line, valid_line.replace("[]", "[,]")]

    drift_df = schema_drift(json_records(lines(spark, {"a.json": json_lines})))

    assert list(map(parse_notes_with_spark(spark, json_lines).get, json_lines)) == [
        (False, "deep"),
        (True, None),
    ]
    assert rows(drift_df.groupBy("json_type").sum("n_values")) == [
        ("array", depth),
        ("string", 1),
    ]
