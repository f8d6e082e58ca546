"""Test the generic operators on fixed examples and against brute-force implementations on random data."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnhouse.operators.compare import null_safe_outer_join
from tarnhouse.operators.graph import shortest_path_lengths, find_components_by_parent
from tarnhouse.operators.newest import get_latest_per_key, get_earliest_per_key
from tarnhouse.operators.profiling import (
    compare_partition_keys,
    profile_columns,
    count_rule_violations,
)
from tarnhouse.operators.regression import fit_least_squares
from tarnhouse.operators.timeline import as_of_join, build_validity_periods
from tests.support.checks import rows
from tests.support.tables import make_df

TIMELINE_SCHEMA = "key STRING, at TIMESTAMP_NTZ, state STRING"


@pytest.fixture
def chance():
    return random.Random(7)


def generate_random_timestamps(rng, n):
    """Return random timestamps at 20-minute granularity, so that many share an hour or are equal."""
    return [
        datetime(2021, 3, 14) + timedelta(minutes=20 * rng.randrange(60))
        for _ in range(n)
    ]


def generate_random_states(rng):
    return [
        (key, ts, rng.choice(["x", "y", None]))
        for key in "ab"
        for ts in sorted(set(generate_random_timestamps(rng, 25)))
    ]


def test_latest_and_earliest_per_key_rank_nulls_lowest(spark):
    df = make_df(
        spark,
        "value STRING, key STRING, rank INT",
        [("a", "k", None), (None, "k", 2), ("c", None, 1)],
    )

    assert rows(get_latest_per_key(df, ["key"], ["rank"], n=F.count("*"))) == [
        (None, "k", 2, 2),
        ("c", None, 1, 1),
    ]
    assert rows(get_earliest_per_key(df, ["key"], ["rank"])) == [
        ("a", "k", None),
        ("c", None, 1),
    ]


def test_null_safe_outer_join_matches_null_keys(spark):
    left_df = make_df(spark, "k INT, a INT", [(None, 1), (1, 2)])
    right_df = make_df(spark, "k INT, b INT", [(None, 3), (2, 4)])
    assert rows(null_safe_outer_join(["k"], left_df, right_df)) == [
        (None, 1, 3),
        (1, 2, None),
        (2, None, 4),
    ]


def test_as_of_join(spark, chance):
    states = generate_random_states(chance)
    facts = [
        (key, ts)
        for key in "abc"
        for ts in sorted(generate_random_timestamps(chance, 80))
    ]

    def get_state_as_of(key, ts):
        return [
            None,
            *(
                state
                for state_key, state_ts, state in states
                if state_key == key and state_ts <= ts
            ),
        ][-1]

    facts_df = make_df(spark, "key STRING, ts TIMESTAMP_NTZ", facts)
    joined_df = as_of_join(
        facts_df, make_df(spark, TIMELINE_SCHEMA, states), ["key"], "ts", "at"
    )
    assert rows(joined_df) == [(key, ts, get_state_as_of(key, ts)) for key, ts in facts]


def test_validity_periods(spark, chance):
    states = generate_random_states(chance)
    expected = []
    for key, history in groupby(states, lambda row: row[0]):
        starts = [next(run)[1:] for _, run in groupby(history, lambda row: row[2])]
        for (start, state), (end, _) in pairwise([*starts, (None, None)]):
            expected.append((key, start, end, state, end is None))

    assert (
        rows(
            build_validity_periods(
                make_df(spark, TIMELINE_SCHEMA, states), ["key"], "at", ["state"]
            )
        )
        == expected
    )


def test_connected_components_with_chains_cycles_and_missing_parents(spark, chance):
    parents = {
        node: chance.choice([None, node, 999, *chance.sample(range(200), 12)])
        for node in range(200)
    }
    parents |= {node: node + 1 for node in range(300, 370)}
    parents |= {node: 400 + (node + 1) % 25 for node in range(400, 425)}
    components = {node: frozenset([node]) for node in parents}
    for node, parent in parents.items():
        merged = components[node] | components.get(parent, frozenset())
        components |= dict.fromkeys(merged, merged)

    actual = defaultdict(list)
    for node, component_id in find_components_by_parent(
        make_df(spark, "id INT, parent INT", parents.items()), "id", "parent"
    ).collect():
        actual[component_id].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(components.values()))
    )


def test_shortest_path_lengths(spark):
    edges = [
        (1, *pair) for pair in ("SB", "SA", "SA", "BC", "AC", "CD", "DS", "ES", "DD")
    ] + [(2, "A", "B")]

    assert rows(
        shortest_path_lengths(
            make_df(spark, "graph INT, source STRING, target STRING", edges),
            "graph",
            "S",
        )
    ) == [
        (1, "A", 1, "S"),
        (1, "B", 1, "S"),
        (1, "C", 2, "A"),
        (1, "D", 3, "C"),
        (1, "E", None, None),
        (1, "S", 0, None),
        (2, "A", None, None),
        (2, "B", None, None),
    ]


def test_least_squares(spark, chance):
    points = [
        (chance.randrange(9), chance.randrange(5), chance.randrange(50))
        for _ in range(200)
    ]
    records = [("fit", *point) for point in points] + [
        ("few", *point) for point in points[:9]
    ]
    records += [("collinear", x, 2 * x + 1, y) for x, _, y in points]
    design_matrix = np.array([(1, x, z) for x, z, _ in points])
    targets = np.array([y for *_, y in points])
    weights, (squared_error,), *_ = np.linalg.lstsq(design_matrix, targets)

    fits_df = fit_least_squares(
        make_df(spark, "key STRING, x LONG, z LONG, y LONG", records),
        ["key"],
        ["x", "z"],
        "y",
        10,
    )

    collinear_fit, small_sample_fit, valid_fit = rows(fits_df)
    assert (collinear_fit, small_sample_fit) == (
        ("collinear", 200, *[None] * 4),
        ("few", 9, *[None] * 4),
    )
    assert valid_fit[2:] == pytest.approx([*weights, (squared_error / 200) ** 0.5])


def test_column_profile_orders_values_by_native_type(spark):
    df = make_df(
        spark,
        "n INT, text STRING, void INT",
        [(10, "b", None), (9, "", None), (None, "b", None)],
    )

    assert rows(profile_columns(df, df.columns)) == [
        ("n", 1, 2, "9", "10", "9", 1),
        ("text", 0, 2, "", "b", "b", 2),
        ("void", 3, 0, None, None, None, 0),
    ]
    assert rows(profile_columns(df.limit(0), ["n"])) == [
        ("n", 0, 0, None, None, None, 0)
    ]


def test_partition_key_comparison_reports_lower_median(spark):
    sizes = {None: 1, "a": 2, "A": 3, "b": 4}
    df = make_df(
        spark,
        "key STRING, n INT",
        [(key, n) for key, size in sizes.items() for n in range(size)],
    )

    assert rows(compare_partition_keys(df, [["key"], ["key", "n"]])) == [
        ("key", 4, 1, 2, 4, 0.4),
        ("key,n", 10, 1, 1, 1, 0.1),
    ]
    assert rows(compare_partition_keys(df.limit(0), [["key"]])) == [
        ("key", 0, None, None, None, None)
    ]


def test_rule_skips_rows_where_predicate_is_null(spark):
    df = make_df(spark, "key STRING, n INT", [("a", 1), ("a", -1), ("a", None)])
    assert rows(count_rule_violations(df, {"positive": "n > 0"}, by=["key"])) == [
        ("a", "positive", 2, 1)
    ]
